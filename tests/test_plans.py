"""Tests for the physical plan properties that determine how the reports scale."""

import re

import pytest

from patchgauge.queries import features, reports
from tests.support import get_physical_plan

# Query -> (scans, shuffles, patch-list columns parsed). Predicate pushdown can silently double the parse count.
PLAN_BUDGETS = {
    features.server_flags: (1, 0, 0),
    features.parse_patch_lists: (1, 0, 1),
    features.count_patches_in_state: (1, 0, 3),
    features.deduplicated_account_features: (1, 2, 3),
    features.features_by_patch_group: (1, 2, 3),
    features.null_policy_impact: (2, 4, 0),
    reports.inventory_quality_report: (1, 2, 3),
    reports.reconcile_noncompliant_counts: (1, 0, 3),
    reports.label_coverage: (2, 4, 0),
    reports.fleet_rollup: (1, 2, 2),
    reports.worst_servers_per_account: (1, 2, 3),
    reports.account_feature_trends: (1, 3, 1),
    reports.pending_reboot_streaks: (1, 3, 1),
    reports.top_failed_patches: (1, 3, 1),
    reports.missing_patch_backlog: (2, 4, 1),
    reports.patch_remediation_rate: (1, 3, 3),
    reports.approx_instance_count: (1, 1, 0),
}


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.mark.parametrize("query", PLAN_BUDGETS)
def test_plan_matches_budget_and_avoids_expensive_operators(at_scale, small_dir, query):
    plan = get_physical_plan(query(at_scale, small_dir))
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count(r"\A\[(?:\{'Title'"),
    ) == PLAN_BUDGETS[query]
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|SinglePartition", plan)


@pytest.mark.parametrize(
    "query", [reports.worst_servers_per_account, reports.top_failed_patches]
)
def test_top_n_limit_is_applied_before_shuffle(at_scale, small_dir, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_physical_plan(query(at_scale, small_dir))
    )

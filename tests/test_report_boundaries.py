"""Boundary tests for each report's rules, with hand-computed expected results."""

from datetime import timedelta

import pytest

from patchgauge.queries import reports, streams, upkeep
from tests.support import (
    BASE_TIMESTAMP,
    add_to_table,
    make_message_row,
    make_patch_list,
    record,
    report,
    rows,
    make_server_row,
    week_date,
)

ONE_HOUR_LATER = BASE_TIMESTAMP + timedelta(hours=1)


def make_patch_list_in_state(state, kb_ids):
    return make_patch_list(*((kb_id, state) for kb_id in kb_ids))


def make_weekly_server_rows(weeks, **overrides):
    return [
        make_server_row(snapshot_date=week_date(week), **overrides) for week in weeks
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that adds rows to the input tables, runs a query and returns its rows as a set of tuples."""

    def run_query(query, inventory=(), **other_tables):
        for table_name, records in {
            "server_inventory": inventory,
            **other_tables,
        }.items():
            add_to_table(tmp_path, table_name, records)
        result_rows = [tuple(row.values()) for row in rows(query(spark, str(tmp_path)))]
        assert len(set(result_rows)) == len(result_rows)
        return set(result_rows)

    return run_query


def test_fleet_rollup_counts_multi_region_server_once(run):
    inventory = [
        make_server_row(failed_patch=make_patch_list_in_state("Failed", "aa")),
        make_server_row(
            cloud_region=None, platform_details="WINDOWS on linux", ssm_ping_status=None
        ),
        make_server_row(
            cloud_region="", platform_details=None, account_id=None, resource_id=None
        ),
    ]
    assert run(reports.fleet_rollup, inventory) == {
        (week_date(0), "fleet", "ALL", "ALL", 1, 1, 1, 2, 0),
        (week_date(0), "region", "north-1", "ALL", 1, 1, 0, 2, 0),
        (week_date(0), "region", "", "ALL", 1, 1, 1, 0, 0),
        (week_date(0), "platform", "north-1", "linux", 1, 1, 0, 2, 0),
        (week_date(0), "platform", "", "both", 1, 1, 1, 0, 0),
        (week_date(0), "platform", "", "neither", 0, 0, 0, 0, 0),
    }


def test_churn_compares_against_previous_snapshot_in_table(run):
    retained_rows = make_weekly_server_rows([0, 2, 2, 3])
    moved_rows = make_weekly_server_rows(
        [0], resource_id="m"
    ) + make_weekly_server_rows([2], resource_id="m", account_id="B")
    assert run(
        reports.fleet_churn,
        retained_rows
        + moved_rows
        + make_weekly_server_rows([0, 3], resource_id="skips"),
    ) == {
        (week_date(2), "A", week_date(0), 0, 2, 1),
        (week_date(2), "B", week_date(0), 1, 0, 0),
        (week_date(3), "A", week_date(2), 1, 0, 1),
        (week_date(3), "B", week_date(2), 0, 1, 0),
    }


def test_missing_week_ends_pending_reboot_streak(run):
    one_patch, two_patches = (
        make_patch_list_in_state("InstalledPendingReboot", kb_ids)
        for kb_ids in ("a", "aa")
    )
    inventory = make_weekly_server_rows(
        [0, 1, 3, 4, 5, 7, 8, 9, 10], installed_pending_reboot=one_patch
    )
    inventory += make_weekly_server_rows(
        [4], installed_pending_reboot=two_patches
    ) + make_weekly_server_rows([6, 8])
    assert run(reports.pending_reboot_streaks, inventory) == {
        ("i-1", week_date(3), week_date(5), 3, 2),
        ("i-1", week_date(7), week_date(10), 4, 1),
    }


def test_status_history_starts_version_only_when_latest_row_changes(run):
    inventory = (
        make_weekly_server_rows([0, 4])
        + make_weekly_server_rows([2], ec2_state=" RUNNING ", loaded_at=ONE_HOUR_LATER)
        + make_weekly_server_rows([2, 3], ec2_state=None)
    )
    assert run(upkeep.server_status_history, inventory) == {
        ("i-1", week_date(0), week_date(3), "A", "sat_22:00", "running", "online", 2),
        ("i-1", week_date(3), week_date(4), "A", "sat_22:00", None, "online", 1),
        ("i-1", week_date(4), None, "A", "sat_22:00", "running", "online", 1),
    }


def test_backlog_age_starts_at_first_occurrence_despite_gaps(run):
    kb_ids_by_week = {0: "ab", 1: "b", 3: "acc"}
    inventory = [
        make_server_row(
            snapshot_date=week_date(week),
            missing_patch=make_patch_list_in_state("Missing", kb_ids),
        )
        for week, kb_ids in kb_ids_by_week.items()
    ]
    assert run(reports.missing_patch_backlog, inventory) == {
        ("i-1", "a", "A", week_date(0), week_date(3), 21),
        ("i-1", "c", "A", week_date(3), week_date(3), 0),
    }


def test_remediation_requires_well_formed_row_exactly_one_week_later(run):
    inventory = make_weekly_server_rows(
        [0, 3], missing_patch=make_patch_list_in_state("Missing", "aab")
    ) + make_weekly_server_rows([4], failed_patch="[{")
    inventory += make_weekly_server_rows(
        [1], failed_patch=make_patch_list_in_state("Failed", "b")
    )
    assert run(reports.patch_remediation_rate, inventory) == {
        (week_date(0), "sat_22:00", 2, 1, 0.5)
    }


def test_worst_servers_breaks_ties_by_id_and_keeps_top_5(run):
    inventory = [
        make_server_row(
            resource_id=resource_id,
            failed_patch=make_patch_list_in_state("Failed", "a"),
        )
        for resource_id in "edcbaZ"
    ]
    inventory += [make_server_row(resource_id="a", loaded_at=ONE_HOUR_LATER)]
    inventory += [
        make_server_row(
            resource_id="x", failed_patch=make_patch_list_in_state("Failed", "aa")
        )
    ]
    expected = {
        (week_date(0), "A", rank, resource_id, 1 + (resource_id == "x"))
        for rank, resource_id in enumerate("xZbcd", 1)
    }
    assert run(reports.worst_servers_per_account, inventory) == expected


def test_top_failed_patches_breaks_ties_by_id_and_keeps_top_20(run):
    inventory = make_weekly_server_rows(
        [0, 0], failed_patch=make_patch_list_in_state("Failed", "tsrqponmlkjihgfedcbaz")
    )
    inventory += [
        make_server_row(
            resource_id="i-2",
            account_id=None,
            failed_patch=make_patch_list_in_state("Failed", "z"),
        )
    ]
    ranked_kb_ids = enumerate("zabcdefghijklmnopqrs", 1)
    assert run(reports.top_failed_patches, inventory) == {
        (week_date(0), rank, kb_id, 1 + (kb_id == "z"), 1)
        for rank, kb_id in ranked_kb_ids
    }


def test_trailing_mean_window_excludes_rows_28_days_old(run):
    inventory = make_weekly_server_rows(
        [0], missing_patch=make_patch_list_in_state("Missing", "abcd")
    ) + make_weekly_server_rows([3], ssm_ping_status="")
    inventory += make_weekly_server_rows(
        [4], missing_patch=make_patch_list_in_state("Missing", "a"), resource_id=None
    )
    assert run(reports.account_feature_trends, inventory) == {
        (week_date(0), "A", None, None, None, None, 4.0),
        (week_date(3), "A", week_date(0), 0, 100.0, -4, 2.0),
        (week_date(4), "A", week_date(3), -1, None, 1, 0.5),
    }


def test_gap_of_exactly_15_minutes_does_not_end_upload_session(run):
    timestamps = [
        BASE_TIMESTAMP,
        BASE_TIMESTAMP + timedelta(minutes=15),
        BASE_TIMESTAMP + timedelta(minutes=30, microseconds=1),
    ]
    events = [
        make_message_row(record("raw/a"), record("raw/a"), sent_at=sent_at)
        for sent_at in timestamps
    ]
    assert run(streams.stream_upload_bursts, arrival_events=events + events[:1]) == {
        ("s3://b/raw/", timestamps[0], timestamps[1], 4, 1),
        ("s3://b/raw/", timestamps[2], timestamps[2], 2, 1),
    }


def test_four_offline_weeks_emit_two_alerts_and_stopped_week_resets_streak(run):
    inventory = make_weekly_server_rows(
        [0, 1, 2, 3, 5, 6, 8], ssm_ping_status=None
    ) + make_weekly_server_rows([1])
    inventory += make_weekly_server_rows([4], ssm_ping_status=None, ec2_state="stopped")
    assert run(streams.stream_offline_alerts, inventory) == {
        ("i-1", week_date(2)),
        ("i-1", week_date(3)),
    }


def test_quality_report_counts_defects_without_false_positives(run):
    invalid_row = make_server_row(
        ssm_ping_status="lost",
        total_noncompliant_count="-1",
        uptime="400 Days",
        failed_patch="[] []",
    )
    valid_row = make_server_row(
        ssm_ping_status=" INACTIVE",
        total_noncompliant_count=" ",
        uptime="1 day",
        failed_patch=" [ ] ",
    )
    inventory = [
        invalid_row,
        valid_row,
        make_server_row(),
        make_server_row(resource_id=None),
        make_server_row(resource_id=None, account_id=None),
    ]
    assert run(reports.inventory_quality_report, inventory) == {
        (week_date(0), 5, 1, 2, 1, 1, 1, 1, 1)
    }
    assert run(reports.quarantine_patch_cells) == {
        (invalid_row["row_id"], "failed_patch", week_date(0), "A", "[] []")
    }


def test_patch_group_coverage_uses_first_matching_category(run):
    patch_groups = [
        "sat_22:00",
        "SAT_22:00",
        "sat_22:00\N{NO-BREAK SPACE}",
        None,
        "",
        "\t",
        "sat_22:00x",
    ]
    inventory = [make_server_row(patch_group=group) for group in patch_groups]
    assert run(reports.patch_group_coverage, inventory) == {
        (week_date(0), "A", 7, 1, 2, 3, 1)
    }


def test_reconciliation_compares_counts_numerically_and_skips_malformed_lists(run):
    inventory = [
        make_server_row(
            total_noncompliant_count=n,
            failed_patch=make_patch_list_in_state("Failed", "aa"),
        )
        for n in ("2.5", "2.0", "two")
    ]
    inventory += [make_server_row(total_noncompliant_count="9", failed_patch="nan")]
    expected = (inventory[0]["row_id"], week_date(0), "A", "i-1", 2.5, 2)
    assert run(reports.reconcile_noncompliant_counts, inventory) == {expected}


def test_label_coverage_ignores_invalid_reports(run):
    inventory = [
        make_server_row(),
        make_server_row(account_id="B"),
        make_server_row(account_id="B", resource_id="i-2"),
    ]
    labels = [
        report("A", 100.0),
        report("A", 0.0),
        report("B", 100.5),
        report("A", 1.0, week_date(1)),
    ]
    assert run(reports.label_coverage, inventory, compliance_labels=labels) == {
        (week_date(0), 1, 1, 0, 2),
        (week_date(1), 0, 0, 1, 0),
    }

import math

import pytest
from pyspark.sql import functions as F

from patchgauge.operators.features import (
    FeatureRules,
    account_features,
    join_feature_families,
    select_feature_family,
)
from patchgauge.operators.inventory import stringify, parse_patch_lists
from patchgauge.plans import inventory_jobs
from patchgauge.schema import FEATURES
from patchgauge.sources.tables import read_inventory
from tests.support import (
    assert_same_rows,
    make_patch_list,
    get_physical_plan,
    rows,
    make_server_row,
    make_table_df,
    week_date,
)


def make_patch_list_with_states(*states):
    return make_patch_list(*(("KB1", state) for state in states))


INPUT_COLUMNS = (
    *(
        "account_id",
        "resource_id",
        "ec2_state",
        "ssm_ping_status",
        "total_noncompliant_count",
    ),
    *(
        "installed_pending_reboot",
        "failed_patch",
        "missing_patch",
        "platform_details",
        "uptime",
    ),
)
PENDING_REBOOT = "InstalledPendingReboot"
INPUT_ROWS = [
    (
        "A",
        "i-1",
        " Stopped ",
        "ConnectionLost",
        "3",
        make_patch_list_with_states(PENDING_REBOOT, PENDING_REBOOT),
        make_patch_list_with_states("Failed"),
        "[]",
        "Windows",
        "366 days",
    ),
    (
        "A",
        "i-2",
        "running",
        "Online",
        "0",
        "[]",
        "[]",
        make_patch_list_with_states("Missing", "Installed"),
        "Linux/UNIX",
        "365 days",
    ),
    ("A", "i-3", "terminated", None, None, None, None, None, None, "1 day"),
    (
        "B",
        "i-4",
        "stopped",
        "Inactive",
        "unknown",
        "[{broken",
        "[]",
        "[]",
        "Other",
        "5 hours",
    ),
    ("B", "i-4", "stopped", "  ", None, "[]", "[]", "[]", "Enterprise Linux", None),
    (
        "C",
        "i-5",
        "RUNNING",
        " online ",
        "1",
        make_patch_list_with_states("Installed"),
        make_patch_list_with_states(" FAILED "),
        "[]",
        "windows",
        "800 days",
    ),
    ("C", "i-6", "running", "Online", "0", "[]", "[]", "[]", "Linux/UNIX", "10 days"),
    (None, "i-8", "running", "Online", "0", "[]", "[]", "[]", "Linux/UNIX", "5 hours"),
]
EXPECTED_FEATURES = {
    "A": [
        3,
        1,
        1,
        33.33,
        2,
        1,
        66.67,
        math.log(4),
        1,
        33.33,
        2,
        1,
        1,
        1,
        1,
        33.33,
        33.33,
        1,
        33.33,
    ],
    "B": [
        1,
        2,
        0,
        200.0,
        1,
        0,
        100.0,
        0.0,
        1,
        100.0,
        0,
        0,
        0,
        0,
        1,
        0.0,
        100.0,
        None,
        None,
    ],
    "C": [
        2,
        0,
        2,
        0.0,
        0,
        2,
        0.0,
        math.log(2),
        1,
        50.0,
        0,
        1,
        0,
        1,
        1,
        50.0,
        50.0,
        1,
        50.0,
    ],
}


@pytest.fixture
def hand_worked(spark):
    server_rows = [
        make_server_row(**dict(zip(INPUT_COLUMNS, values, strict=True)))
        for values in INPUT_ROWS
    ]
    return make_table_df(
        spark,
        "server_inventory",
        [*server_rows, make_server_row(account_id="D", patch_group="SAT_22:00")],
    )


def get_features_by_account(features_df):
    return {
        row["account_id"]: pytest.approx([row[name] for name in FEATURES])
        for row in rows(features_df)
    }


def test_account_features_match_expected_values(hand_worked):
    assert get_features_by_account(account_features(hand_worked)) == EXPECTED_FEATURES


def test_legacy_mode_treats_nulls_as_strings(hand_worked):
    assert get_features_by_account(
        account_features(stringify(hand_worked))
    ) == EXPECTED_FEATURES | {
        "A": [
            3,
            1,
            1,
            33.33,
            1,
            1,
            33.33,
            math.log(4),
            2,
            66.67,
            2,
            1,
            1,
            1,
            1,
            33.33,
            33.33,
            1,
            33.33,
        ],
        "nan": [
            1,
            0,
            1,
            0.0,
            0,
            1,
            0.0,
            0.0,
            0,
            0.0,
            0,
            0,
            0,
            0,
            1,
            0.0,
            100.0,
            None,
            None,
        ],
    }


def test_percentages_round_half_to_even_and_are_null_without_servers(spark):
    server_rows = [
        make_server_row(
            resource_id=f"i-{n}", ec2_state="stopped" if n == 0 else "running"
        )
        for n in range(32)
    ]
    features_df = account_features(
        make_table_df(
            spark,
            "server_inventory",
            [*server_rows, make_server_row(account_id="B", resource_id=None)],
        )
    )
    assert rows(
        features_df,
        "account_id",
        "patch_group_instances",
        "stopped_instances_percentage",
    ) == [
        ("A", 32, 3.12),
        ("B", 0, None),
    ]


def test_accepts_parsed_patch_lists_and_numeric_counts(spark):
    overrides = {
        "installed_pending_reboot": make_patch_list_with_states(PENDING_REBOOT),
        "missing_patch": make_patch_list_with_states("Missing", "Missing"),
    }
    inventory_df = make_table_df(
        spark,
        "server_inventory",
        [make_server_row(total_noncompliant_count="3", **overrides), make_server_row()],
    )
    typed_df = parse_patch_lists(inventory_df).withColumn(
        "total_noncompliant_count", F.expr("int(total_noncompliant_count)")
    )
    assert_same_rows(account_features(typed_df), account_features(inventory_df))


def test_feature_rules_are_configurable(hand_worked):
    features_df = account_features(
        hand_worked, FeatureRules(patch_groups=["SAT_22:00"], old_after_days=9)
    )
    assert rows(features_df, "account_id", "old_instance_count") == [("D", 1)]


def test_missing_column_raises_before_writing(hand_worked, tmp_path):
    with pytest.raises(ValueError, match="uptime"):
        inventory_jobs.write_account_features(hand_worked.drop("uptime"), str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "job",
    [inventory_jobs.write_account_features, inventory_jobs.write_filtered_snapshot],
)
def test_overwriting_snapshot_preserves_other_partitions(spark, out, job):
    job(
        make_table_df(
            spark,
            "server_inventory",
            [make_server_row(), make_server_row(snapshot_date=week_date(1))],
        ),
        out,
    )
    for _ in range(2):
        stored_df = job(
            make_table_df(
                spark,
                "server_inventory",
                [make_server_row(snapshot_date=week_date(1), account_id="B")],
            ),
            out,
        )
    assert rows(stored_df, "snapshot_date", "account_id") == [
        (week_date(0), "A"),
        (week_date(1), "B"),
    ]


def test_feature_family_can_be_refreshed_independently(spark, hand_worked, out):
    stricter_rules = FeatureRules(old_after_days=5)
    inventory_jobs.refresh_families(hand_worked, out)
    inventory_jobs.refresh_families(hand_worked, out, ["old_instances"], stricter_rules)
    assert_same_rows(
        inventory_jobs.read_assembled_families(spark, out),
        account_features(hand_worked, stricter_rules),
    )


def test_inner_joins_core_families_and_left_joins_optional_families(hand_worked):
    features_df = account_features(hand_worked)
    family_dfs = {
        "instance_count": select_feature_family(features_df, "instance_count"),
        "power_state": select_feature_family(features_df, "power_state").filter(
            "account_id != 'A'"
        ),
        "platform_mix": select_feature_family(features_df, "platform_mix").filter(
            "account_id != 'B'"
        ),
    }
    assert rows(join_feature_families(family_dfs), "account_id", "linux_count") == [
        ("B", None),
        ("C", 1),
    ]


def test_feature_plan_has_one_scan_and_two_shuffles(spark, small_dir):
    plan = get_physical_plan(account_features(read_inventory(spark, small_dir)))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert "PushedFilters: [In(patch_group" in plan
    assert not any(
        operator in plan
        for operator in ("Join", "Expand", "Python", "Arrow", "SortAggregate")
    )


def test_selecting_one_family_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(
        select_feature_family(
            account_features(read_inventory(spark, small_dir)), "old_instances"
        )
    )
    assert "uptime" in plan and "missing_patch" not in plan and "ec2_state" not in plan

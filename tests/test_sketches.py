"""Compare sketch-based estimates with exact results."""

from collections import Counter, defaultdict

import pytest

from patchgauge.operators import sketches
from patchgauge.queries import reports
from patchgauge.schema import SATURDAY_PATCH_GROUPS
from tests.support import rows, make_server_row, run_duckdb_query, make_table_df


@pytest.fixture(params=["medium_dir", "messy_dir"], scope="module")
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def measured(data_dir):
    return rows(run_duckdb_query(data_dir, "measured_rows"))


def group_values_by_key(records, key_columns, value_column):
    groups = defaultdict(list)
    for row in records:
        groups[tuple(row[name] for name in key_columns)].append(row[value_column])
    return groups


def test_approx_instance_counts_are_within_tolerance(spark, data_dir, measured):
    eligible_rows = [
        row
        for row in measured
        if row["patch_group"] in SATURDAY_PATCH_GROUPS and row["account_id"] is not None
    ]
    resource_ids_by_key = group_values_by_key(
        eligible_rows, ["snapshot_date", "account_id"], "resource_id"
    )
    estimates = rows(reports.approx_instance_count(spark, data_dir))
    assert len(estimates) == len(resource_ids_by_key)
    for row in estimates:
        resource_ids = resource_ids_by_key[row["snapshot_date"], row["account_id"]]
        assert (row["row_count"], row["approx_instances"]) == (
            len(resource_ids),
            pytest.approx(len(set(resource_ids) - {None}), rel=0.05),
        )


def test_large_account_estimate_is_within_three_percent(spark):
    large_df = (
        make_table_df(spark, "server_inventory", [make_server_row()])
        .drop("resource_id")
        .selectExpr("*", "explode(sequence(1, 300000)) AS n")
    )
    estimate = sketches.estimate_instances(
        large_df.selectExpr("*", "string(n % 200000) AS resource_id")
    ).first()
    assert (estimate.row_count, estimate.approx_instances) == (
        300_000,
        pytest.approx(200_000, rel=0.03),
    )


def test_approx_rolling_server_counts_are_within_tolerance(spark, data_dir, measured):
    eligible_rows = [
        row | {"cloud_region": row["cloud_region"] or ""}
        for row in measured
        if row["resource_id"] is not None
    ]
    estimates = rows(reports.approx_rolling_servers(spark, data_dir))
    assert len(estimates) == len(
        group_values_by_key(eligible_rows, ["snapshot_date", "cloud_region"], "row_id")
    )
    for estimate in estimates:
        window_rows = [
            r
            for r in eligible_rows
            if r["cloud_region"] == estimate["cloud_region"]
            and 0 <= (estimate["snapshot_date"] - r["snapshot_date"]).days < 28
        ]
        exact_counts = len({r["resource_id"] for r in window_rows}), len(
            {r["resource_id"] for r in window_rows if r["failed_patches"]}
        )
        assert (
            estimate["approx_servers"],
            estimate["approx_failing_servers"],
        ) == pytest.approx(exact_counts, rel=0.05)


def test_approx_uptime_quantiles_are_within_rank_error(spark, data_dir, measured):
    eligible_rows = [
        row
        for row in measured
        if row["patch_group"] in SATURDAY_PATCH_GROUPS
        and row["uptime_days"] is not None
    ]
    uptimes_by_key = group_values_by_key(
        eligible_rows, ["snapshot_date", "patch_group"], "uptime_days"
    )
    estimates = rows(reports.approx_uptime_quantiles(spark, data_dir))
    assert len(estimates) == len(uptimes_by_key)
    for row in estimates:
        uptimes = uptimes_by_key[row["snapshot_date"], row["patch_group"]]
        assert row["row_count"] == len(uptimes)
        for quantile, value in (
            (0.5, row["p50_days"]),
            (0.9, row["p90_days"]),
            (0.99, row["p99_days"]),
        ):
            assert value in uptimes
            assert (
                sum(uptime < value for uptime in uptimes)
                <= (quantile + 0.005) * len(uptimes) + 1
            )
            assert (
                sum(uptime <= value for uptime in uptimes)
                >= (quantile - 0.005) * len(uptimes) - 1
            )


def test_approx_frequent_missing_patches_are_within_error_bounds(spark, data_dir):
    open_patches = rows(run_duckdb_query(data_dir, "saturday_open_patches"))
    exact_counts = Counter(
        row["kb_id"] for row in open_patches if row["list_column"] == "missing_patch"
    )
    total = exact_counts.total()
    estimates = rows(reports.approx_frequent_missing_patches(spark, data_dir))
    assert {
        kb_id for kb_id, count in exact_counts.items() if count >= 0.005 * total
    } <= {row["kb_id"] for row in estimates}
    for row in estimates:
        assert (
            row["total_mentions"] == total
            and exact_counts[row["kb_id"]] >= 0.004 * total
        )
        assert abs(row["approx_mentions"] - exact_counts[row["kb_id"]]) <= 0.001 * total

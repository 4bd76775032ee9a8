"""Compare each query with its DuckDB reference SQL on the sample and messy datasets."""

import pytest

from patchgauge.operators.features import CORE_FAMILIES, FAMILIES, OPTIONAL_FAMILIES
from patchgauge.queries import drops, features, models, reports, steps, streams, upkeep
from patchgauge.schema import ACCOUNT_KEY
from tests.support import assert_same_rows, run_duckdb_query

QUERIES_WITH_SAME_SQL_NAME = [
    drops.select_input_files,
    drops.route_arrivals,
    drops.reconcile_arrivals,
    features.account_features,
    features.server_flags,
    features.parse_uptime_days,
    features.parse_patch_lists,
    features.count_patches_in_state,
    features.deduplicated_account_features,
    features.features_by_patch_group,
    features.null_policy_impact,
    steps.stringify_columns,
    steps.old_instance_features,
    upkeep.upsert_current_features,
    upkeep.upsert_current_servers,
    upkeep.merge_label_reports,
    upkeep.refresh_features_for_late_rows,
    upkeep.server_status_history,
    reports.quarantine_patch_cells,
    reports.inventory_quality_report,
    reports.patch_group_coverage,
    reports.reconcile_noncompliant_counts,
    reports.label_coverage,
    reports.fleet_rollup,
    reports.worst_servers_per_account,
    reports.account_feature_trends,
    reports.fleet_churn,
    reports.pending_reboot_streaks,
    reports.linked_accounts,
    reports.top_failed_patches,
    reports.missing_patch_backlog,
    reports.patch_remediation_rate,
    reports.patches_failing_together,
    models.regression_metrics,
]
SQL_NAME_BY_QUERY = {query: query.__name__ for query in QUERIES_WITH_SAME_SQL_NAME} | {
    features.write_filtered_snapshot: "saturday_rows",
    features.export_training_csv: "labelled_features",
    steps.filter_patch_group: "saturday_rows",
    steps.join_feature_tables: "account_features",
    steps.write_feature_table: "account_features",
    streams.stream_account_features: "account_features",
    streams.stream_label_join: "training_table",
    streams.stream_offline_alerts: "offline_alerts",
    streams.stream_arrival_dedup: "run_requests",
    streams.stream_upload_bursts: "upload_bursts",
}
COLUMNS_BY_FLAG_STEP = {
    steps.normalize_status: ["ec2_state", "ssm_ping_status"],
    steps.flag_offline: ["is_offline"],
    steps.log_noncompliance: ["noncompliance_log"],
    steps.flag_pending_reboot: ["pending_reboot_flag"],
    steps.flag_platform: ["is_windows", "is_linux"],
}
FEATURE_FAMILIES_BY_STEP = {
    steps.instance_count: ["instance_count"],
    steps.power_state_features: ["power_state"],
    steps.ping_status_features: ["ping_status"],
    steps.noncompliance_score: ["noncompliance_score"],
    steps.pending_reboot_features: ["pending_reboot"],
    steps.pending_reboot_patch_total: ["pending_patches"],
    steps.failed_patch_total: ["failed_patches"],
    steps.missing_patch_total: ["missing_patches"],
    steps.os_mix_features: ["platform_mix"],
    steps.join_core_features: list(CORE_FAMILIES),
    steps.join_optional_features: ["instance_count", *OPTIONAL_FAMILIES],
}


@pytest.mark.parametrize("tables", ["small_dir", "messy_dir"])
@pytest.mark.parametrize("query", SQL_NAME_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = query(spark, data_dir)
    expected = run_duckdb_query(data_dir, SQL_NAME_BY_QUERY[query])
    assert expected.num_rows > 0
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("query", COLUMNS_BY_FLAG_STEP)
def test_flag_step_matches_server_flags_columns(spark, messy_dir, query):
    assert_same_rows(
        query(spark, messy_dir),
        run_duckdb_query(messy_dir, "server_flags").select(
            ["row_id", *COLUMNS_BY_FLAG_STEP[query]]
        ),
    )


@pytest.mark.parametrize("query", FEATURE_FAMILIES_BY_STEP)
def test_family_step_matches_account_features_columns(spark, messy_dir, query):
    columns = [
        column
        for family in FEATURE_FAMILIES_BY_STEP[query]
        for column in FAMILIES[family]
    ]
    assert_same_rows(
        query(spark, messy_dir),
        run_duckdb_query(messy_dir, "account_features").select(
            [*ACCOUNT_KEY, *columns]
        ),
    )

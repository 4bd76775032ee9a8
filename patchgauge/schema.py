"""Column names and declared schemas of the inputs and of the account feature table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# The maintenance windows that are reported on, and the uptime above which a server counts as old.
SATURDAY_PATCH_GROUPS = ("sat_22:00", "sat_22:00_rollingreboot")
OLD_UPTIME_THRESHOLD_DAYS = 365

# Inventory column -> its header in row 1 of a workbook.
SHEET_HEADERS = {
    "account_id": "AccountId",
    "account_name": "AccountName",
    "cloud_region": "Region",
    "resource_id": "ResourceId",
    "patch_group": "PatchGroup",
    "ec2_state": "EC2-State",
    "ssm_ping_status": "ssm_ping_status",
    "total_noncompliant_count": "TotalNonCompliantCount",
    "installed_pending_reboot": "InstalledPendingReboot",
    "failed_patch": "FailedPatch",
    "missing_patch": "MissingPatch",
    "platform_details": "PlatformDetails",
    "uptime": "Uptime",
}
SHEET_COLUMNS = tuple(SHEET_HEADERS)
REQUIRED_COLUMNS = tuple(
    name for name in SHEET_COLUMNS if name not in ("account_name", "cloud_region")
)

# Patch-list column -> the state, in lower case, in which one of its patches counts as open.
OPEN_PATCH_STATES = {
    "installed_pending_reboot": "installedpendingreboot",
    "failed_patch": "failed",
    "missing_patch": "missing",
}

# The account features as CSV files and workbooks spell them, in feature order.
FEATURE_HEADERS = (
    "Patch_Group_Instances",
    "Stopped_Instances",
    "Running_Instances",
    "Stopped_Instances_Percentage",
    "Offline_Instances",
    "Online_Instances",
    "Offline_Instances_Percentage",
    "Total_NonCompliance_Log_Score",
    "Pending_Reboot_Instances",
    "Pending_Reboot_Percentage",
    "Total_Pending_Reboot_Patch_Count",
    "Total_Failed_Patch_Patch_Count",
    "Total_Missing_Patch_Count",
    "Windows_Count",
    "Linux_Count",
    "Windows_Percentage",
    "Linux_Percentage",
    "Old_Instance_Count",
    "Old_Instance_Percentage",
)
FEATURES = tuple(header.lower() for header in FEATURE_HEADERS)
FEATURE_TYPES = {
    name: "double" if name.endswith(("_percentage", "_score")) else "bigint"
    for name in FEATURES
}
FEATURE_FIELDS = ", ".join(f"{name} {kind}" for name, kind in FEATURE_TYPES.items())
# The column of features by name, in tables whose features are the user's own.
FEATURE_MAP_COLUMN = "feature_values"

LABEL_COLUMN = "compliance_percentage"
LABEL_HEADER = "CompliancePercentage"

ACCOUNT_KEY = ("snapshot_date", "account_id")
ACCOUNT_KEY_FIELDS = "snapshot_date date, account_id string"
ACCOUNT_FEATURES_SCHEMA = f"{ACCOUNT_KEY_FIELDS}, {FEATURE_FIELDS}"

SHEET_FIELDS = ", ".join(f"{name} string" for name in SHEET_COLUMNS)
INVENTORY_SCHEMA = (
    f"row_id bigint, snapshot_date date, loaded_at timestamp, {SHEET_FIELDS}"
)

TABLE_SCHEMAS = {
    "server_inventory": INVENTORY_SCHEMA,
    "drop_files": "file_uri string, modified_at timestamp, size_bytes bigint, file_bytes binary",
    "arrival_events": "message_id bigint, sent_at timestamp, payload string",
    "compliance_labels": (
        "label_id bigint, account_id string, account_name string, snapshot_date date, "
        "compliance_percentage double, reported_at timestamp"
    ),
    "training_files": "file_id bigint, file_uri string, modified_at timestamp, csv_text string",
}


def require_columns(frame: DataFrame, names: Iterable[str], what: str) -> None:
    """Raise ``ValueError``, before any job starts, if ``frame`` lacks one of the named columns."""
    present = set(frame.columns)
    absent = [name for name in names if name not in present]
    if absent:
        raise ValueError(f"{what} lacks required columns: {', '.join(absent)}")

"""Column expressions that derive server status from an inventory row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patchgauge.functions.text import (
    parse_decimal,
    is_one_of,
    contains_ignore_case,
    full_match_pattern,
)


def is_stopped() -> Column:
    return is_one_of(F.col("ec2_state"), "stopped")


def is_running() -> Column:
    return is_one_of(F.col("ec2_state"), "running")


def is_offline() -> Column:
    """Check whether the SSM agent lost its connection or never reported. Inactive is neither offline nor online."""
    return is_one_of(F.col("ssm_ping_status"), "connectionlost", "")


def is_online() -> Column:
    return is_one_of(F.col("ssm_ping_status"), "online")


def is_pending_reboot(is_parsed: bool = False) -> Column:
    """Check whether the pending-reboot list is non-empty. If unparsed, any non-blank text but ``[]`` counts, even if malformed."""
    if is_parsed:
        return F.expr("coalesce(array_size(installed_pending_reboot), 0) > 0")
    return ~is_one_of(F.col("installed_pending_reboot"), "[]", "")


def is_windows() -> Column:
    return contains_ignore_case(F.col("platform_details"), "windows")


def is_linux() -> Column:
    return contains_ignore_case(F.col("platform_details"), "linux")


def reported_open_patches() -> Column:
    """Return the server's self-reported open patch count, or null if it is not a decimal number."""
    return parse_decimal(F.col("total_noncompliant_count"))


def noncompliance_log() -> Column:
    """Return ln(1 + reported open patches) to limit the influence of outliers; null for counts of -1 or less."""
    return F.log1p(reported_open_patches())


def uptime_contains_days() -> Column:
    return contains_ignore_case(F.col("uptime"), "days")


def uptime_days() -> Column:
    """Extract the day count from an uptime such as ``412 days``; null for any other format."""
    days_pattern = full_match_pattern("([+-]?[0-9]++) ++days")
    return F.when(
        F.col("uptime").rlike(days_pattern), F.regexp_extract("uptime", days_pattern, 1)
    ).try_cast("bigint")

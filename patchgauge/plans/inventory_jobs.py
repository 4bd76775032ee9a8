"""Jobs that publish the filtered snapshot and the account features of an inventory table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patchgauge.operators.features import (
    DEFAULT_RULES,
    FAMILIES,
    FeatureRules,
    account_features,
    join_feature_families,
    select_feature_family,
)
from patchgauge.operators.inventory import filter_patch_groups
from patchgauge.schema import (
    ACCOUNT_KEY,
    ACCOUNT_KEY_FIELDS,
    FEATURE_TYPES,
    SATURDAY_PATCH_GROUPS,
)
from patchgauge.session import run_together
from patchgauge.storage.partitioned import publish, publish_by_snapshot
from patchgauge.storage.scratch import materialize


def write_filtered_snapshot(
    inventory: DataFrame,
    output_dir: str,
    patch_groups: Sequence[str] = SATURDAY_PATCH_GROUPS,
) -> DataFrame:
    """Filter ``inventory`` to the given patch groups and overwrite its snapshot partitions in ``filtered_snapshot``."""
    return publish_by_snapshot(
        filter_patch_groups(inventory, patch_groups),
        output_dir,
        "filtered_snapshot",
        inventory,
    )


def write_account_features(
    inventory: DataFrame, output_dir: str, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the features for ``inventory`` and overwrite its snapshot partitions in ``account_features``."""
    return publish_by_snapshot(
        account_features(inventory, rules), output_dir, "account_features", inventory
    )


def refresh_families(
    inventory: DataFrame,
    output_dir: str,
    families: Sequence[str] = tuple(FAMILIES),
    rules: FeatureRules = DEFAULT_RULES,
) -> None:
    """Overwrite the tables of the given feature families, using a single scan of only the required columns."""
    columns = [column for family in families for column in FAMILIES[family]]
    features = materialize(
        account_features(inventory, rules).select(*ACCOUNT_KEY, *columns)
    )
    write_tasks = [
        partial(publish, select_feature_family(features, family), output_dir, family)
        for family in families
    ]
    run_together(inventory.sparkSession, write_tasks)


def read_assembled_families(
    spark: SparkSession, output_dir: str, families: Sequence[str] = tuple(FAMILIES)
) -> DataFrame:
    """Read the tables of the given feature families and join them into one feature table."""

    def read_family(family: str) -> DataFrame:
        fields = ", ".join(f"{name} {FEATURE_TYPES[name]}" for name in FAMILIES[family])
        return spark.read.schema(f"{ACCOUNT_KEY_FIELDS}, {fields}").parquet(
            f"{output_dir}/{family}"
        )

    return join_feature_families({family: read_family(family) for family in families})

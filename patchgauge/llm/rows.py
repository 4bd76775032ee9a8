"""Restore duplicate rows that were collapsed so that each distinct row is processed only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_LENGTH = 1 << 16


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its count in ``count_col``, which must be positive, and drop that column.

    Rows are exploded in chunks, so a count in the billions does not require an array of that length.
    """
    chunks_df = rows.withColumn(
        "made", F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(RUN_LENGTH)))
    )
    copy_indices = F.sequence(
        F.lit(1), F.least(F.col(count_col) - F.col("made"), F.lit(RUN_LENGTH))
    )
    return chunks_df.withColumn("made", F.explode(copy_indices)).drop("made", count_col)

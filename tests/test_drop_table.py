"""Tests for DropTable, which writes one output partition per drop."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patchgauge.functions.uris import output_folder_name
from patchgauge.session import create_local_dataframe
from patchgauge.storage.partitioned import DropTable
from tests.support import rows


@pytest.fixture
def numbers(spark, out):
    return DropTable(spark, out, "number int", "number")


def make_drops_df(spark, **values_by_folder):
    return create_local_dataframe(
        spark,
        [(folder, n) for folder, values in values_by_folder.items() for n in values],
        "folder string, number int",
    )


def test_tasks_overwrite_one_file_per_drop_in_place(spark, numbers, out):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    numbers.replace_all(make_drops_df(session, a=range(7), b=[7], c=[8]).repartition(3))
    files = sorted(Path(out).glob("drop=*/*"))
    assert len(files) == 3
    assert rows(numbers.read(), "number") == list(zip(range(9)))

    numbers.replace_drops(make_drops_df(spark, a=[9]), make_drops_df(spark, b=[None]))
    assert rows(spark.read.parquet(out), "folder", "number") == [("a", 9), ("c", 8)]
    numbers.replace_all(make_drops_df(spark, b=[1]))
    assert rows(spark.read.parquet(out), "folder", "number") == [("b", 1)]
    assert sorted(Path(out).glob("drop=*/*")) == files


def test_replaces_partitions_written_with_other_file_names(spark, numbers, out):
    existing_df = make_drops_df(spark, a=[1], b=[2], c=[3]).withColumn(
        "drop", output_folder_name(F.col("folder"))
    )
    existing_df.write.partitionBy("drop").parquet(out)
    numbers.replace_drops(
        make_drops_df(spark, a=[4], d=[5]), make_drops_df(spark, b=[None])
    )
    assert rows(numbers.read(), "folder", "number") == [("a", 4), ("c", 3), ("d", 5)]


def test_only_large_drops_get_dictionary_encoding_and_statistics_regardless_of_batch_size(
    spark, numbers, out
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    numbers.replace_all(make_drops_df(session, few=range(3), many=range(3, 503)))
    assert sorted(rows(numbers.read(), "number")) == list(zip(range(503)))
    small_row_group, large_row_group = (
        pq.read_metadata(path).row_group(0)
        for path in sorted(Path(out).glob("drop=*/*"))
    )
    assert (
        not small_row_group.column(1).has_dictionary_page
        and not small_row_group.column(1).is_stats_set
    )
    assert (
        large_row_group.column(1).has_dictionary_page
        and large_row_group.column(1).is_stats_set
    )
    assert small_row_group.column(0).statistics.min == "few"

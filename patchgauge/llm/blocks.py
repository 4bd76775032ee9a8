"""Block-partitioned corpus for operators that need a lookup at every position of every text.

One row per position would be many times the size of the text. Instead, documents are hash-partitioned into blocks by
id and text, and each block sends its records to buckets as *messages*: one row per (block, bucket), with the records
packed into a binary column. Responses come back in request order, so neither side has to include positions.

Each block deduplicates its keys before sending, which mitigates key skew like a partial aggregation. The text is
shuffled once, and Spark reuses that shuffle for every pass. Block contents are deterministic, so a retried task sends
the same requests in the same order.
"""

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchgauge.arrays import to_binary_array, flatten_bytes, find_runs
from patchgauge.llm.rows import repeat_rows
from patchgauge.operators.joins import join_lookup, semi_join_keys, anti_join_keys
from patchgauge.session import get_cpu_bound_partition_count
from patchgauge.storage.scratch import materialize

BLOCK_BYTES = 1 << 22
MESSAGE_SCHEMA = "block long, bucket long, records binary"
MAX_ID = np.iinfo(np.int64).max


def pack_messages(
    records: np.ndarray, block: np.ndarray | int, bucket: np.ndarray | int
) -> pa.Table:
    """Pack each run of records with the same block and bucket into one message row."""
    block, bucket = (
        np.broadcast_to(np.asarray(ids, np.int64), len(records))
        for ids in (block, bucket)
    )
    starts, _ = find_runs(block, bucket)
    packed = to_binary_array(
        records.view(np.uint8), np.append(starts, len(records)) * records.itemsize
    )
    return pa.table(
        {"block": block[starts], "bucket": bucket[starts], "records": packed}
    )


def unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked records and the block id of each record."""
    data, offsets = flatten_bytes(messages["records"])
    return data.view(dtype), np.repeat(
        messages["block"].to_numpy(), np.diff(offsets) // np.dtype(dtype).itemsize
    )


def process_requests_by_bucket(
    requests: DataFrame, handler: Callable[[int, pa.Table], pa.Table]
) -> DataFrame:
    """Apply ``handler`` to each bucket's messages. Block state messages (negative buckets) pass through unchanged."""

    def process_bucket(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        return messages if bucket < 0 else handler(bucket, messages)

    return requests.groupBy("bucket").applyInArrow(process_bucket, MESSAGE_SCHEMA)


@dataclass(frozen=True)
class Block:
    """The documents of one block, sorted by id and then text, with the block's incoming messages in ``mail``.

    Each document represents ``times`` identical input rows.
    """

    number: int
    bucket_count: int
    doc_ids: pa.Array
    texts: pa.Array
    times: pa.Array
    is_copy: np.ndarray
    mail: pa.Table | None

    @property
    def ranks(self) -> np.ndarray:
        """Document ids as a NumPy array, with nulls replaced by ``MAX_ID`` so that they sort last."""
        return self.doc_ids.fill_null(MAX_ID).to_numpy()

    def send(self, records: np.ndarray, sorted_keys: np.ndarray) -> pa.Table:
        """Build messages that route each record to a bucket by the upper 32 bits of its 64-bit key."""
        return pack_messages(
            records,
            self.number,
            (sorted_keys >> 32) * np.uint64(self.bucket_count) >> 32,
        )

    def answers(self, dtype: np.dtype) -> np.ndarray:
        return unpack_messages(
            self.mail.filter(pc.greater_equal(self.mail["bucket"], 0)).sort_by(
                "bucket"
            ),
            dtype,
        )[0]

    def write_note(self, records: np.ndarray) -> pa.Table:
        """Build a state message that is passed unchanged to this block's next pass."""
        return pack_messages(records, self.number, -1 - self.number)

    def note(self, dtype: np.dtype) -> np.ndarray:
        return unpack_messages(
            self.mail.filter(pc.less(self.mail["bucket"], 0)), dtype
        )[0]


class BlockedCorpus:
    """Documents partitioned into blocks of about ``block_bytes``, with an equal number of buckets.

    A document whose full text also appears under a smaller id is flagged as a duplicate (``is_copy``). All of its
    windows are known to be repeats, so operators send no requests for it, and a large duplicate group costs no more
    than one document. Rows with a shared or null id are distributed by text, and identical rows are collapsed before
    the shuffle, so no single key can skew a block.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        texts = docs.selectExpr(
            "CAST(doc_id AS long) AS doc_id",
            "CAST(coalesce(text, '') AS binary) AS text",
        )
        texts = texts.withColumn("ticket", F.xxhash64("doc_id", "text"))
        digests = texts.selectExpr(
            "doc_id",
            "ticket",
            "unhex(sha2(text, 256)) AS digest",
            "length(text) AS size",
        )
        digests = materialize(_count_duplicate_rows(digests))
        # Add a per-document overhead: the id and offsets take space even when the text is empty.
        total_bytes, max_row_count = (
            digests.agg(F.sum(F.col("size") + 64), F.max("times")).fillna(0).first()
        )
        self.block_count = max(
            math.ceil(total_bytes / block_bytes),
            get_cpu_bound_partition_count(docs.sparkSession),
        )

        groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("members")
        )
        duplicates = join_lookup(
            digests, groups.filter("members > 1"), "digest"
        ).filter("doc_id > first_id")
        rows = texts.withColumn("times", F.lit(1).cast("long"))
        if max_row_count > 1:
            repeated = digests.filter("times > 1")
            deduplicated = _count_duplicate_rows(
                semi_join_keys(texts, repeated, ["ticket"])
            )
            rows = anti_join_keys(rows, repeated, ["ticket"]).unionByName(deduplicated)
        rows = rows.unionByName(
            duplicates.select("doc_id", "ticket", "digest"), allowMissingColumns=True
        )
        self._rows = rows.withColumn(
            "block", F.pmod("ticket", F.lit(self.block_count))
        ).drop("ticket")

    def map(
        self,
        func: Callable[[Block], pa.Table],
        messages: DataFrame | None = None,
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Run one pass, applying ``func`` to every block, cogrouped with its ``messages`` if given."""
        bucket_count = self.block_count

        def apply_with_messages(
            key: tuple[pa.Scalar, ...], rows: pa.Table, received: pa.Table
        ) -> pa.Table:
            return func(_build_block(key[0].as_py(), bucket_count, rows, received))

        def apply_without_messages(
            key: tuple[pa.Scalar, ...], rows: pa.Table
        ) -> pa.Table:
            return apply_with_messages(key, rows, None)

        blocks = self._rows.groupBy("block")
        if messages is None:
            return blocks.applyInArrow(apply_without_messages, schema)
        return blocks.cogroup(messages.groupBy("block")).applyInArrow(
            apply_with_messages, schema
        )

    def finish(
        self, func: Callable[[Block], pa.Table], messages: DataFrame, schema: str
    ) -> DataFrame:
        """Run the final pass. ``func`` returns one row per document, which is expanded to one row per input row."""

        def apply_with_row_counts(block: Block) -> pa.Table:
            return func(block).append_column("times", block.times)

        return repeat_rows(
            self.map(apply_with_row_counts, messages, f"{schema}, times long"), "times"
        )


def _count_duplicate_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(df.columns).agg(F.count("*").alias("times"))


def _build_block(
    block_id: int, bucket_count: int, rows: pa.Table, messages: pa.Table | None
) -> Block:
    duplicate_markers = rows.filter(rows["digest"].is_valid())
    docs = rows.filter(rows["digest"].is_null()).sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    )
    doc_ids = docs["doc_id"].combine_chunks()
    texts = docs["text"].combine_chunks()
    # Ids are not unique, so match duplicate markers on both the id and the text digest.
    duplicate_keys = set(
        zip(
            duplicate_markers["doc_id"].to_pylist(),
            duplicate_markers["digest"].to_pylist(),
        )
    )
    is_duplicate = np.zeros(len(docs), bool)
    for row in np.flatnonzero(
        pc.is_in(doc_ids, duplicate_markers["doc_id"].combine_chunks())
    ):
        is_duplicate[row] = (
            doc_ids[row].as_py(),
            hashlib.sha256(texts[row].as_buffer()).digest(),
        ) in duplicate_keys
    return Block(
        block_id,
        bucket_count,
        doc_ids,
        texts,
        docs["times"].combine_chunks(),
        is_duplicate,
        messages,
    )


class FrequencyEstimator:
    """Estimates the corpus-wide frequency of each of a block's 64-bit keys, using four bytes per key.

    The estimate is a *magnitude*, approximately log2 of the count. It is 0 only for a key that occurs once. Keys are
    truncated in requests, so about 1 in 500 unique keys is reported as repeated. There are no false negatives.
    """

    MAGNITUDE_BITS = 4
    MAX_MAGNITUDE = (1 << MAGNITUDE_BITS) - 1

    @classmethod
    def questions(cls, block: Block, keys: np.ndarray) -> pa.Table:
        keys = np.sort(keys)
        starts, counts = find_runs(keys)
        magnitudes = np.minimum(cls._magnitudes(counts), cls.MAX_MAGNITUDE)
        return block.send(
            keys[starts].astype(np.uint32) << cls.MAGNITUDE_BITS | magnitudes,
            keys[starts],
        )

    @classmethod
    def count(cls, requests: DataFrame) -> DataFrame:
        def aggregate_bucket(bucket: int, messages: pa.Table) -> pa.Table:
            records, blocks = unpack_messages(messages, np.uint32)
            # Pack each record's index into the lower 32 bits and sort directly, which is much faster than argsort.
            indexed = np.sort(
                records.astype(np.uint64) << 32
                | np.arange(len(records), dtype=np.uint64)
            )
            starts, lengths = find_runs(indexed >> (32 + cls.MAGNITUDE_BITS))
            totals = np.add.reduceat(
                np.uint64(1) << (indexed >> 32 & np.uint64(cls.MAX_MAGNITUDE)), starts
            )
            magnitudes = np.empty(len(records), np.uint8)
            magnitudes[indexed.astype(np.uint32)] = np.repeat(
                cls._magnitudes(totals), lengths
            )
            return pack_messages(magnitudes, blocks, bucket)

        return process_requests_by_bucket(requests, aggregate_bucket)

    @staticmethod
    def answers(block: Block, keys: np.ndarray) -> np.ndarray:
        """Return the magnitude of each of the ``keys`` that the block requested in its previous pass."""
        return block.answers(np.uint8)[np.unique(keys, return_inverse=True)[1]]

    @staticmethod
    def _magnitudes(counts: np.ndarray) -> np.ndarray:
        magnitudes = np.zeros(len(counts), np.uint8)
        repeated = np.flatnonzero(counts > 1)
        magnitudes[repeated] = np.log2(counts[repeated])
        return magnitudes

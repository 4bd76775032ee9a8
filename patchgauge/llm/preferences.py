"""Convert pairs of chosen and rejected conversations into a prompt and two masked completions.

The prompt is the longest common prefix of turns in the two conversations, rendered once. A pair's turns are grouped
into *parts* of bounded size. Typical conversations have a single part. To handle skew, a very long conversation, or a
placeholder id that many conversations share, is spread across many rows and tasks. Only digests are shuffled to size
the parts and to find where the two sides diverge; the text is shuffled once.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchgauge import arrays
from patchgauge.operators.joins import join_lookup
from patchgauge.storage.scratch import materialize

SIDES = ("chosen", "rejected")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Pre-tokenisation pattern that byte-level BPE vocabularies apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY_BYTES = 1 << 25
ROWS_AT_ONCE = 256
# A turn number is skewed if more than this many distinct turns in a pair share it.
MAX_TIES = 16

FORMATTED_SCHEMA = (
    "conv_id long, part struct<turn: long, share: long>, n_prompt_turns int, n_chosen_turns int, n_rejected_turns int, "
    "prompt string, prompt_ids array<int>, chosen string, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected string, rejected_ids array<int>, rejected_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.

    The two special tokens take the first ids after the vocabulary. Inside a text, they are tokenised as plain text.
    """

    ranks: dict[bytes, int]
    trained_roles: tuple[str, ...] = ("assistant",)

    @classmethod
    def from_rank_file(cls, path: str) -> "ChatTemplate":
        """Read a byte-level BPE vocabulary with one base64-encoded token and its rank per line."""
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})


def split_at_divergence(
    chosen: DataFrame, rejected: DataFrame, turns_per_part: int = 1024
) -> DataFrame:
    """Pair two tables of ``conv_id``, ``turn``, ``role`` and ``text``, and split each pair where it diverges.

    Returns ``conv_id``, ``part`` and the turn arrays ``prompt``, ``chosen`` and ``rejected``. Concatenating a pair's
    rows in ``part`` order gives the full pair. A part covers a range of ``turns_per_part`` turn numbers. A range with a
    skewed turn number is split by turn number, then by hash into shards of at most about ``turns_per_part`` turns.

    Turns are ordered by number, shard, role and text, and are equal if their role and text match. A null turn number is
    treated as -1, and a null role or text as empty. Duplicate rows count once. The prompt is empty if one side is
    missing, and the completions are empty if both sides are identical. Turns with a null id cannot be grouped, so each
    forms its own pair.
    """
    side_dfs = [
        df.select(*_turn_columns(), F.lit(side).alias("side"))
        for side, df in zip(SIDES, (chosen, rejected))
    ]
    partition_columns = {
        "range": F.col("turn") - F.col("turn") % turns_per_part,
        "lot": F.xxhash64("role", "text"),
    }
    turns = side_dfs[0].union(side_dfs[1]).withColumns(partition_columns)

    hashed_turns = materialize(
        turns.filter("conv_id IS NOT NULL").withColumn("text", F.sha2("text", 256))
    )
    skewed_ranges = materialize(_find_skewed_ranges(hashed_turns, turns_per_part))
    digests = (
        _assign_parts(hashed_turns, skewed_ranges)
        .groupBy("conv_id", "part")
        .agg(*map(_turns_for_side, SIDES))
    )
    preceding_parts = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    differences = digests.selectExpr("conv_id", "part", "chosen != rejected AS differs")
    divergence_flags = differences.select(
        "conv_id",
        "part",
        F.bool_or("differs").over(preceding_parts).alias("has_forked"),
    )

    turns_and_flags = _assign_parts(turns, skewed_ranges).unionByName(
        divergence_flags.filter("has_forked"), allowMissingColumns=True
    )
    parts = turns_and_flags.groupBy("conv_id", "part").agg(
        *map(_turns_for_side, SIDES), F.bool_or("has_forked").alias("has_forked")
    )
    first_difference_sql = "array_position(zip_with(chosen, rejected, (a, b) -> a <=> b) || array(false), false)"
    return parts.withColumn(
        "shared", F.expr(f"IF(has_forked, 0, int({first_difference_sql}) - 1)")
    ).selectExpr(
        "conv_id",
        "part",
        "slice(chosen, 1, shared) AS prompt",
        *(f"slice({side}, shared + 1, size({side})) AS {side}" for side in SIDES),
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Return the rows of ``split_at_divergence`` with the prompt and completions rendered as text and token ids.

    Each completion has a loss mask that covers the text and end token of every turn by a trained role. Turns are
    tokenised independently, so concatenating the prompt's ids and a completion's gives those of the full conversation.
    """

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        renderer = _ChatRenderer(template)
        for batch in batches:
            yield from (
                renderer.rows(batch.slice(start, ROWS_AT_ONCE))
                for start in range(0, len(batch), ROWS_AT_ONCE)
            )

    return split_at_divergence(chosen, rejected, turns_per_part).mapInArrow(
        render_batches, FORMATTED_SCHEMA
    )


def _turn_columns() -> list[Column]:
    text_columns = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    return [
        F.col("conv_id").cast("long"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        *text_columns,
    ]


def _find_skewed_ranges(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each pair's ranges that have a skewed turn number, with the shard count (``shares``) the worst needs."""
    tie_counts = turns.groupBy("conv_id", "range", "turn").agg(
        F.count_distinct("lot").alias("ties")
    )
    n_shards = F.ceil(F.max("ties") / turns_per_part).alias("shares")
    return (
        tie_counts.filter(F.col("ties") > MAX_TIES)
        .groupBy("conv_id", "range")
        .agg(n_shards)
    )


def _assign_parts(turns: DataFrame, skewed_ranges: DataFrame) -> DataFrame:
    shard = F.when(F.col("conv_id").isNull(), F.col("lot")).otherwise(
        F.pmod("lot", "shares")
    )
    turn = F.when(shard.isNull(), F.col("range")).otherwise(F.col("turn"))
    part = F.struct(turn.alias("turn"), F.coalesce(shard, F.lit(0)).alias("share"))
    with_shard_counts = join_lookup(turns, skewed_ranges, ["conv_id", "range"], "left")
    return with_shard_counts.select(
        "conv_id", part.alias("part"), "side", "turn", "role", "text"
    )


def _turns_for_side(side: str) -> Column:
    sorted_turns_sql = (
        f"sort_array(collect_set(IF(side = '{side}', struct(turn, role, text), NULL)))"
    )
    return F.expr(
        f"transform({sorted_turns_sql}, turn -> named_struct('role', turn.role, 'text', turn.text)) AS {side}"
    )


class _ChatRenderer:
    def __init__(self, template: ChatTemplate):
        encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=template.ranks,
            special_tokens={},
        )
        self._encode = encoding.encode_ordinary
        self._trained_roles = template.trained_roles
        self._start_id = encoding.n_vocab
        self._end_id = encoding.n_vocab + 1

    def rows(self, pairs: pa.RecordBatch) -> pa.RecordBatch:
        columns = {"conv_id": pairs["conv_id"], "part": pairs["part"]}
        columns |= {
            f"n_{name}_turns": pairs[name].value_lengths()
            for name in ("prompt", *SIDES)
        }
        for name in ("prompt", *SIDES):
            texts, ids, masks = zip(*map(self._conversation, pairs[name].to_pylist()))
            offsets = arrays.lengths_to_offsets(
                np.array([len(row_ids) for row_ids in ids])
            ).astype(np.int32)
            columns |= {
                name: pa.array(texts),
                f"{name}_ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
            }
            if name in SIDES:
                columns[f"{name}_mask"] = pa.ListArray.from_arrays(
                    offsets, np.concatenate(masks)
                )
        return pa.record_batch(columns)

    def _conversation(
        self, turns: list[dict[str, str]]
    ) -> tuple[str, np.ndarray, np.ndarray]:
        ids, mask = [], []
        for turn in turns:
            header = [self._start_id, *self._encode(turn["role"] + "\n")]
            body = [*self._encode(turn["text"]), self._end_id]
            footer = self._encode("\n")
            ids += header + body + footer
            mask += (
                [False] * len(header)
                + [turn["role"] in self._trained_roles] * len(body)
                + [False] * len(footer)
            )
        text = "".join(
            f"{TURN_START}{turn['role']}\n{turn['text']}{TURN_END}\n" for turn in turns
        )
        return text, np.array(ids, np.int32), np.array(mask, bool)

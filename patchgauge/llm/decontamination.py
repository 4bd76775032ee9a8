"""Detect benchmark items in documents, including paraphrased ones, using latent semantic retrieval.

Overlapping passages of each document are compared with the items by cosine similarity in a latent space. A passage
is a candidate if both its similarity to an item and its projection onto that item are large enough. Candidates are
verified by word-level longest common subsequence (LCS), with a lower threshold if the item's answer is also present.

The benchmark is processed in shards of bounded size. Each shard's latent space and items are shipped to the tasks, so
document text is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from patchgauge import arrays
from patchgauge.llm.latent import (
    SEGMENT_WORDS,
    Segments,
    fit_latent_space,
    hash_words,
    sum_selected_rows,
)
from patchgauge.llm.text_arrays import text_slices
from patchgauge.storage.scratch import materialize

# Longer items are split into chunks of at most this many words, which are matched separately.
CHUNK_WORDS = 120
TRAILING_WORDS = 5
PASSAGE_BATCH_SIZE = 2048

CHUNK_SCHEMA = "item_id long, words binary, answer binary"
LEAK_FIELDS = {
    "item_id": pa.int64(),
    "cosine": pa.float64(),
    "overlap": pa.float64(),
    "has_answer": pa.bool_(),
}
LEAK_LIST_TYPE = pa.list_(pa.struct(LEAK_FIELDS))


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a passage leaks a benchmark item.

    In a latent space of ``rank`` dimensions, a candidate needs a cosine similarity of at least ``min_cosine`` with the
    item, and a projection onto it of at least ``min_extent`` times the item's norm. The *overlap* is the smaller of
    the fraction of the item's words in the LCS and the fraction of its IDF weight in the weighted LCS, so frequent
    words alone cannot produce a match. A leak requires ``min_overlap``, or ``min_overlap_with_answer`` if the answer
    appears verbatim. It also requires ``min_words`` words in the LCS: shorter items are indistinguishable from chance
    matches and are never reported.

    The corpus is scanned three times for every ``shard_words`` words of the benchmark. More items per dimension in a
    shard means more false-positive candidates to verify.
    """

    rank: int = 128
    min_cosine: float = 0.35
    min_extent: float = 0.35
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_words: int = 8
    shard_words: int = 1_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id`` and a ``leaks`` array for every input row.

    Each leak is a struct of ``item_id``, ``cosine``, ``overlap`` and ``has_answer``, and the array is sorted by item.
    An item appears once per matched chunk, with the scores of the best passage.

    ``benchmark`` has an integer ``item_id``, ``text`` and an optional ``answer``, which defaults to the last five
    words of each chunk. Matching ignores case and punctuation. Null texts are treated as empty, duplicate items count
    once, and ids may be null or non-unique.
    """
    return docs.select(
        "doc_id", _build_leaks_column(docs, benchmark, rules).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the rows for which ``find_leaks`` reports no leaks."""
    return docs.where(F.size(_build_leaks_column(docs, benchmark, rules)) == 0)


def weighted_lcs(
    queries: np.ndarray, weights: np.ndarray, passages: np.ndarray
) -> np.ndarray:
    """Return the maximum weight of a common subsequence for each row. With unit weights, this is the LCS length."""
    scores = np.zeros((passages.shape[1] + 1, len(passages)), weights.dtype)
    passages = passages.T.copy()
    for term, weight in zip(queries.T, weights.T):
        np.maximum(
            scores[1:], scores[:-1] + (passages == term) * weight, out=scores[1:]
        )
        np.maximum.accumulate(scores, out=scores)
    return scores[-1]


def _build_leaks_column(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> Column:
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"),
        F.make_valid_utf8("text"),
        F.make_valid_utf8(answer),
    )
    chunks = items.toDF("item_id", "text", "answer").mapInArrow(
        _chunk_benchmark_items, CHUNK_SCHEMA
    )
    chunks = materialize(
        chunks.where(F.length("words") / 8 >= rules.min_words).distinct()
    )
    shard_count = math.ceil(
        (chunks.agg(F.sum(F.length("words") / 8)).first()[0] or 0) / rules.shard_words
    )
    leak_columns = [F.array().cast(from_arrow_type(LEAK_LIST_TYPE))]
    for shard_id in range(shard_count):
        shard = chunks.where(
            F.pmod(F.xxhash64(*chunks.columns), F.lit(shard_count)) == shard_id
        ).toArrow()
        leak_columns.append(
            _BenchmarkIndex(docs, shard.sort_by("words"), rules).search(
                F.make_valid_utf8("text")
            )
        )
    return F.sort_array(F.concat(*leak_columns))


def _chunk_benchmark_items(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def tokenize(texts: pa.Array) -> Iterator[np.ndarray]:
        hashes, counts = hash_words(texts)
        return (
            hashes[start:end]
            for start, end in pairwise(arrays.lengths_to_offsets(counts))
        )

    schema = pa.schema(
        {"item_id": pa.int64(), "words": pa.binary(), "answer": pa.binary()}
    )
    for batch in batches:
        rows = []
        for item_id, words, answer in zip(
            batch["item_id"].to_pylist(),
            tokenize(batch["text"]),
            tokenize(batch["answer"]),
        ):
            for chunk in (
                np.array_split(words, math.ceil(len(words) / CHUNK_WORDS))
                if len(words)
                else ()
            ):
                chunk_answer = answer if len(answer) else chunk[-TRAILING_WORDS:]
                rows.append(
                    {
                        "item_id": item_id,
                        "words": chunk.tobytes(),
                        "answer": chunk_answer.tobytes(),
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, schema)


class _BenchmarkIndex:
    """Latent-space search index over one benchmark shard."""

    def __init__(self, docs: DataFrame, shard: pa.Table, rules: LeakRules):
        words = [
            np.frombuffer(packed, np.uint64) for packed in shard["words"].to_pylist()
        ]
        answers = [
            np.frombuffer(packed, np.uint64) for packed in shard["answer"].to_pylist()
        ]
        self._space = fit_latent_space(docs, words, rules.rank)
        self._rules = rules
        self._item_ids = shard["item_id"].to_pylist()
        self._sizes = np.array([len(chunk) for chunk in words])
        self._answers = answers
        self._pieces = Segments.of(
            np.concatenate(words), self._sizes, self._space.vocabulary
        )

        vectors = np.add.reduceat(
            sum_selected_rows(self._space.word_vectors, self._pieces.terms),
            self._pieces.offsets[:-1],
        )
        self._norms = np.linalg.norm(vectors, axis=1).clip(np.finfo(np.float32).tiny)
        self._directions = vectors / self._norms[:, None]
        # Compare each chunk with the shortest passages that can contain it. Lengths are powers of two, in segments.
        lengths = 2 ** np.ceil(np.log2(self._sizes / SEGMENT_WORDS + 0.5)).clip(
            1
        ).astype(int)
        self._by_length = {
            int(length): np.flatnonzero(lengths == length)
            for length in np.unique(lengths)
        }

    def search(self, text: Column) -> Column:
        @F.arrow_udf(from_arrow_type(LEAK_LIST_TYPE))
        def detect_leaks(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    leaks
                    for part in text_slices(texts)
                    for leaks in self._scan(texts[part])
                ],
                LEAK_LIST_TYPE,
            )

        return detect_leaks(text)

    def _scan(self, texts: pa.Array) -> list[list[tuple]]:
        hashes, counts = hash_words(texts)
        segments = Segments.of(hashes, counts, self._space.vocabulary)
        word_offsets = arrays.lengths_to_offsets(counts)
        best = defaultdict(dict)
        for length, rows, starts, chunks, cosines in self._candidates(segments):
            # Widen the passage, since it may contain most but not all of the item.
            context = segments.terms[
                segments.rows(rows, starts - length // 2, 2 * length)
            ].reshape(len(rows), -1)
            overlaps = self._overlaps(chunks, length, context)
            for hit in np.flatnonzero(overlaps):
                row, chunk = rows[hit], chunks[hit]
                words = hashes[word_offsets[row] : word_offsets[row + 1]]
                position = starts[hit] - segments.offsets[row]
                first = max(0, position - length) * SEGMENT_WORDS
                last = (position + 3 * length) * SEGMENT_WORDS
                has_answer = _contains_phrase(
                    words[first : last + len(self._answers[chunk])],
                    self._answers[chunk],
                )
                if overlaps[hit] >= (
                    self._rules.min_overlap_with_answer
                    if has_answer
                    else self._rules.min_overlap
                ):
                    best[row][chunk] = max(
                        best[row].get(chunk, ()),
                        (overlaps[hit], has_answer, float(cosines[hit])),
                    )
        return [
            [
                (self._item_ids[chunk], cosine, overlap, has_answer)
                for chunk, (overlap, has_answer, cosine) in best[row].items()
            ]
            for row in range(len(texts))
        ]

    def _candidates(self, segments: Segments) -> Iterator[tuple]:
        """Yield candidates in bounded batches of (passage length, text rows, start segments, chunks, cosines)."""
        segment_vectors = sum_selected_rows(self._space.word_vectors, segments.terms)
        for length, chunks in self._by_length.items():
            rows, starts = segments.passages(stride=max(1, length // 4))
            for passage_batch in _batch_passages(np.arange(len(rows))):
                vectors = sum_selected_rows(
                    segment_vectors,
                    segments.rows(rows[passage_batch], starts[passage_batch], length),
                )
                norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
                for chunk_batch in _batch_passages(chunks):
                    projections = vectors @ self._directions[chunk_batch].T
                    meets_min_extent = (
                        projections >= self._rules.min_extent * self._norms[chunk_batch]
                    )
                    passage_idx, chunk_idx = np.divmod(
                        np.flatnonzero(meets_min_extent), len(chunk_batch)
                    )
                    cosines = projections[passage_idx, chunk_idx] / norms[passage_idx]
                    for hits in _batch_passages(
                        np.flatnonzero(cosines >= self._rules.min_cosine)
                    ):
                        selected = passage_batch[passage_idx[hits]]
                        yield length, rows[selected], starts[selected], chunk_batch[
                            chunk_idx[hits]
                        ], cosines[hits]

    def _overlaps(
        self, chunks: np.ndarray, length: int, passages: np.ndarray
    ) -> np.ndarray:
        """Return each chunk's overlap with its passage, or 0 if it is too small to qualify as a leak."""
        threshold = min(self._rules.min_overlap, self._rules.min_overlap_with_answer)
        rows = self._pieces.rows(chunks, self._pieces.offsets[chunks], length)
        terms = self._pieces.terms[rows].reshape(len(chunks), -1)[
            :, : self._sizes[chunks].max()
        ]
        lcs_lengths = weighted_lcs(terms, (terms > 0).astype(np.uint8), passages)
        overlaps = (
            lcs_lengths / self._sizes[chunks] * (lcs_lengths >= self._rules.min_words)
        )
        if (meets_threshold := overlaps >= threshold).any():
            weights = self._space.idf.take(terms[meets_threshold], mode="wrap")
            idf_overlaps = (
                weighted_lcs(terms[meets_threshold], weights, passages[meets_threshold])
                / weights.cumsum(axis=1)[:, -1]
            )
            overlaps[meets_threshold] = np.minimum(
                overlaps[meets_threshold], idf_overlaps
            )
        return overlaps * (overlaps >= threshold)


def _batch_passages(indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        indices[start : start + PASSAGE_BATCH_SIZE]
        for start in range(0, len(indices), PASSAGE_BATCH_SIZE)
    )


def _contains_phrase(words: np.ndarray, phrase: np.ndarray) -> bool:
    return len(words) >= len(phrase) and bool(
        (sliding_window_view(words, len(phrase)) == phrase).all(axis=1).any()
    )

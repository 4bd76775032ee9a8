"""Deduplicate word sequences across a corpus by iteratively doubling the window length.

A window can be repeated only if both its halves are. Short windows are therefore counted across the corpus first, and
only the repeated ones are extended to twice their length and counted again, and so on. Unique text is pruned in the
first pass, and a block with no remaining candidates sends no further requests.

Intermediate passes only prune candidates, so short keys are sufficient. Removal is decided on 96 bits of two
independent hashes within a bucket of about a million windows, where the collision probability is below 1 in 10^16.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchgauge import arrays
from patchgauge.llm.blocks import (
    BLOCK_BYTES,
    Block,
    BlockedCorpus,
    FrequencyEstimator,
    process_requests_by_bucket,
    pack_messages,
    unpack_messages,
)
from patchgauge.llm.text_arrays import (
    Words,
    merge_spans,
    mask_outside_spans,
    group_spans_by_text,
    hash_windows,
)
from patchgauge.storage.scratch import materialize

# The first occurrence of a window within a block: its two hashes and the rank of its document.
WINDOW_RECORD_DTYPE = np.dtype([("key", "u4"), ("check", "u8"), ("rank", "i8")])

RESULT_SCHEMA = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_words(
    docs_df: DataFrame,
    window: int = 20,
    initial_length: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` consecutive words that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Words are split on
    ASCII whitespace and compared without normalization; windows are matched against the original input. Doubling
    starts from at most ``initial_length`` words and stops at ``window``, as longer repeats cover no additional words.

    Returns one row per input row: ``doc_id``, ``n_words``, the maximal ``removed`` word spans (end exclusive) and the
    ``kept`` words joined by spaces. A null text has no words. Rows with the same id are not deduplicated against each
    other, and null ids sort last. Neither ``initial_length`` nor ``block_bytes`` affects the result. A task needs
    memory of about 30 times the size of a block, or of the longest text.
    """
    if min(window, initial_length) < 1:
        raise ValueError("window and first_length must be positive")
    lengths = (window,)
    while lengths[0] > initial_length:
        lengths = ((lengths[0] + 1) // 2, *lengths)

    corpus = BlockedCorpus(docs_df, block_bytes)
    counts_df = None
    for depth in range(1, len(lengths)):
        counts_df = FrequencyEstimator.count(
            corpus.map(_DoublingPass(lengths[:depth]).ask_for_counts, counts_df)
        )
    final_pass = _DoublingPass(lengths)
    duplicate_flags_df = process_requests_by_bucket(
        corpus.map(final_pass.claim_windows, counts_df), _flag_duplicate_windows
    )
    return corpus.finish(final_pass.cut, duplicate_flags_df, RESULT_SCHEMA).withColumn(
        "kept", F.col("kept").cast("string")
    )


def count_repeats_by_length(
    docs_df: DataFrame, initial_length: int = 5, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Profile the repeat lengths in a corpus by doubling the window length until no candidates remain.

    Returns ``doc_id``, ``length`` and ``n_repeated``, the number of the document's windows of that length that occur
    more than once. Identical texts are counted once, under their smallest id. The counts use the short keys, so
    collisions can inflate them slightly; they are intended for choosing a window size.
    """
    corpus = BlockedCorpus(docs_df, block_bytes)
    current_pass = _DoublingPass((initial_length,))
    counts_df, report_dfs = None, []
    while not report_dfs or not report_dfs[-1].isEmpty():
        counts_df = materialize(
            FrequencyEstimator.count(corpus.map(current_pass.ask_for_counts, counts_df))
        )
        report_dfs.append(
            materialize(
                corpus.map(
                    current_pass.report,
                    counts_df,
                    "doc_id long, length long, n_repeated long",
                )
            )
        )
        current_pass = _DoublingPass((*current_pass.lengths, 2 * current_pass.length))
    return reduce(DataFrame.union, report_dfs)


def _flag_duplicate_windows(bucket: int, rows: pa.Table) -> pa.Table:
    """Flag each window record whose window also occurs in a document with a smaller id."""
    records, block_ids = unpack_messages(rows, WINDOW_RECORD_DTYPE)
    order = np.lexsort((records["key"], records["check"]))
    starts, lengths = arrays.find_runs(records["check"][order], records["key"][order])
    ranks = records["rank"][order]
    is_duplicate = np.empty(len(records), bool)
    is_duplicate[order] = ranks > np.repeat(np.minimum.reduceat(ranks, starts), lengths)
    return pack_messages(is_duplicate, block_ids, bucket)


@dataclass(frozen=True)
class _DoublingPass:
    """Per-block operations for windows of ``lengths[-1]`` words. Each length is at most twice the previous one."""

    lengths: tuple[int, ...]

    @property
    def length(self) -> int:
        return self.lengths[-1]

    def ask_for_counts(self, block: Block) -> pa.Table:
        words = Words.split(block.texts)
        is_candidate, keys = self._candidates(block, words)
        requests = FrequencyEstimator.questions(block, keys[is_candidate])
        return pa.concat_tables([requests, block.write_note(np.packbits(is_candidate))])

    def claim_windows(self, block: Block) -> pa.Table:
        words = Words.split(block.texts)
        is_candidate, keys = self._candidates(block, words)
        check_hashes = self._keys(words, seed=1)
        starts, group_starts, _ = _group_windows(
            np.flatnonzero(is_candidate), keys, check_hashes
        )
        first_occurrences = starts[group_starts]
        records = np.empty(len(first_occurrences), WINDOW_RECORD_DTYPE)
        records["key"], records["check"] = (
            keys[first_occurrences],
            check_hashes[first_occurrences],
        )
        records["rank"] = np.repeat(block.ranks, words.counts)[first_occurrences]
        return pa.concat_tables(
            [
                block.send(records, keys[first_occurrences]),
                block.write_note(np.packbits(is_candidate)),
            ]
        )

    def cut(self, block: Block) -> pa.Table:
        words = Words.split(block.texts)
        starts, group_starts, group_sizes = _group_windows(
            _load_candidate_starts(block), self._keys(words), self._keys(words, seed=1)
        )
        doc_indices = np.repeat(np.arange(len(words.counts)), words.counts)[starts]
        ranks = block.ranks[doc_indices]
        seen_in_same_doc = np.diff(doc_indices, prepend=-1) == 0
        seen_in_same_doc[group_starts] = False
        seen_in_earlier_doc = np.repeat(block.answers(bool), group_sizes) | (
            ranks > np.repeat(ranks[group_starts], group_sizes)
        )
        repeat_starts = np.sort(starts[seen_in_same_doc | seen_in_earlier_doc])
        duplicate_docs = np.flatnonzero(block.is_copy & (words.counts >= self.length))
        starts, ends = merge_spans(
            np.concatenate([repeat_starts, words.offsets[duplicate_docs]]),
            np.concatenate(
                [repeat_starts + self.length, words.offsets[duplicate_docs + 1]]
            ),
            words.offsets,
        )
        removed_spans = group_spans_by_text(starts, ends, words.offsets)
        kept_texts = _join_words(
            words, np.flatnonzero(mask_outside_spans(starts, ends, len(words.starts)))
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_words": words.counts,
                "removed": removed_spans,
                "kept": kept_texts,
            }
        )

    def report(self, block: Block) -> pa.Table:
        words = Words.split(block.texts)
        counts = np.diff(
            np.searchsorted(
                _get_repeated_candidates(block, self._keys(words)), words.offsets
            )
        )
        rows = pa.table(
            {
                "doc_id": block.doc_ids,
                "length": np.full(len(counts), self.length),
                "n_repeated": counts,
            }
        )
        return rows.filter(counts > 0)

    def _keys(self, words: Words, seed: int = 0) -> np.ndarray:
        """Hash the window starting at each word. Keys of windows that cross a document boundary are never used."""
        if len(self.lengths) == 1:
            return hash_windows(words.hashes(seed), self.length)
        return self._join_halves(_DoublingPass(self.lengths[:-1])._keys(words, seed))

    def _join_halves(self, half_keys: np.ndarray) -> np.ndarray:
        second_half_offset = self.length - self.lengths[-2]
        keys = half_keys * arrays.GOLDEN_RATIO_64
        keys[:-second_half_offset] += half_keys[second_half_offset:]
        return arrays.mix64(keys)

    def _candidates(self, block: Block, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the windows that fit in one document and have two repeated halves, and all window keys."""
        original_docs = np.flatnonzero(~block.is_copy & (words.counts >= self.length))
        range_starts = words.offsets[original_docs]
        range_ends = words.offsets[original_docs + 1] - self.length + 1
        is_within_doc = ~mask_outside_spans(range_starts, range_ends, len(words.starts))
        if len(self.lengths) == 1:
            return is_within_doc, self._keys(words)
        half_keys = _DoublingPass(self.lengths[:-1])._keys(words)
        is_repeated = np.zeros(len(is_within_doc), bool)
        is_repeated[_get_repeated_candidates(block, half_keys)] = True
        return is_within_doc & is_repeated & np.roll(
            is_repeated, self.lengths[-2] - self.length
        ), self._join_halves(half_keys)


def _load_candidate_starts(block: Block) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(block.note(np.uint8)))


def _get_repeated_candidates(block: Block, keys: np.ndarray) -> np.ndarray:
    """Return the start positions of the previous pass's candidates that occur more than once."""
    starts = _load_candidate_starts(block)
    return starts[FrequencyEstimator.answers(block, keys[starts]) > 0]


def _group_windows(
    starts: np.ndarray, keys: np.ndarray, check_hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the starts sorted by key, earliest first among equal windows, and the offset and size of each group."""
    starts = starts[np.lexsort((check_hashes[starts], keys[starts]))]
    return starts, *arrays.find_runs(keys[starts], check_hashes[starts])


def _join_words(words: Words, word_indices: np.ndarray) -> pa.Array:
    """Join the selected words of each text with single spaces."""
    spaced_data = words.data.copy()
    spaced_data[words.ends] = ord(" ")
    text_offsets = np.searchsorted(word_indices, words.offsets)
    starts = words.starts[word_indices]
    ends = words.ends[word_indices] + 1
    ends[text_offsets[1:][np.diff(text_offsets) > 0] - 1] -= 1
    data = spaced_data[~mask_outside_spans(starts, ends, len(spaced_data))]
    return arrays.to_binary_array(
        data, arrays.lengths_to_offsets(ends - starts)[text_offsets]
    )

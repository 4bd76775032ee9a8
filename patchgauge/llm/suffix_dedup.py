"""Remove byte sequences that occur in an earlier document, using a depth-limited radix sort of the suffixes.

Suffixes are sorted by their first ``window`` bytes only, in most-significant-digit passes. The groups that are still
equal after the last pass are exactly the repeated windows, so hash collisions cannot affect the result.

Partitioning by leading bytes would cause heavy skew, so suffixes are partitioned by their *anchor* (a minimizer): the
smallest hash of the substrings of about two thirds of the window. Equal windows share an anchor, as do most adjacent
windows, which are therefore shuffled as one text *fragment*. As in any radix sort, a suffix that is alone in its
bucket needs no further sorting: counting the anchors identifies those, and their bytes are never shuffled. Windows
with a hot anchor are deduplicated within each block first, then partitioned by a hash of the whole window.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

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
    sliding_uint64,
    merge_spans,
    mask_outside_spans,
    group_spans_by_text,
)

DIGIT_BYTES = 8
SUFFIXES_PER_BATCH = 1 << 15

SPAN_DTYPE = np.dtype([("start", "i4"), ("end", "i4")])
# A window that is not shuffled because an identical window in its block (its leader) represents it.
FOLLOWER_DTYPE = np.dtype([("start", "i4"), ("leader", "i4")])
ALREADY_REPEATED = -1

RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_bytes(
    docs_df: DataFrame,
    window: int = 50,
    hot_key_magnitude: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a sequence of ``window`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans (end exclusive) and the
    ``kept`` bytes, which may not be valid UTF-8. Windows are matched against the original input and never cross
    document boundaries. A null text is treated as empty, and a text shorter than the window is unchanged. Repeats
    within a document or between rows with the same id are kept. Null ids sort last.

    An anchor is treated as a hot key from about ``2 ** hot_key_magnitude`` occurrences. Neither that threshold nor
    ``block_bytes`` affects the result. A task needs memory of about 30 times the size of a block, or of the longest
    text.
    """
    if window < 1 or not 1 <= hot_key_magnitude <= FrequencyEstimator.MAX_MAGNITUDE:
        raise ValueError(
            f"window must be positive and crowded_magnitude from 1 to {FrequencyEstimator.MAX_MAGNITUDE}"
        )
    corpus = BlockedCorpus(docs_df, block_bytes)
    steps = _SuffixDedupSteps(window, hot_key_magnitude)
    anchor_counts_df = FrequencyEstimator.count(corpus.map(steps.ask_about_anchors))
    repeats_df = process_requests_by_bucket(
        corpus.map(steps.send_fragments, anchor_counts_df), steps.find_repeats
    )
    return corpus.finish(steps.cut, repeats_df, RESULT_SCHEMA)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns the sort order and the indices in it where each group of equal suffixes begins. Each pass reads the next
    digit and sorts only the groups that it splits.
    """
    digits = _compute_radix_digits(data, depth)
    order = np.arange(len(starts))
    is_group_start = order == 0
    for offset in _digit_offsets(depth):
        digit = digits[offset:][starts[order]]
        splits = np.flatnonzero((digit[1:] != digit[:-1]) & ~is_group_start[1:])
        if len(splits):
            group_ids = np.cumsum(is_group_start)
            is_split = np.zeros(group_ids[-1] + 1, bool)
            is_split[group_ids[splits]] = True
            indices = np.flatnonzero(is_split[group_ids])
            sorted_indices = indices[np.lexsort((digit[indices], group_ids[indices]))]
            order[indices], digit[indices] = (
                order[sorted_indices],
                digit[sorted_indices],
            )
            is_group_start[1:] |= digit[1:] != digit[:-1]
    return order, np.flatnonzero(is_group_start)


def _compute_radix_digits(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the radix digit starting at each position. Digits are big-endian, so they sort in the order of their bytes."""
    digits = sliding_uint64(data, ">").astype(np.uint64)
    return digits if depth >= DIGIT_BYTES else digits >> 8 * (DIGIT_BYTES - depth)


def _digit_offsets(depth: int) -> list[int]:
    """Return the byte offset of each digit. The last digit may overlap the previous one so that it ends at ``depth``."""
    return [
        max(0, min(offset, depth - DIGIT_BYTES))
        for offset in range(0, depth, DIGIT_BYTES)
    ]


def _hash_substrings(
    data: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    digits = _compute_radix_digits(data, length)
    hashes = arrays.GOLDEN_RATIO_64
    for offset in _digit_offsets(length):
        hashes = hashes ^ digits[offset:][starts]
        hashes *= arrays.GOLDEN_RATIO_64
        hashes ^= hashes >> 32
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


@dataclass(frozen=True)
class _SuffixDedupSteps:
    """The executor-side steps of suffix deduplication. The public methods are listed in execution order."""

    window: int
    crowded_magnitude: int

    @property
    def anchor_bytes(self) -> int:
        return 2 * self.window // 3 // DIGIT_BYTES * DIGIT_BYTES or min(
            self.window, DIGIT_BYTES
        )

    @property
    def reach(self) -> int:
        """The number of windows that contain a given anchor, which is also the maximum per fragment."""
        return self.window - self.anchor_bytes + 1

    @property
    def fragment(self) -> np.dtype:
        text_field = ("text", "u1", (self.window + self.reach - 1,))
        return np.dtype(
            [
                ("key", "u2"),
                ("start", "i4"),
                ("rank", "i8"),
                ("windows", "i4"),
                text_field,
            ]
        )

    def ask_about_anchors(self, block: Block) -> pa.Table:
        return FrequencyEstimator.questions(block, self._anchored_runs(block)[0])

    def send_fragments(self, block: Block) -> pa.Table:
        data, offsets = arrays.flatten_bytes(block.texts)
        anchors, starts, window_counts = self._anchored_runs(block)
        magnitudes = FrequencyEstimator.answers(block, anchors)
        is_hot_key = magnitudes >= self.crowded_magnitude
        is_sent_by_anchor = (magnitudes > 0) & ~is_hot_key

        def get_doc_ranks(positions: np.ndarray) -> np.ndarray:
            return block.ranks[np.searchsorted(offsets, positions, "right") - 1]

        hot_starts = arrays.concat_ranges(starts[is_hot_key], window_counts[is_hot_key])
        leaders, followers = self._elect_leaders(
            data, hot_starts, get_doc_ranks(hot_starts)
        )
        keys = np.concatenate(
            [
                anchors[is_sent_by_anchor],
                arrays.mix64(_hash_substrings(data, leaders, self.window)),
            ]
        )
        order = np.argsort(keys)
        starts = np.concatenate([starts[is_sent_by_anchor], leaders])[order]
        window_counts = np.concatenate(
            [window_counts[is_sent_by_anchor], np.ones_like(leaders)]
        )[order]

        fragments = np.empty(len(keys), self.fragment)
        width = self.fragment["text"].itemsize
        text = sliding_window_view(np.pad(data, (0, width)), width)[starts]
        fragments["text"] = text * (
            np.arange(width) < window_counts[:, None] + self.window - 1
        )
        fragments["key"], fragments["start"], fragments["windows"] = (
            keys[order],
            starts,
            window_counts,
        )
        fragments["rank"] = get_doc_ranks(starts)
        return pa.concat_tables(
            [block.send(fragments, keys[order]), block.write_note(followers)]
        )

    def find_repeats(self, bucket: int, rows: pa.Table) -> pa.Table:
        """Sort one bucket's suffixes in batches of anchors and return the spans to remove from each block."""
        fragments, block_ids = unpack_messages(rows, self.fragment)
        key_order = np.argsort(fragments["key"], kind="stable")
        key_starts, key_lengths = arrays.find_runs(fragments["key"][key_order])
        key_offsets = arrays.lengths_to_offsets(key_lengths)
        spans = np.zeros(len(fragments), SPAN_DTYPE)
        for key_slice in arrays.slice_by_size(
            np.add.reduceat(fragments["windows"][key_order], key_starts),
            SUFFIXES_PER_BATCH,
        ):
            batch_indices = key_order[
                key_offsets[key_slice.start] : key_offsets[key_slice.stop]
            ]
            spans[batch_indices] = self._repeated_spans(fragments.take(batch_indices))
        is_repeated = spans["end"] > 0
        return pack_messages(spans[is_repeated], block_ids[is_repeated], bucket)

    def cut(self, block: Block) -> pa.Table:
        data, offsets = arrays.flatten_bytes(block.texts)
        spans = block.answers(SPAN_DTYPE)
        followers = block.note(FOLLOWER_DTYPE)
        repeated_follower_starts = followers["start"][
            np.isin(followers["leader"], np.append(spans["start"], ALREADY_REPEATED))
        ]
        duplicate_docs = np.flatnonzero(
            block.is_copy & (np.diff(offsets) >= self.window)
        )
        starts, ends = merge_spans(
            np.concatenate(
                [spans["start"], repeated_follower_starts, offsets[duplicate_docs]]
            ),
            np.concatenate(
                [
                    spans["end"],
                    repeated_follower_starts + self.window,
                    offsets[duplicate_docs + 1],
                ]
            ),
            offsets,
        )
        cumulative_removed = arrays.lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, offsets)
        ]
        kept_texts = arrays.to_binary_array(
            data[mask_outside_spans(starts, ends, len(data))],
            offsets - cumulative_removed,
        )
        removed_spans = group_spans_by_text(starts, ends, offsets)
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_bytes": np.diff(offsets),
                "removed": removed_spans,
                "kept": kept_texts,
            }
        )

    def _anchored_runs(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start and length of each run of up to ``reach`` same-anchor windows within a document."""
        data, offsets = arrays.flatten_bytes(block.texts)
        anchors = np.zeros(max(0, len(data) - self.window + 1), np.uint64)
        for start in range(0, len(anchors), SUFFIXES_PER_BATCH):
            text = data[start : start + SUFFIXES_PER_BATCH + self.window - 1]
            hashes = _hash_substrings(
                text, slice(len(text) - self.anchor_bytes + 1), self.anchor_bytes
            )
            anchors[start : start + SUFFIXES_PER_BATCH] = _sliding_minimum(
                hashes, self.reach
            )

        original_docs = np.flatnonzero(
            ~block.is_copy & (np.diff(offsets) >= self.window)
        )
        range_starts = offsets[original_docs]
        range_ends = offsets[original_docs + 1] - self.window + 1
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[range_starts] = is_boundary[range_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        is_within_doc = ~mask_outside_spans(range_starts, range_ends, len(anchors))[
            boundaries[:-1]
        ]
        starts = boundaries[:-1][is_within_doc]
        ends = boundaries[1:][is_within_doc]
        # In periodic text the same anchor recurs, so a run can exceed ``reach`` and must be split.
        chunk_counts = -((starts - ends) // self.reach)
        starts = np.repeat(starts, chunk_counts) + self.reach * arrays.concat_ranges(
            0, chunk_counts
        )
        return (
            arrays.mix64(anchors[starts]),
            starts,
            np.minimum(np.repeat(ends, chunk_counts) - starts, self.reach),
        )

    def _elect_leaders(
        self, data: np.ndarray, starts: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate windows locally: return each group's first start (its leader) and follower records for the rest."""
        order, group_starts = sort_suffixes(data, starts, self.window)
        leader_indices = np.empty_like(order)
        leader_indices[order] = np.repeat(
            order[group_starts], np.diff(group_starts, append=len(order))
        )
        followers = np.empty(len(starts), FOLLOWER_DTYPE)
        followers["start"] = starts
        followers["leader"] = np.where(
            ranks > ranks[leader_indices], ALREADY_REPEATED, starts[leader_indices]
        )
        return starts[order[group_starts]], followers[starts[leader_indices] != starts]

    def _repeated_spans(self, fragments: np.ndarray) -> np.ndarray:
        """Return the span to remove from each fragment. Its windows all overlap, so one possibly empty span suffices."""
        fragment_indices = np.repeat(np.arange(len(fragments)), fragments["windows"])
        window_offsets = arrays.concat_ranges(0, fragments["windows"])
        text = fragments["text"]
        order, group_starts = sort_suffixes(
            text.ravel(), fragment_indices * text.shape[1] + window_offsets, self.window
        )
        ranks = fragments["rank"].copy()[fragment_indices[order]]
        is_repeat = np.empty(len(order), bool)
        is_repeat[order] = ranks > np.repeat(
            np.minimum.reduceat(ranks, group_starts),
            np.diff(group_starts, append=len(order)),
        )

        fragment_indices = fragment_indices[is_repeat]
        window_offsets = window_offsets[is_repeat]
        run_starts, run_lengths = arrays.find_runs(fragment_indices)
        spans = np.zeros(len(fragments), SPAN_DTYPE)
        fragment_starts = fragments["start"][fragment_indices[run_starts]]
        spans["start"][fragment_indices[run_starts]] = (
            fragment_starts + window_offsets[run_starts]
        )
        spans["end"][fragment_indices[run_starts]] = (
            fragment_starts + window_offsets[run_starts + run_lengths - 1] + self.window
        )
        return spans

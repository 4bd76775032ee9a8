"""Vectorized operations on batches of texts stored as flat NumPy arrays, used by tasks between shuffles."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patchgauge.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)

# Bytes of text processed at a time, chosen so that the intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, except those that only touch at one of the ``boundaries``."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] + np.isin(starts[1:], boundaries) > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def mask_outside_spans(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions not covered by any span. Spans must be sorted and disjoint."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))


def group_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Group sorted spans over concatenated texts into one list per text, with positions relative to that text."""
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)


def wrap_texts(texts: pa.Array, before: str = "", after: str = "") -> pa.Array:
    """Add a fixed prefix and suffix to each text, treating null as empty."""
    before, after, empty = (pa.scalar(text, texts.type) for text in (before, after, ""))
    return pc.binary_join_element_wise(before, texts.fill_null(empty), after, empty)


def sliding_uint64(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Read the eight bytes starting at each position as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` bytes of ``text``. Individual texts are never split."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], target_bytes)
    )


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range from ``first`` to ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    return in_ascii_range(data | np.uint8(0x20), "a", "z") | in_ascii_range(
        data, "0", "9"
    )


def is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ~in_ascii_range(data, "\t", "\r")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as byte spans in ``data``. Text i contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ) -> "Words":
        """Tokenize texts into maximal runs of word bytes. In ``data``, each text is followed by a space."""
        data, byte_offsets = flatten_bytes(wrap_texts(texts, after=" "))
        boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of all the bytes of each word. Different seeds give independent hashes."""
        chunks = sliding_uint64(self.data, "<")
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
            salt = (remaining_bytes + (seed << 40)).view(np.uint64) * GOLDEN_RATIO_64
            return mix64(mix64(chunks[starts] << excess_bits) + salt)

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            extra_chunk_counts = (lengths[long_words] - 1) >> 3
            word_indices = np.repeat(long_words, extra_chunk_counts)
            chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
            extra_hashes = hash_chunks(
                self.starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            )
            hashes[long_words] += np.add.reduceat(
                extra_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
            )
        return hashes


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of ``length`` consecutive ``hashes`` starting at each position, zero-padding past the end."""
    window_hashes = hashes.copy()
    for step in range(1, length):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes[:-step] += hashes[step:]
    return mix64(window_hashes)

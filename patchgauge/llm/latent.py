"""Latent semantic analysis of passages using a distributed randomized SVD of their TF-IDF matrix.

The matrix A has one row per corpus passage and per query, and one column per query word; other words cannot
contribute to the dot product of a passage and a query. A is never materialized. The first pass over the texts
computes each word's passage frequency and the random sketch A'S. The second multiplies the sketch's basis Q by
A'A. The singular vectors are derived from these small matrices (Halko, Martinsson and Tropp, 2011).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchgauge import arrays
from patchgauge.llm.sums import aggregate_array
from patchgauge.llm.text_arrays import (
    SLICE_BYTES,
    Words,
    is_alphanumeric,
    rebatch_by_text_size,
)

SEGMENT_WORDS = 8
SEGMENTS_PER_PASSAGE = 8
# Words beyond this limit share columns. At the maximum rank, this caps the broadcast matrix at 136 MB.
MAX_COLUMNS = 1 << 16
MAX_RANK = 512
OVERSAMPLING = 8
ROWS_AT_ONCE = 512


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the lowercased words and the word count of each text."""
    words = Words.split(pc.utf8_lower(texts), _is_word_byte)
    return words.hashes(), words.counts


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Flag letters, digits and non-ASCII bytes, except the punctuation at U+0080 to U+00BF and U+2000 to U+2FFF."""
    is_word = is_alphanumeric(data) | (data >= 0x80)
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        is_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = False
    return is_word


def sum_selected_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each row of ``indices``, i.e. a sparse-dense matrix product."""
    sums = np.zeros((len(indices), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(indices), ROWS_AT_ONCE):
        batch_sums = sums[start : start + ROWS_AT_ONCE]
        for row_indices in indices[start : start + ROWS_AT_ONCE].T:
            batch_sums += matrix.take(row_indices, axis=0, mode="wrap")
    return sums


@dataclass(frozen=True)
class Segments:
    """Texts split into rows of ``SEGMENT_WORDS`` term IDs; text i spans rows offsets[i] to offsets[i + 1].

    Term 0 marks padding or an out-of-vocabulary word. The last row is all padding and belongs to no text.
    """

    terms: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, counts: np.ndarray, vocabulary: pd.Index
    ) -> "Segments":
        offsets = arrays.lengths_to_offsets(-(-counts // SEGMENT_WORDS))
        terms = np.zeros((offsets[-1] + 1, SEGMENT_WORDS), np.intp)
        terms.ravel()[arrays.concat_ranges(SEGMENT_WORDS * offsets[:-1], counts)] = (
            vocabulary.get_indexer(hashes) + 1
        )
        return cls(terms, offsets)

    def passages(self, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's text index and first segment; passages start every ``stride`` segments of a text."""
        counts = -(-np.diff(self.offsets) // stride)
        text_ids = np.repeat(np.arange(len(counts)), counts)
        return text_ids, self.offsets[text_ids] + stride * arrays.concat_ranges(
            0, counts
        )

    def rows(self, text_ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Return ``length`` segment indices from each start, using the padding row for those outside the text."""
        rows = starts[:, None] + np.arange(length)
        in_bounds = (rows >= self.offsets[text_ids, None]) & (
            rows < self.offsets[text_ids + 1, None]
        )
        return np.where(in_bounds, rows, self.offsets[-1])


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model.

    ``word_vectors`` has one row per column of A: the term weight times its loading on each right singular vector.
    """

    vocabulary: pd.Index
    idf: np.ndarray
    word_vectors: np.ndarray
    singular_values: np.ndarray


def fit_latent_space(
    docs: DataFrame, queries: Sequence[np.ndarray], rank: int
) -> LatentSpace:
    """Fit a truncated SVD on the passages of all ``docs`` and on ``queries``, which are arrays of word hashes.

    Query rows are scaled to equal norms, with a combined weight equal to that of the corpus. Otherwise a large corpus
    would dominate every component, and search quality would degrade as it grows. Each word's IDF is divided by the
    square root of the number of queries containing it, since words common to all queries would otherwise dominate.
    """
    if not 1 <= rank <= MAX_RANK:
        raise ValueError(f"rank must be from 1 to {MAX_RANK}")
    vocabulary = pd.Index(np.unique(np.concatenate(queries)))
    matrix = _PassageMatrix(vocabulary, min(len(vocabulary) + 1, MAX_COLUMNS))
    sketch_size = min(rank + OVERSAMPLING, matrix.columns)
    texts_df = docs.select(
        F.xxhash64("doc_id").alias("seed"), F.make_valid_utf8("text").alias("text")
    )

    frequencies, sum_sq, *sketch = aggregate_array(
        texts_df, (2 + sketch_size, matrix.columns), matrix.add_statistics
    )
    # Column 0 holds the total passage count, so its weight is zero.
    idf = np.log((frequencies[0] + 1) / (frequencies + 1)) + (
        np.arange(matrix.columns) > 0
    )
    columns = (
        np.concatenate(
            [vocabulary.get_indexer(np.unique(words)) + 1 for words in queries]
        )
        % matrix.columns
    )
    weights = idf / np.sqrt(np.bincount(columns).clip(1))
    query_matrix = _QueryMatrix(
        queries,
        vocabulary,
        weights,
        np.sqrt(max(sum_sq @ weights**2 / len(queries), 1)),
    )
    projection = np.random.default_rng(0).normal(
        size=(len(queries), sketch_size)
    ) / np.sqrt(sketch_size)
    basis, _ = np.linalg.qr(
        weights[:, None] * np.transpose(sketch)
        + query_matrix.transposed_times(projection)
    )

    basis_bc = docs.sparkSession.sparkContext.broadcast(
        (weights[:, None] * basis).astype(np.float32, order="C")
    )
    product = aggregate_array(
        texts_df,
        basis.shape,
        lambda batch, acc: matrix.add_image(batch, basis_bc.value, acc),
    )
    product = weights[:, None] * product + query_matrix.transposed_times(
        query_matrix.times(basis)
    )

    # With Y = A'AQ, the Nystrom approximation of A'A is Y (Q'Y)^-1 Y'. Its eigenvectors are the left singular
    # vectors of Y (Q'Y)^-1/2.
    eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
    above_tol = eigvals > eigvals[-1] * 1e-6
    vectors, singular_values, _ = np.linalg.svd(
        product @ (eigvecs[:, above_tol] / np.sqrt(eigvals[above_tol])), False
    )
    word_vectors = (weights[:, None] * vectors[:, :rank]).astype(np.float32, order="C")
    return LatentSpace(vocabulary, idf, word_vectors, singular_values[:rank])


class _QueryMatrix:
    """The sparse query rows of A, each scaled to an L2 norm of ``length``."""

    def __init__(
        self,
        queries: Sequence[np.ndarray],
        vocabulary: pd.Index,
        idf: np.ndarray,
        length: float,
    ):
        self._columns, self._rows = len(idf), []
        for words in queries:
            columns, counts = np.unique(
                (vocabulary.get_indexer(words) + 1) % len(idf), return_counts=True
            )
            values = counts * idf[columns]
            self._rows.append(
                (columns, values * length / max(np.linalg.norm(values), 1))
            )

    def times(self, dense: np.ndarray) -> np.ndarray:
        return np.array([values @ dense[columns] for columns, values in self._rows])

    def transposed_times(self, dense: np.ndarray) -> np.ndarray:
        product = np.zeros((self._columns, dense.shape[1]))
        for (columns, values), dense_row in zip(self._rows, dense):
            product[columns] += np.outer(values, dense_row)
        return product


@dataclass(frozen=True)
class _PassageMatrix:
    """Per-task aggregations over the corpus rows of A, using raw counts; weights are applied after aggregation."""

    vocabulary: pd.Index
    columns: int

    def add_statistics(self, batch: pa.RecordBatch, totals: np.ndarray) -> None:
        """Accumulate each column's passage frequency, sum of squared counts, and sketch.

        S is a CountSketch: it assigns each passage a random sketch row and a random sign.
        """
        frequencies = totals[0]
        sum_sq = totals[1]
        sketch = totals[2:]
        for chunk, _, text_ids, _, columns, passage_ids in self._entries(batch):
            starts, counts = arrays.find_runs(columns, passage_ids)
            frequencies[0] += len(text_ids)
            np.add.at(frequencies, columns[starts], 1.0)
            np.add.at(sum_sq, columns[starts], counts**2.0)
            positions = arrays.concat_ranges(0, arrays.find_runs(text_ids)[1])
            hashes = (
                arrays.mix64(
                    (chunk["seed"].to_numpy()[text_ids] + positions).view(np.uint64)
                )
                >> 1
            ).view(np.int64)
            row_offsets = hashes // 2 % len(sketch) * self.columns
            signs = hashes % 2 * 2.0 - 1
            np.add.at(
                sketch.ravel(), row_offsets[passage_ids] + columns, signs[passage_ids]
            )

    def add_image(
        self, batch: pa.RecordBatch, basis: np.ndarray, total: np.ndarray
    ) -> None:
        """Add the batch's contribution to ``A'A @ basis`` to ``total``."""
        for _, segments, _, rows, columns, passage_ids in self._entries(batch):
            vectors = np.pad(
                sum_selected_rows(sum_selected_rows(basis, segments.terms), rows),
                ((0, 1), (0, 0)),
            )
            # Sum each column's passages in fixed-width, zero-padded rows, the same way as a text's words.
            starts, counts = arrays.find_runs(columns)
            offsets = arrays.lengths_to_offsets(-(-counts // SEGMENT_WORDS))
            indices = np.full((offsets[-1], SEGMENT_WORDS), len(rows))
            indices.ravel()[
                arrays.concat_ranges(SEGMENT_WORDS * offsets[:-1], counts)
            ] = passage_ids
            total[columns[starts]] += np.add.reduceat(
                sum_selected_rows(vectors, indices), offsets[:-1]
            )

    def _entries(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield the sparse matrix entries for each chunk of the batch.

        Each tuple holds the chunk, its segments, each passage's text index and segment indices, and each word's
        column and passage index.
        """
        for chunk in rebatch_by_text_size([batch], 4 * SLICE_BYTES):
            segments = Segments.of(*hash_words(chunk["text"]), self.vocabulary)
            text_ids, starts = segments.passages(SEGMENTS_PER_PASSAGE)
            rows = segments.rows(text_ids, starts, SEGMENTS_PER_PASSAGE)
            columns = segments.terms[rows].ravel() & (MAX_COLUMNS - 1)
            positions = np.flatnonzero(columns)
            entries = np.sort(
                columns[positions] << 32
                | positions // (SEGMENT_WORDS * SEGMENTS_PER_PASSAGE)
            )
            yield chunk, segments, text_ids, rows, entries >> 32, entries & 0xFFFFFFFF

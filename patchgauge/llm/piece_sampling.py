"""Sample distinct SentencePiece segmentations of each text, using Gumbel top-k sampling with a perturbed A* search.

Adding Gumbel noise to the log-probability of every path through a lattice and taking the top k samples k paths
without replacement. The search never enumerates the paths. Its priority queue holds disjoint sets of paths, each keyed
by its maximum perturbed score, which is a Gumbel variable located at the set's total log-probability (Maddison, Tarlow
and Minka, 2014). The lattice provides those totals exactly, so the top set always yields the next sample without
backtracking. The best score left in the queue then gives each sample's inclusion probability (Kool, van Hoof and
Welling, 2019).

Rows are independent, so the job needs no shuffle. All noise is seeded by the row's key, so results are deterministic
regardless of partitioning or task retries.
"""

import heapq
import math
import random
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchgauge import arrays
from patchgauge.llm.pieces import Lattice, PieceModel
from patchgauge.llm.text_arrays import rebatch_by_text_size

# Bytes of text per lattice. Larger batches share more words between texts but use more memory.
LATTICE_BYTES = 1 << 19
SAMPLE_SCHEMA = "doc_id long, sample int, ids array<int>, log_probability double, log_inclusion double, is_lossless boolean"


def sample_segmentations(
    docs: DataFrame,
    model: PieceModel,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return one row for each of ``samples`` distinct segmentations of every full text, or for all if it has fewer.

    Rows have ``doc_id``, ``sample`` (the 0-based draw order), the piece ``ids``, their ``log_probability`` and
    ``log_inclusion``. Weighting samples by probability divided by inclusion probability gives an unbiased estimate of
    any mean over segmentations. A smaller ``alpha`` flattens the distribution. ``is_lossless`` is true if the ids
    decode to the exact input text, which holds unless the model's normalisation changes it.

    A null or empty text yields one sample with no ids. Rows with the same id, including null, get the same noise.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be positive and alpha must not be negative")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _encode(batch, model, samples, alpha)
            for batch in rebatch_by_text_size(batches, LATTICE_BYTES)
        )

    doc_id = F.col("doc_id").cast("long")
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    keyed_docs = docs.select(
        doc_id, F.xxhash64(F.lit(seed), doc_id).alias("key"), text.alias("text")
    )
    return keyed_docs.mapInArrow(encode_batches, SAMPLE_SCHEMA)


def decode_piece_ids(ids: Column, model: PieceModel) -> Column:
    """Decode an array of piece ids to text, replacing invalid UTF-8 with U+FFFD. Null input returns null."""

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists)

    return F.when(ids.isNotNull(), F.make_valid_utf8(decode_ids(ids).cast("string")))


def _encode(
    docs: pa.RecordBatch, model: PieceModel, samples: int, alpha: float
) -> pa.RecordBatch:
    lattice = Lattice(model, model.normalize(docs["text"].to_pylist()), alpha)
    keys = docs["key"].to_numpy().view(np.uint64)
    presampled_paths = [
        lattice.random_paths(arrays.mix64(keys + np.uint64(sample_index)))
        for sample_index in range(samples)
    ]
    results = [
        (row, *sample)
        for row, key in enumerate(keys.tolist())
        for sample in _PathSearch(lattice, row, key).run(presampled_paths)
    ]
    row_indices, sample_indices, paths, log_probabilities, log_inclusions = map(
        list, zip(*results)
    )
    offsets = arrays.lengths_to_offsets(np.array([len(path) for path in paths])).astype(
        np.int32
    )
    ids = pa.ListArray.from_arrays(offsets, lattice.piece[np.concatenate(paths)])
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(row_indices),
            "sample": pa.array(sample_indices, pa.int32()),
            "ids": ids,
            "log_probability": log_probabilities,
            "log_inclusion": log_inclusions,
            "is_lossless": pc.equal(
                model.decode(ids), docs["text"].cast(pa.binary()).take(row_indices)
            ),
        }
    )


@dataclass(frozen=True)
class _Path:
    """A path's ``edges`` from the start of a text, with the suffix log-probability at each step in ``log_rest``."""

    edges: np.ndarray
    log_rest: np.ndarray


class _Branch(NamedTuple):
    """The set of paths that follow ``path`` up to ``step``, reaching a node in ``word``, then take one of ``edges``."""

    path: _Path
    step: int
    word: int
    edges: list[int]


class _PathSegment(NamedTuple):
    """The set of paths that diverge from ``path`` at a step in the range [``step``, ``end``)."""

    path: _Path
    step: int
    end: int


class _PathSearch:
    """Perturbed A* search over the lattice paths of one text."""

    def __init__(self, lattice: Lattice, row: int, key: int):
        self._lattice = lattice
        self._random = random.Random(key)
        self._first_word, self._end_word = lattice.word_offsets[row : row + 2].tolist()
        self._queue: list[tuple[float, float, _Branch | _PathSegment]] = []

    def run(
        self, presampled_paths: list[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[tuple[int, np.ndarray, float, float]]:
        """Yield each sample's index, edges, log-probability and log inclusion probability.

        The best path in a set is distributed like an ordinary draw from that set. So after the word where it branches
        off, each sample follows one of the ``presampled_paths``, which were drawn for the whole batch at once.
        """
        empty_path = _Path(np.zeros(0, np.intp), np.zeros(1))
        sampled_paths = []
        if self._first_word == self._end_word:
            sampled_paths.append(empty_path)
        else:
            first_edges = self._edges_of(self._lattice.word_nodes[self._first_word])
            self._push(_Branch(empty_path, 0, self._first_word, first_edges), math.inf)
        while self._queue and len(sampled_paths) < len(presampled_paths):
            cost, _, best_set = heapq.heappop(self._queue)
            branch = (
                best_set
                if isinstance(best_set, _Branch)
                else self._narrow(best_set, -cost)
            )
            sampled_paths.append(
                path := self._descend(branch, *presampled_paths[len(sampled_paths)])
            )
            self._push(
                branch._replace(
                    edges=[
                        edge for edge in branch.edges if edge != path.edges[branch.step]
                    ]
                ),
                -cost,
            )
            self._push(_PathSegment(path, branch.step + 1, len(path.edges)), -cost)

        threshold = -self._queue[0][0] if self._queue else -math.inf
        for sample_index, path in enumerate(sampled_paths):
            # The inclusion probability is 1 - exp(-exp(margin)), which underflows for long texts.
            margin = min(path.log_rest[0] - threshold, 40)
            yield sample_index, path.edges, path.log_rest[0], (
                margin if margin < -40 else math.log(-math.expm1(-math.exp(margin)))
            )

    def _narrow(self, segment: _PathSegment, score: float) -> _Branch:
        """Sample the step at which the segment's best path diverges, and enqueue the segments before and after it."""
        lattice, (path, start, end) = self._lattice, segment
        probability_mass = -math.expm1(path.log_rest[start] - path.log_rest[end])
        sampled_log_prob = path.log_rest[start] - math.log1p(
            -probability_mass * self._random.random()
        )
        step = (
            int(
                path.log_rest.searchsorted(
                    min(
                        sampled_log_prob, math.nextafter(path.log_rest[end], -math.inf)
                    ),
                    "right",
                )
            )
            - 1
        )
        self._push(_PathSegment(path, start, step), score)
        self._push(_PathSegment(path, step + 1, end), score)

        targets = [lattice.END_OF_WORD, *lattice.target[path.edges[:step]].tolist()]
        word = self._first_word + targets.count(lattice.END_OF_WORD) - 1
        node = (
            lattice.word_nodes[word]
            if targets[-1] == lattice.END_OF_WORD
            else targets[-1]
        )
        return _Branch(
            path,
            step,
            word,
            [edge for edge in self._edges_of(node) if edge != path.edges[step]],
        )

    def _descend(
        self, branch: _Branch, presampled_edges: np.ndarray, word_starts: np.ndarray
    ) -> _Path:
        lattice, (path, step, word, candidate_edges) = self._lattice, branch
        word_suffix_edges = []
        while candidate_edges:
            word_suffix_edges += self._random.choices(
                candidate_edges, [lattice.chance[edge] for edge in candidate_edges]
            )
            candidate_edges = self._edges_of(lattice.target[word_suffix_edges[-1]])
        remaining_edges = presampled_edges[
            word_starts[word + 1] : word_starts[self._end_word]
        ]
        edges = np.concatenate([path.edges[:step], word_suffix_edges, remaining_edges])
        suffix_log_probs = np.zeros(len(edges) + 1)
        lattice.log_chance[edges][::-1].cumsum(out=suffix_log_probs[-2::-1])
        return _Path(edges, suffix_log_probs)

    def _edges_of(self, node: int) -> list[int]:
        edge_offsets = self._lattice.first_edge
        return (
            []
            if node == self._lattice.END_OF_WORD
            else list(range(edge_offsets[node], edge_offsets[node + 1]))
        )

    def _push(self, path_set: _Branch | _PathSegment, upper_bound: float) -> None:
        """Enqueue a set of paths, unless it is empty, scored by a Gumbel variable truncated at ``upper_bound``."""
        suffix_log_prob = path_set.path.log_rest.item
        if isinstance(path_set, _Branch):
            probability_mass = sum(map(self._lattice.chance.item, path_set.edges))
        else:
            probability_mass = -math.expm1(
                suffix_log_prob(path_set.step) - suffix_log_prob(path_set.end)
            )
        if probability_mass > 0:
            gumbel = (
                suffix_log_prob(0)
                - suffix_log_prob(path_set.step)
                + math.log(probability_mass)
                - math.log(self._random.expovariate())
            )
            score = min(gumbel, upper_bound) - math.log1p(
                math.exp(-abs(gumbel - upper_bound))
            )
            heapq.heappush(self._queue, (-score, self._random.random(), path_set))

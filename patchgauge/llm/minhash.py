"""Executor-side shingling and MinHash computations for near-duplicate detection."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from patchgauge import arrays
from patchgauge.llm.groups import build_spanning_forest
from patchgauge.llm.text_arrays import Words, text_slices, hash_windows

MINHASH_DTYPE = np.dtype(np.uint16)
SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are similar if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent.

    A shingle is ``shingle_words`` consecutive words; a shorter text forms a single shingle. Words are split on
    ASCII whitespace, with only A to Z lowercased.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive and min_percent from 1 to 100"
            )

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes."""
        for text_slice in text_slices(texts):
            words = Words.split(pc.ascii_lower(texts[text_slice]))
            # Zero-pad each text so that a short text still forms a full shingle.
            starts = words.offsets + self.shingle_words * np.arange(len(words.offsets))
            padded = np.zeros(starts[-1], np.uint64)
            padded[arrays.concat_ranges(starts[:-1], words.counts)] = words.hashes()
            shingles = hash_windows(padded, self.shingle_words)
            counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
            for start, count in zip(starts.tolist(), counts.tolist()):
                hashes = np.sort(shingles[start : start + count])
                yield np.concatenate(
                    [hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]
                )

    def confirm(self, candidates: pa.Table) -> pa.Table:
        """Verify candidate pairs by exact Jaccard similarity and return a spanning forest of the matches.

        Each ``node`` is compared with its ``partners``, which must also be rows of ``candidates``.
        """
        nodes = candidates["node"].to_numpy()
        shingle_sets = list(self.sets(candidates["text"].combine_chunks()))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets, (shingles, uniques) = arrays.lengths_to_offsets(sizes), pd.factorize(
            np.concatenate(shingle_sets)
        )
        left = pc.list_parent_indices(
            candidates["partners"].combine_chunks()
        ).to_numpy()
        right = pd.Index(nodes).get_indexer(
            pc.list_flatten(candidates["partners"]).to_numpy()
        )

        overlap = np.zeros(len(left), np.int64)
        in_left = np.zeros(len(uniques), bool)
        for start, count in zip(*arrays.find_runs(left)):
            left_shingles = shingles[slice(*offsets[left[start] : left[start] + 2])]
            right_rows = right[start : start + count]
            in_left[left_shingles] = True
            in_both = in_left[
                shingles[arrays.concat_ranges(offsets[right_rows], sizes[right_rows])]
            ]
            overlap[start : start + count] = np.add.reduceat(
                in_both, arrays.lengths_to_offsets(sizes[right_rows])[:-1]
            )
            in_left[left_shingles] = False
        is_match = 100 * overlap >= self.min_percent * (
            sizes[left] + sizes[right] - overlap
        )
        return pa.table(
            build_spanning_forest(nodes[left[is_match]], nodes[right[is_match]])
        )


@dataclass(frozen=True)
class LshForestSettings:
    """LSH forest parameters. A signature has ``max_depth`` MinHash values for each of the ``trees``.

    The first ``min_depth`` values of a tree form its bucket key (``trunk``). Texts with similarity s share no bucket
    with probability (1 - s ** min_depth) ** trees: 3 in a million at 0.8, and 7 in a billion at 0.85.

    A region (the entries sharing a prefix) is split on a longer prefix while it has more than ``region_size``
    members, and regions are compared in tiles of about ``tile_size`` short texts. These two settings affect only
    performance, not the result.
    """

    trees: int = 32
    min_depth: int = 5
    max_depth: int = 8
    region_size: int = 16
    tile_size: int = 1024

    def __post_init__(self):
        if not (1 <= self.trees <= 128 and 1 <= self.min_depth <= self.max_depth):
            raise ValueError(
                "a forest has 1 to 128 trees, and a min_depth from 1 to its max_depth"
            )

    def signatures(self, shingle_sets: list[np.ndarray]) -> pa.Array:
        multipliers = (
            arrays.mix64(
                np.arange(1, self.trees * self.max_depth + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        minima = np.full(
            (len(shingle_sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for row_min, shingles in zip(minima, shingle_sets):
            keys = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(keys), SHINGLES_PER_BATCH):
                np.minimum(
                    row_min,
                    (keys[start : start + SHINGLES_PER_BATCH] * multipliers).min(
                        axis=0
                    ),
                    out=row_min,
                )
        minhashes = arrays.mix64(minima.astype(np.uint64)).astype(MINHASH_DTYPE)
        return arrays.to_binary_array(
            minhashes.ravel(),
            np.arange(len(shingle_sets) + 1)
            * len(multipliers)
            * MINHASH_DTYPE.itemsize,
        )

    def neighbours(self, entries: pa.RecordBatch) -> pa.RecordBatch:
        """Return the entries of a sorted batch that may share a bucket, with the bucket's size in the batch (``crowd``).

        An entry's ``neighbour`` is the adjacent entry with the longer common ``prefix``, or null if that entry is
        outside its region.
        """
        nodes = entries["node"].to_numpy()
        bucket_keys = entries["trunk"].to_numpy()
        suffixes = (
            arrays.flatten_bytes(entries["branch"])[0]
            .view(MINHASH_DTYPE)
            .reshape(len(nodes), -1)
            .T
        )
        prefix_lengths = np.zeros(len(nodes) + 1, np.int32)
        sizes = []
        for depth in range(self.min_depth, self.max_depth + 1):
            starts, lengths = arrays.find_runs(
                bucket_keys, *suffixes[: depth - self.min_depth]
            )
            prefix_lengths[np.delete(np.arange(len(nodes)), starts)] = depth
            sizes.append(np.repeat(lengths, lengths))
        region_depth = self.min_depth + sum(
            size > self.region_size for size in sizes[:-1]
        )

        prev_len = prefix_lengths[:-1]
        next_len = prefix_lengths[1:]
        prefix_len = np.maximum(prev_len, next_len)
        nearest = np.where(prev_len >= next_len, np.roll(nodes, 1), np.roll(nodes, -1))
        neighbour = pa.array(nearest, mask=prefix_len < region_depth)
        # Keep the first and last entries, since their buckets may continue in another batch.
        may_collide = sizes[0] > 1
        may_collide[[0, -1]] = True
        columns = {
            "node": nodes,
            "trunk": bucket_keys,
            "crowd": sizes[0],
            "neighbour": neighbour,
            "prefix": prefix_len,
        }
        return pa.record_batch(columns).filter(may_collide)

    def plausible_pairs(
        self, tiles: pa.RecordBatch, min_percent: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the members of each tile that belong to a candidate pair.

        Each probe member (``asks``) lists its candidates from other groups in ``partners``. A candidate's estimated
        similarity is at most six standard deviations below ``min_percent``. To avoid duplicates, a pair is emitted
        only for the first tree in which it shares a bucket.
        """
        threshold = min_percent / 100
        num_hashes = self.trees * self.max_depth
        min_equal = num_hashes * threshold - 6 * math.sqrt(
            num_hashes * threshold * (1 - threshold)
        )
        members = pa.RecordBatch.from_struct_array(tiles["members"].flatten())
        nodes, groups, is_probe, is_target = (
            np.asarray(members[name]) for name in ("node", "group", "asks", "answers")
        )
        signatures = (
            arrays.flatten_bytes(members["signature"])[0]
            .view(MINHASH_DTYPE)
            .reshape(-1, num_hashes)
        )
        bounds = pairwise(
            arrays.lengths_to_offsets(
                pc.list_value_length(tiles["members"]).to_numpy()
            ).tolist()
        )
        for cell_id, tree, (start, end) in zip(
            tiles["cell"].to_pylist(), tiles["tree"].to_pylist(), bounds
        ):
            partners = [None] * (end - start)
            is_paired = np.zeros(end - start, bool)
            for probe in start + np.flatnonzero(is_probe[start:end]):
                targets = start + np.flatnonzero(
                    is_target[start:end] & (groups[start:end] < groups[probe])
                )
                is_equal = signatures[targets] == signatures[probe]
                is_similar = (
                    is_equal.view(np.uint8).sum(axis=1, dtype=np.uint16) >= min_equal
                )
                earlier_matches = is_equal[is_similar].reshape(
                    -1, self.trees, self.max_depth
                )[:, :tree, : self.min_depth]
                if len(
                    candidates := targets[is_similar][
                        ~earlier_matches.all(axis=2).any(axis=1)
                    ]
                ):
                    partners[probe - start] = nodes[candidates]
                    is_paired[probe - start] = is_paired[candidates - start] = True
            if is_paired.any():
                columns = {
                    "cell": np.full(end - start, cell_id),
                    "node": nodes[start:end],
                    "partners": partners,
                }
                yield pa.record_batch(columns).filter(is_paired)


def compute_sketches(
    docs: pa.RecordBatch, similarity: SimilaritySettings, forest: LshForestSettings
) -> pa.RecordBatch:
    """Return each document's ``key`` with the size, digest and MinHash signature of its shingle set."""
    shingle_sets = list(similarity.sets(docs["text"]))
    sizes = pa.array([len(shingles) for shingles in shingle_sets], pa.int64())
    digests = pa.array(
        [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets],
        pa.binary(),
    )
    signatures = forest.signatures(shingle_sets)
    return pa.record_batch(
        {
            "key": docs["key"],
            "n_shingles": sizes,
            "digest": digests,
            "signature": signatures,
        }
    )

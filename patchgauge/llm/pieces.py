"""A SentencePiece vocabulary and the lattice of all possible segmentations of a batch of texts."""

from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from patchgauge import arrays

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
NO_PIECE_ID = -1
# Limits the serialized model sent to tasks to about 100 MB.
MAX_PIECES = 1 << 20


class PieceModel:
    """A SentencePiece model with a byte trie of its pieces. It is serialized with the job, so tasks need no file.

    Unigram scores are log-probabilities. A BPE model has only ranks, so its probabilities come from Zipf's law.
    """

    def __init__(self, path: str):
        self._proto = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=self._proto)
        if model.vocab_size() > MAX_PIECES:
            raise ValueError(f"{path} has more than {MAX_PIECES} pieces")
        ids = list(range(model.vocab_size()))
        pieces = model.id_to_piece(ids)
        scores = np.array(model.get_score(ids))
        is_special = np.any(
            [
                predicate(ids)
                for predicate in (model.is_control, model.is_unknown, model.is_unused)
            ],
            axis=0,
        )
        byte_ids = np.flatnonzero(model.is_byte(ids))
        normal_ids = np.setdiff1d(np.flatnonzero(~is_special), byte_ids).tolist()

        if (scores == scores.round()).all():
            frequencies = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(frequencies / frequencies.sum())
        self.log_probabilities = np.full(len(ids), scores[normal_ids].min() - 10)
        self.log_probabilities[normal_ids] = scores[normal_ids]
        self.has_byte_pieces = len(byte_ids) == 256
        self.fallback_ids = (
            byte_ids if self.has_byte_pieces else np.full(256, model.unk_id())
        )

        surfaces = [b""] * len(ids)
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for byte_value, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte_value])
        for piece_id in normal_ids:
            surfaces[piece_id] = pieces[piece_id].replace(SPACE_MARKER, " ").encode()
        self._surfaces = pa.array(surfaces)
        self._adds_space = model.normalize("a").startswith(SPACE_MARKER)
        self._build_trie(
            {pieces[piece_id].encode(): piece_id for piece_id in normal_ids}
        )

    def _build_trie(self, piece_to_id: dict[bytes, int]) -> None:
        """Build a trie with one state per piece prefix: 0 is the root, and ``transitions[n - 1]`` leads to state n."""
        prefixes = sorted(
            {
                piece[:length]
                for piece in piece_to_id
                for length in range(len(piece) + 1)
            }
        )
        prefix_to_state = {prefix: state for state, prefix in enumerate(prefixes)}
        self.transitions = pd.Index(
            [prefix_to_state[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self.piece_of_state = np.array(
            [piece_to_id.get(prefix, NO_PIECE_ID) for prefix in prefixes], np.int32
        )
        # Byte pairs that can occur within a character or a piece. Every segmentation splits all other pairs.
        self.is_joined = np.tile(np.arange(256) >> 6 == 0b10, 256)
        self.is_joined[
            [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1]
        ] = True

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._proto)

    def normalize(self, texts: Sequence[str]) -> pa.Array:
        return pa.array(
            [self._processor.normalize(text) for text in texts], pa.large_binary()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. Null lists, null ids and out-of-vocabulary ids decode to empty bytes."""
        ids = pc.list_flatten(id_lists).fill_null(NO_PIECE_ID).to_numpy()
        surfaces = self._surfaces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._surfaces)))
        )
        data, offsets = arrays.flatten_bytes(surfaces)
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = arrays.to_binary_array(
            data, offsets[arrays.lengths_to_offsets(lengths)]
        )
        if not self._adds_space:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )


class Lattice:
    """All segmentations of normalised texts, weighted by the product of piece probabilities to the power ``alpha``.

    Texts are split into *words* at boundaries that no piece crosses. Identical words share their nodes, one per byte.
    The outgoing edges of node v are first_edge[v] to first_edge[v + 1], longest first. Each has a ``piece``, a
    ``target`` node or ``END_OF_WORD``, and ``log_chance``, the log-probability that a path through its node takes it.
    """

    END_OF_WORD = -1

    def __init__(self, model: PieceModel, texts: pa.Array, alpha: float):
        data, text_offsets = arrays.flatten_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~model.is_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, boundaries).dictionary_encode()
        data, offsets = arrays.flatten_bytes(words.dictionary)

        # Number nodes by their distance from the end of the word, so that sums can be computed level by level.
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(data)
        )
        positions = np.sort(remaining_bytes << 32 | np.arange(len(data))) & 0xFFFFFFFF
        position_to_node = np.full(len(data) + 1, self.END_OF_WORD)
        position_to_node[positions] = np.arange(len(data))
        self.word_nodes = position_to_node[offsets[:-1]][words.indices.to_numpy()]
        self.word_offsets = np.searchsorted(boundaries, text_offsets)
        position_to_target = position_to_node.copy()
        position_to_target[offsets] = self.END_OF_WORD

        levels = remaining_bytes[positions]
        matches = _find_matching_pieces(model, data, positions, levels)
        degrees = np.bincount(
            np.concatenate([nodes for nodes, _, _ in matches]), minlength=len(data)
        )
        self.first_edge = arrays.lengths_to_offsets(degrees)
        self.piece, self.target = np.empty(self.first_edge[-1], np.int32), np.empty(
            self.first_edge[-1], np.intp
        )
        next_free_edge = self.first_edge.copy()
        for nodes, lengths, pieces in reversed(matches):
            edges = next_free_edge[nodes]
            self.piece[edges], self.target[edges] = (
                pieces,
                position_to_target[positions[nodes] + lengths],
            )
            next_free_edge[nodes] = edges + 1
        self.log_chance = self._normalised(
            (alpha * model.log_probabilities).take(self.piece), levels, degrees
        )
        self.chance = np.exp(self.log_chance)

    def _normalised(
        self, scores: np.ndarray, levels: np.ndarray, degrees: np.ndarray
    ) -> np.ndarray:
        """Return the log of each edge's fraction of the total path weight from its node to the end of the word."""
        backward_scores = np.zeros(len(levels) + 1)
        for start, count in zip(*arrays.find_runs(levels)):
            nodes = slice(start, start + count)
            edges = slice(self.first_edge[start], self.first_edge[start + count])
            totals = scores[edges] + backward_scores[self.target[edges]]
            edge_offsets = self.first_edge[nodes] - edges.start
            max_totals = np.maximum.reduceat(totals, edge_offsets)
            backward_scores[nodes] = max_totals + np.log(
                np.add.reduceat(
                    np.exp(totals - np.repeat(max_totals, degrees[nodes])), edge_offsets
                )
            )
            scores[edges] = totals - np.repeat(backward_scores[nodes], degrees[nodes])
        return scores

    def random_paths(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per text, seeded only by its key. Return the edges and each word's offset into them."""
        word_counts = np.diff(self.word_offsets)
        rng_states = arrays.mix64(
            np.repeat(keys, word_counts)
            + arrays.concat_ranges(0, word_counts).view(np.uint64)
            * arrays.GOLDEN_RATIO_64
        )
        words = np.arange(len(rng_states))
        nodes = self.word_nodes
        steps = []
        lengths = np.zeros(len(rng_states), np.int64)
        while len(words):
            # Keep draws strictly below 1 so that rounding errors cannot advance past a node's last edge.
            draws = (rng_states >> 24).view(np.int64) * 2.0**-40 * (1 - 1e-9)
            edges = self.first_edge[nodes]
            pending = np.flatnonzero(draws >= self.chance[edges])
            while len(pending):
                draws[pending] -= self.chance[edges[pending]]
                edges[pending] += 1
                pending = pending[draws[pending] >= self.chance[edges[pending]]]
            steps.append((words, edges))
            lengths[words], nodes = len(steps), self.target[edges]
            active = np.flatnonzero(nodes != self.END_OF_WORD)
            words = words[active]
            nodes = nodes[active]
            rng_states = arrays.mix64(rng_states[active] + arrays.GOLDEN_RATIO_64)

        offsets = arrays.lengths_to_offsets(lengths)
        path = np.empty(offsets[-1], np.intp)
        for step, (words, edges) in enumerate(steps):
            path[offsets[words] + step] = edges
        return path, offsets


def _find_matching_pieces(
    model: PieceModel,
    data: np.ndarray,
    positions: np.ndarray,
    remaining_bytes: np.ndarray,
) -> list[tuple]:
    """Return the nodes, lengths and ids of the pieces starting at ``positions``: fallbacks first, then by length."""
    first_bytes = data[positions]
    char_widths = (
        np.uint8(1)
        + (first_bytes >= 0xC0)
        + (first_bytes >= 0xE0)
        + (first_bytes >= 0xF0)
    )
    nodes = np.arange(len(data))
    states = np.zeros(len(data), np.int64)
    is_known, matches = np.zeros(len(data), bool), []
    while len(nodes):
        length = len(matches) + 1
        states = (
            model.transitions.get_indexer(
                states << 8 | data[length - 1 :][positions[nodes]]
            )
            + 1
        )
        pieces = model.piece_of_state[states]
        hits = np.flatnonzero(pieces != NO_PIECE_ID)
        matched_nodes = nodes[hits]
        matches.append((matched_nodes, length, pieces[hits]))
        is_known[matched_nodes[char_widths[matched_nodes] == length]] = True
        active = np.flatnonzero((states > 0) & (remaining_bytes[nodes] > length))
        nodes, states = nodes[active], states[active]
    unknown_nodes = np.flatnonzero(~is_known)
    lengths = 1 if model.has_byte_pieces else char_widths[unknown_nodes]
    return [
        (unknown_nodes, lengths, model.fallback_ids[first_bytes[unknown_nodes]]),
        *matches,
    ]

"""Detect credentials in text using regex patterns and a classifier that separates random strings from identifiers.

Two character-level Markov models are trained on labelled samples, one on random strings and one on identifiers. A long
token is classified as a secret if its log-likelihood ratio in favour of the random model reaches a threshold.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchgauge import arrays
from patchgauge.llm.sums import aggregate_array
from patchgauge.llm.text_arrays import Words, is_alphanumeric, text_slices

# The regex for each kind of secret, and the minimum length of its last capture group.
KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            rf"""({KEYWORD_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        12,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile("([0-9a-f]{16,})"), 16),
}
# Matches a superset of the texts that SECRET_PATTERNS match, and is much faster to evaluate in Arrow.
PREFILTER_PATTERN = f"(?i:{KEYWORD_PATTERN})|AKIA|[0-9a-f]{{16}}"
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

# Token characters, grouped into classes with similar statistics. Any other character is a token delimiter.
PUNCTUATION = "+/_=-"
CHARACTER_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "AEIOUY",
    "BCDFGHJKLMNPQRSTVWXZ",
    string.digits,
    *PUNCTUATION,
)
ALPHABET = "".join(CHARACTER_CLASSES)
SYMBOL_COUNT = len(ALPHABET) + 1
BYTE_TO_SYMBOL = np.array([ALPHABET.find(chr(byte)) + 1 for byte in range(256)])
SYMBOL_TO_CLASS = np.repeat(
    np.arange(len(CHARACTER_CLASSES) + 1), [1, *map(len, CHARACTER_CLASSES)]
)

Span = tuple[str, int, int]
SPAN_LIST_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class SecretModel:
    """Trigram model whose ``log_ratios`` hold ln P(random) - ln P(identifier) for a character given the previous two.

    A token of at least ``min_length`` characters is classified as random if its ratios sum to at least ``min_ratio``.
    """

    log_ratios: np.ndarray
    min_length: int = 16
    min_ratio: float = 12.0

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        spans_by_row = defaultdict(list)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)
        ):
            spans_by_row[row].extend(_find_pattern_spans(texts[row].as_py()))
        for row, starts, ends in self._random_tokens(texts):
            matches = np.array(
                sorted(span[1:] for span in spans_by_row[row]), np.int64
            ).reshape(-1, 2)
            max_match_ends = np.maximum.accumulate(np.append(0, matches[:, 1]))[
                np.searchsorted(matches[:, 0], starts, "right")
            ]
            spans_by_row[row].extend(
                (RANDOM_KIND, *span)
                for span in zip(
                    starts[ends > max_match_ends], ends[ends > max_match_ends]
                )
            )
        return [
            sorted(spans_by_row[row], key=lambda span: span[1])
            for row in range(len(texts))
        ]

    def _random_tokens(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (row index, starts, ends) for each text that contains random tokens. Offsets are in code points."""
        tokens = Words.split(texts, _is_token_byte)
        long_tokens = np.flatnonzero(tokens.ends - tokens.starts >= self.min_length)
        starts = tokens.starts[long_tokens]
        lengths = tokens.ends[long_tokens] - tokens.starts[long_tokens]
        ratios = self.log_ratios.ravel()[
            _transition_indices(tokens.data, starts, lengths)
        ]
        is_random = (
            np.add.reduceat(ratios, arrays.lengths_to_offsets(lengths)[:-1])
            >= self.min_ratio
        )
        starts = starts[is_random]
        lengths = lengths[is_random]
        rows = np.searchsorted(tokens.byte_offsets, starts, "right") - 1
        for first, count in zip(*arrays.find_runs(rows)):
            text_start, text_end = tokens.byte_offsets[rows[first] : rows[first] + 2]
            byte_starts = starts[first : first + count] - text_start
            continuation_bytes = np.flatnonzero(
                tokens.data[text_start:text_end] >> 6 == 0b10
            )
            code_point_starts = byte_starts - np.searchsorted(
                continuation_bytes, byte_starts
            )
            yield rows[first], code_point_starts, code_point_starts + lengths[
                first : first + count
            ]


def fit_secret_model(samples_df: DataFrame) -> SecretModel:
    """Train both Markov models on the ``token`` and ``is_random`` columns, ignoring rows where either is null.

    If either class has no samples, the model classifies no token as random and only the regex patterns detect secrets.
    """

    def count_trigrams(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        data, offsets = arrays.flatten_bytes(batch["token"])
        labels = np.repeat(np.asarray(batch["is_random"]), np.diff(offsets))
        np.add.at(
            counts.ravel(),
            labels * SYMBOL_COUNT**3
            + _transition_indices(data, offsets[:-1], np.diff(offsets)),
            1.0,
        )

    identifier_counts, random_counts = aggregate_array(
        samples_df.select("token", "is_random").dropna(),
        (2, SYMBOL_COUNT, SYMBOL_COUNT, SYMBOL_COUNT),
        count_trigrams,
    )
    if not (identifier_counts.any() and random_counts.any()):
        return SecretModel(np.zeros(identifier_counts.shape, np.float32))
    return SecretModel(
        np.log(
            _estimate_transition_probabilities(random_counts)
            / _estimate_transition_probabilities(identifier_counts)
        ).astype(np.float32)
    )


def scan_secrets(docs_df: DataFrame, model: SecretModel) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, a list of (kind, start, end) spans in code points, for every row.

    Spans are sorted by start, then in ``SECRET_KINDS`` order. Each pattern reports its leftmost non-overlapping
    matches in full; spans of different kinds may overlap. A random token is reported unless it lies within a pattern
    match. A null text has no secrets.
    """
    scan = _make_broadcast_scanner(docs_df.sparkSession, model)

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_secrets(texts: pa.Array) -> pa.Array:
        return pa.array(scan(texts), SPAN_LIST_TYPE)

    return docs_df.select(
        "doc_id", find_secrets(F.make_valid_utf8("text")).alias("secrets")
    )


def redact_secrets(
    docs_df: DataFrame, model: SecretModel, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping secrets. Null texts stay null."""
    scan = _make_broadcast_scanner(docs_df.sparkSession, model)

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        """Return the redacted texts, with null for unchanged ones to avoid sending them back to the JVM."""
        rows = zip(texts, scan(texts))
        redacted_texts = [
            (
                placeholder.join(_split_around_spans(text.as_py(), spans))
                if spans
                else None
            )
            for text, spans in rows
        ]
        return pa.array(redacted_texts, pa.string())

    return docs_df.withColumn(
        "text", F.coalesce(redact(F.make_valid_utf8("text")), "text")
    )


def _make_broadcast_scanner(
    spark: SparkSession, model: SecretModel
) -> Callable[[pa.Array], list[list[Span]]]:
    """Broadcast the model's log-ratio table (a fixed 1.3 MB) and return a scan function for use on executors."""
    log_ratios = spark.sparkContext.broadcast(model.log_ratios)
    min_length = model.min_length
    min_ratio = model.min_ratio

    def scan(texts: pa.Array) -> list[list[Span]]:
        local_model = SecretModel(log_ratios.value, min_length, min_ratio)
        return [
            spans
            for row_slice in text_slices(texts)
            for spans in local_model.scan(texts[row_slice])
        ]

    return scan


def _split_around_spans(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the substrings before, between and after the given spans."""
    cursor = 0
    for _, start, end in spans:
        if start >= cursor:
            yield text[cursor:start]
        cursor = max(cursor, end)
    yield text[cursor:]


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if len(match.groups()[-1]) >= min_length
        )


def _is_token_byte(data: np.ndarray) -> np.ndarray:
    return np.logical_or.reduce(
        [is_alphanumeric(data), *(data == ord(char) for char in PUNCTUATION)]
    )


def _transition_indices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the flat trigram table index for each character of the given tokens and the two characters before it."""
    symbols = BYTE_TO_SYMBOL[data[arrays.concat_ranges(starts, lengths)]]
    positions = arrays.concat_ranges(0, lengths)
    return (
        np.roll(symbols, 2) * (positions > 1) * SYMBOL_COUNT
        + np.roll(symbols, 1) * (positions > 0)
    ) * SYMBOL_COUNT + symbols


def _estimate_transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate P(character | previous two) by interpolating character-level and class-level models equally.

    The class-level model helps generalize to identifiers built from out-of-vocabulary words.
    """

    def smoothed_conditional(
        observed_counts: np.ndarray, prior: np.ndarray | float
    ) -> np.ndarray:
        return (observed_counts + SYMBOL_COUNT * prior) / (
            observed_counts.sum(axis=-1, keepdims=True) + SYMBOL_COUNT
        )

    membership = np.eye(SYMBOL_TO_CLASS.max() + 1)[SYMBOL_TO_CLASS]
    class_counts = np.einsum(
        "abc,ai,bj,ck->ijk", counts, membership, membership, membership, optimize=True
    )
    class_probs = smoothed_conditional(class_counts, membership.mean(axis=0))[
        np.ix_(*[SYMBOL_TO_CLASS] * 3)
    ]
    class_probs /= membership.sum(axis=0)[SYMBOL_TO_CLASS]
    char_probs = smoothed_conditional(
        counts, smoothed_conditional(counts.sum(axis=0), class_probs)
    )
    # The uniform component limits how much a single rare character can affect the score.
    return 0.49 * char_probs + 0.49 * class_probs + 0.02 / SYMBOL_COUNT

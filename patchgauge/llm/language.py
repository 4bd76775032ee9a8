"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchgauge import arrays
from patchgauge.llm.sums import aggregate_array
from patchgauge.llm.text_arrays import wrap_texts, text_slices

UNDETERMINED_LANGUAGE = "und"
# Caps the size of the per-task count matrix (256 MB) and the broadcast model matrix (128 MB).
MAX_MODEL_CELLS = 1 << 25
CHARACTERS_PER_BATCH = 1 << 15
# Prior odds that a text is in none of the training languages.
BACKGROUND_ODDS = 0.01


@dataclass(frozen=True)
class NgramHasher:
    """Hashes lowercased n-grams of 1 to ``max_length`` characters into ``2 ** hash_bits`` buckets."""

    max_length: int = 4
    hash_bits: int = 16

    def sparse_rows(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray]]]:
        """Yield the n-gram count matrix in bounded CSR-style chunks; a long text spans several chunks.

        Each chunk is a tuple of its row slice, its row offsets, and one array of bucket indices per n-gram length.
        """
        padding = " " * max(1, self.max_length - 1)
        for text_slice in text_slices(texts):
            # Pad each text so that n-grams from the previous text do not extend into it.
            lowercased = wrap_texts(pc.utf8_lower(texts[text_slice]), before=padding)
            offsets = arrays.lengths_to_offsets(pc.utf8_length(lowercased).to_numpy())
            concatenated = str(arrays.flatten_bytes(lowercased)[0], "utf-8") + padding
            code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
            for start in range(0, offsets[-1], CHARACTERS_PER_BATCH):
                end = min(start + CHARACTERS_PER_BATCH, offsets[-1])
                start_row = np.searchsorted(offsets, start, "right") - 1
                end_row = np.searchsorted(offsets, end)
                hashes = np.ones(end - start, np.uint32)
                buckets = []
                for step in range(self.max_length):
                    hashes += code_points[start + step : end + step]
                    hashes *= np.uint32(arrays.GOLDEN_RATIO_64 >> 32)
                    hashes ^= hashes >> 15
                    buckets.append((hashes >> (32 - self.hash_bits)).astype(np.intp))
                rows = slice(text_slice.start + start_row, text_slice.start + end_row)
                yield rows, np.clip(
                    offsets[start_row : end_row + 1], start, end
                ) - start, buckets


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes log-probabilities, with one row per hash bucket and one column per language in alphabetical order."""

    ngrams: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of the predicted language, ``lang_pred``, and its posterior probability, ``score``.

        The posterior includes a background class with a uniform n-gram distribution, so text in an unseen script
        or made of random characters is still assigned the closest language, but with a score near 0.
        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        Ties resolve to the first language.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED_LANGUAGE).alias("lang_pred"),
                F.lit(0.0).alias("score"),
            )
        log_probs_bc = spark.sparkContext.broadcast(self.log_probabilities)
        hasher = self.ngrams
        labels = [*self.languages, UNDETERMINED_LANGUAGE]
        log_priors = self.log_priors
        log_uniform = -math.log(len(self.log_probabilities))

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            log_likelihoods = np.zeros((len(texts), len(log_priors)))
            log_background = np.full(len(texts), math.log(BACKGROUND_ODDS))
            for rows, offsets, buckets in hasher.sparse_rows(texts):
                char_log_probs = sum(
                    log_probs_bc.value.take(bucket_ids, axis=0)
                    for bucket_ids in buckets
                )
                log_likelihoods[rows] += np.add.reduceat(
                    char_log_probs, offsets[:-1], dtype=np.float64
                )
                log_background[rows] += log_uniform * np.diff(offsets)
            # Each character contributes once per n-gram length, so normalize to count it only once.
            log_joint = log_priors + log_likelihoods / hasher.max_length
            logits = np.column_stack([log_joint, log_background])
            weights = np.exp(logits - logits.max(axis=1, keepdims=True))
            score = weights[:, :-1].max(axis=1) / weights.sum(axis=1)
            has_letter = np.asarray(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            language = pa.array(labels).take(
                np.where(has_letter, log_joint.argmax(axis=1), len(labels) - 1)
            )
            return pa.StructArray.from_arrays(
                [language, score * has_letter], ["lang_pred", "score"]
            )

        return predict_language(F.make_valid_utf8(text))


def fit_language_model(
    docs: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.01
) -> LanguageModel:
    """Fit a model on the full text of every row with non-null ``text`` and ``lang``; rows are not deduplicated.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over the buckets. Unlike
    additive smoothing, this gives an unseen n-gram the same probability in high- and low-resource languages.
    """
    labeled_df = docs.select(
        F.make_valid_utf8("text").alias("text"), F.col("lang").cast("string")
    ).dropna()
    bucket_count = 1 << hasher.hash_bits
    max_languages = MAX_MODEL_CELLS // bucket_count
    docs_per_language = dict(
        sorted(labeled_df.groupBy("lang").count().take(max_languages + 1))
    )
    if len(docs_per_language) > max_languages:
        raise ValueError(f"more than {max_languages} languages; use fewer hash bits")
    languages = tuple(docs_per_language)

    def count_ngrams(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        lang_offsets = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.intp)
            * bucket_count
        )
        for rows, offsets, buckets in hasher.sparse_rows(batch["text"]):
            base_indices = np.repeat(lang_offsets[rows], np.diff(offsets))
            for bucket_ids in buckets:
                np.add.at(counts.ravel(), base_indices + bucket_ids, 1.0)

    counts = aggregate_array(labeled_df, (len(languages), bucket_count), count_ngrams).T
    probabilities = (1 - smoothing) * counts / counts.sum(
        axis=0
    ) + smoothing / bucket_count
    doc_counts = np.array(list(docs_per_language.values()), float)
    log_probabilities = np.ascontiguousarray(np.log(probabilities), np.float32)
    return LanguageModel(
        hasher, languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, using only the row's full text."""
    prediction = model.predict(docs.sparkSession, F.col("text"))
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose text is classified as a known language with a score of at least ``min_score``.

    A model with no languages cannot score texts, so it drops only null texts and texts without letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    score = model.predict(docs.sparkSession, F.col("text"))["score"]
    return docs.filter(score >= max(min_score, np.finfo(float).tiny))

"""Language identification using multinomial naive Bayes over hashed character n-grams.

With only the trained languages as classes, any long text would match one with near certainty. The
model therefore adds a background class with a uniform n-gram distribution. Unknown scripts and
random letters fit that class best and score near 0. Prose in an unseen language does not: it is
classified as the closest trained language with the same script.
"""

import string
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.batches import (
    as_texts,
    apply_arrow_kernel,
    map_batches,
    quoted_col,
    compute_offsets,
    text_or_empty,
)

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_NOT_LETTERS = (string.digits + string.punctuation).encode()
_TO_SPACES = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_CHARACTERS = 32_768
_TRAINING_BATCH_SIZE = 512
# Sentinel bucket that holds the document count.
_DOC_COUNT_BUCKET = -1


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 18

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def _normalised(self, text: str) -> str:
        words = text.lower().encode().translate(_TO_SPACES).split()
        return " " + b" ".join(words).decode() + " "

    def entries(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sparse text-by-bucket matrix entries, one bounded character window at a time.

        Each window yields every character's row index and, for each n, the bucket of the n-gram
        starting there. N-grams that overrun their text map to the padding bucket ``self.buckets``.
        """
        normalised = [self._normalised(text) for text in texts]
        offsets = compute_offsets(normalised)
        joined = "".join(normalised) + " " * self.longest
        for start in range(0, offsets[-1], _WINDOW_CHARACTERS):
            end = min(start + _WINDOW_CHARACTERS, offsets[-1])
            code_points = np.frombuffer(
                joined[start : end + self.longest].encode("utf-32-le"), "<u4"
            )
            rows = np.repeat(np.arange(len(texts)), np.diff(offsets.clip(start, end)))
            remaining_chars = offsets[1:][rows] - np.arange(start, end)
            hashes = np.zeros(end - start, np.uint64)
            buckets = np.empty((self.longest, end - start), np.int64)
            for n in range(self.longest):
                hashes = (hashes + code_points[n : n + len(hashes)]) * _HASH_MULTIPLIER
                buckets[n] = hashes >> (64 - self.bits)
                buckets[n, remaining_chars <= n] = self.buckets
            yield rows, buckets


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with log priors per class and log probabilities per class and bucket.

    The classes are ``languages``, followed by the background class for unknown text.
    """

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_posteriors(self, texts: list[str]) -> np.ndarray:
        """Return log posteriors with shape (languages, texts).

        The remaining probability mass belongs to the background class.
        """
        scores = np.zeros((len(self.log_priors), len(texts)))
        for rows, buckets in self.hasher.entries(texts):
            for class_scores, weights in zip(scores, self.log_probabilities):
                class_scores += np.bincount(
                    rows, weights.take(buckets).sum(axis=0), len(texts)
                )
        scores += self.log_priors[:, None]
        scores -= scores.max(axis=0)
        return scores[:-1] - np.log(np.exp(scores).sum(axis=0))

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Return the most probable language and its posterior probability for each text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        scores = self.log_posteriors(texts)
        best_indices = scores.argmax(axis=0)
        posteriors = np.exp(scores.max(axis=0))
        return [
            (
                (self.languages[index], posterior)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0)
            )
            for text, index, posterior in zip(texts, best_indices, posteriors.tolist())
        ]


def _count_ngrams(examples_df: DataFrame, hasher: NgramHasher) -> DataFrame:
    """Count n-grams by ``language`` and ``bucket``, pre-aggregating per task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_counts = defaultdict(lambda: np.zeros(hasher.buckets + 1, np.int64))
        doc_counts = Counter()
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                doc_counts[language] += len(texts)
                for start in range(0, len(texts), _TRAINING_BATCH_SIZE):
                    text_batch = as_texts(texts.slice(start, _TRAINING_BATCH_SIZE))
                    for _, buckets in hasher.entries(text_batch):
                        np.add.at(ngram_counts[language], buckets.ravel(), 1)
        for language, totals in ngram_counts.items():
            nonzero_buckets = np.flatnonzero(totals[:-1])
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(nonzero_buckets) + 1),
                    "bucket": np.r_[_DOC_COUNT_BUCKET, nonzero_buckets],
                    "count": np.r_[doc_counts[language], totals[nonzero_buckets]],
                }
            )

    partial_counts_df = map_batches(
        examples_df, count_partition, "language string, bucket long, count long"
    )
    return partial_counts_df.groupBy("language", "bucket").agg(
        F.sum("count").alias("count")
    )


def fit_language_model(
    docs_df: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
    most_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the full text of every labelled row that contains a letter.

    Rows are not deduplicated. If no row qualifies, the model has no languages. The model uses
    4 bytes per language and bucket regardless of corpus size. Raises ``ValueError`` if there are
    more than ``most_languages`` distinct labels.
    """
    labelled_df = docs_df.select(
        quoted_col(label_column).cast("string").alias("language"),
        text_or_empty(text_column).alias("text"),
    ).filter("language IS NOT NULL")
    if labelled_df.select("language").distinct().count() > most_languages:
        raise ValueError(f"{label_column} holds more than {most_languages} languages")
    totals = _count_ngrams(
        labelled_df.filter(F.col("text").rlike(_LETTER)), hasher
    ).toArrow()
    languages = sorted(totals["language"].unique().to_pylist())
    language_indices = pc.index_in(
        totals["language"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((len(languages) + 1, hasher.buckets + 1))
    counts[language_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    # Give the background class one document and no n-grams, so smoothing makes it uniform.
    counts[-1, _DOC_COUNT_BUCKET] = 1

    doc_counts = counts[:, _DOC_COUNT_BUCKET]
    smoothed = counts[:, :-1] + smoothing
    weights = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32)
    padded_weights = np.pad(weights, ((0, 0), (0, 1)))
    return LanguageModel(
        hasher, languages, np.log(doc_counts / doc_counts.sum()), padded_weights
    )


def identify_language(
    docs_df: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its posterior probability as ``score``.

    Each row is classified independently on its full text. Texts that are null or have no letters
    get ``und`` with score 0, as do all texts if the model has no languages. Ties between languages
    are broken by sort order.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict_language(texts: pa.Array) -> list[tuple[str, float]]:
        return broadcast_model.value.predict(as_texts(texts))

    return_type = "struct<language: string, score: double>"
    prediction = apply_arrow_kernel(
        docs_df, predict_language, return_type, text_or_empty(text_column)
    )
    return docs_df.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows, unchanged, whose total probability over ``languages`` is at least ``min_score``.

    Summing the probabilities retains texts that mix target languages. ``languages`` defaults to all
    trained languages. Texts that are null or have no letters are always dropped. If the model has
    no languages and ``languages`` is not set, all other rows are kept.
    """
    text = text_or_empty(text_column)
    docs_df = docs_df.filter(text.rlike(_LETTER))
    if languages is None and not model.languages:
        return docs_df
    target_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    target_indices = [
        i for i, language in enumerate(model.languages) if language in target_languages
    ]
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def score_target_languages(texts: pa.Array) -> np.ndarray:
        return np.exp(
            broadcast_model.value.log_posteriors(as_texts(texts))[target_indices]
        ).sum(axis=0)

    return docs_df.filter(
        apply_arrow_kernel(docs_df, score_target_languages, "double", text) >= min_score
    )

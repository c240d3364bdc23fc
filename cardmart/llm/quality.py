"""Compression-based quality classifier using Zstandard dictionaries trained on good and bad text."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cardmart.llm.batches import batch_udf, to_struct_array
from cardmart.llm.columns import null_to_empty, with_struct_fields
from cardmart.llm.corpus import in_fold, labelled_sample, read_table

GOOD, BAD = 1, 0
KEEP_THRESHOLD = 0.3

_COMPRESSION_LEVEL = 3
_FOLDS = 4
_RIDGE_PENALTY = 0.02

# Compress in blocks, otherwise a long text would mostly match against itself instead of the dictionary.
_BLOCK_BYTES = 1024
_MIN_TRAINING_BYTES = 8 * _BLOCK_BYTES


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from training."""
    return in_fold(0, 5)


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's probability of a good `labels.quality` label and whether it meets the keep threshold."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    classifier = train_quality_classifier(
        docs, read_table(spark, location, "labels").where(~is_held_out())
    )
    scored = score_quality(docs, classifier)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "size_difference",
    )


@dataclass(frozen=True)
class Dictionaries:
    """A pair of Zstandard dictionaries, one trained on good text and one on bad text."""

    good: bytes
    bad: bytes

    @classmethod
    def build(
        cls, good: Sequence[bytes], bad: Sequence[bytes], size: int
    ) -> "Dictionaries":
        return cls(_train_dictionary(good, size), _train_dictionary(bad, size))

    def measure(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's normalised size difference (positive if closer to good text) and compression ratio."""
        good, bad = (
            _compressed_sizes(texts, dictionary) for dictionary in (self.good, self.bad)
        )
        raw = np.array([len(text) for text in texts], float)
        return np.column_stack(
            [(bad - good) / (bad + good), np.minimum(good, raw) / np.maximum(raw, 1)]
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Compression dictionaries and the logistic model that maps their features to a probability."""

    dictionaries: Dictionaries
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> pa.StructArray:
        features = self.dictionaries.measure(texts.cast(pa.binary()).to_pylist())
        differences, ratios = features.T
        scores = np.where(
            ratios > 0, _logistic(features @ self.weights + self.intercept), 0.0
        )
        return to_struct_array(score=scores, size_difference=differences)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_size: int = 3000,
    sample_bytes: int = 32 << 20,
    dictionary_bytes: int = 16 << 10,
) -> QualityClassifier:
    """Train on up to `sample_size` whole documents (`sample_bytes` in total) labelled 1 (good) or 0 (bad).

    Scores are calibrated with Platt scaling on out-of-fold size differences, weighted to the true class proportions.
    The compression ratio is a second feature: repetitive text compresses equally well with both dictionaries, so its
    size difference carries little signal. Repetition can only lower a score.

    Null and other labels are ignored. If either class has no texts, the score is the smoothed fraction of good labels.
    """
    doc_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    samples, label_counts = labelled_sample(
        docs.select(
            col(id_column).alias("id"), null_to_empty(text_column).alias("text")
        ),
        doc_labels.where(col("label").isin(GOOD, BAD)),
        sample_size,
        sample_bytes,
    )
    good, bad = (
        [text.encode() for text in samples.get(label, [])] for label in (GOOD, BAD)
    )
    prior_odds = (label_counts.get(GOOD, 0) + 1) / (label_counts.get(BAD, 0) + 1)
    if not good or not bad:
        return QualityClassifier(
            Dictionaries(b"", b""), np.zeros(2), float(np.log(prior_odds))
        )

    features, is_good = [], []
    for fold in range(_FOLDS):
        train = (
            [text for i, text in enumerate(texts) if i % _FOLDS != fold]
            for texts in (good, bad)
        )
        features.append(
            Dictionaries.build(*train, dictionary_bytes).measure(
                good[fold::_FOLDS] + bad[fold::_FOLDS]
            )
        )
        is_good += [True] * len(good[fold::_FOLDS]) + [False] * len(bad[fold::_FOLDS])
    sample_weights = np.where(is_good, prior_odds / len(good), 1 / len(bad))
    fit = partial(
        _fit_logistic,
        targets=np.array(is_good),
        importance=sample_weights / sample_weights.mean(),
    )
    weights, intercept = fit(np.concatenate(features))
    if weights[1] < 0:
        weights, intercept = fit(np.concatenate(features) * [1, 0])
    return QualityClassifier(
        Dictionaries.build(good, bad, dictionary_bytes), weights, intercept
    )


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    text_column: str = "text",
    threshold: float = KEEP_THRESHOLD,
) -> DataFrame:
    """Add `score` (probability of being good), `size_difference` and `predicted` (1 if `score >= threshold`).

    Null and empty texts get a score and size difference of 0. Identical texts get identical scores. Long texts are
    compressed in blocks and never truncated.
    """
    score_udf = batch_udf(classifier.score, "score double, size_difference double")
    scored = with_struct_fields(docs, score_udf(null_to_empty(text_column)))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _split_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, max(len(text), 1), _BLOCK_BYTES)
    ]


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    if sum(map(len, texts)) <= max(size, _MIN_TRAINING_BYTES):
        return b"".join(texts)[:size]
    blocks = [block for text in texts for block in _split_blocks(text)]
    return zstandard.train_dictionary(
        size, blocks, k=64, d=6, f=18, split_point=1.0, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
        write_content_size=False,
    )
    return np.array(
        [
            sum(len(compressor.compress(block)) for block in _split_blocks(text))
            for text in texts
        ],
        float,
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic(
    measures: np.ndarray, targets: np.ndarray, importance: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a lightly L2-regularised logistic regression with Newton's method and return its weights and intercept."""
    mean = measures.mean(axis=0)
    std = np.maximum(measures.std(axis=0), 1e-3)
    design = np.column_stack([(measures - mean) / std, np.ones(len(measures))])
    coefs = np.zeros(design.shape[1])
    for _ in range(50):
        probs = _logistic(design @ coefs)
        gradient = design.T @ (importance * (probs - targets)) + _RIDGE_PENALTY * coefs
        hessian = (
            design.T * importance * probs * (1 - probs)
        ) @ design + _RIDGE_PENALTY * np.eye(len(coefs))
        coefs -= np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    weights = coefs[:-1] / std
    return weights, float(coefs[-1] - mean @ weights)

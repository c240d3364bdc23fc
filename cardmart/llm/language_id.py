"""Language identification: a recurrent network classifies each byte, and the predictions are pooled per document."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    lit,
    map_keys,
    map_values,
    struct,
    when,
)

from cardmart.llm import gru
from cardmart.llm.batches import (
    batch_udf,
    strings_to_buffers,
    lengths_to_offsets,
    to_struct_array,
)
from cardmart.llm.columns import let, null_to_empty, with_struct_fields
from cardmart.llm.corpus import in_fold, labelled_sample, read_table

UNDETERMINED = "und"

_WINDOWS_PER_PASS = 1024
_WINDOWS_PER_TRAINING_STEP = 48
_LEARNING_RATE = 0.03


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's predicted language and confidence. A third of the documents are held out from training."""
    docs = read_table(spark, location, "documents").select(
        "doc_id", "text", "lang", in_fold(1, 3).alias("held_out")
    )
    predictions = identify_languages(
        docs, train_language_identifier(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


@dataclass(frozen=True)
class LanguageIdentifier:
    """A byte tagger whose classes are `languages`. Texts are processed in consecutive windows of `window` bytes."""

    languages: Sequence[str]
    tagger: gru.ByteTagger
    window: int

    def pool(self, texts: pa.Array) -> pa.StructArray:
        """For each text, return every language's mean byte probability and the fraction of bytes assigned to it."""
        data, offsets = strings_to_buffers(texts)
        lengths = np.diff(offsets)
        window_counts = -(-lengths // self.window)
        rows = np.repeat(np.arange(len(texts)), window_counts)
        starts = (
            offsets[rows]
            + (np.arange(len(rows)) - lengths_to_offsets(window_counts)[rows])
            * self.window
        )
        prob_sums, label_counts = np.zeros((2, len(texts), len(self.languages)))
        for batch_start in range(0, len(rows), _WINDOWS_PER_PASS):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_PASS)
            probs = self.tagger.probabilities(
                *_windows(data, starts[batch], offsets[rows[batch] + 1], self.window)
            )
            is_predicted = (probs == probs.max(axis=1, keepdims=True)) & (probs > 0)
            np.add.at(prob_sums, rows[batch], probs.sum(axis=0).T)
            np.add.at(label_counts, rows[batch], is_predicted.sum(axis=0).T)
        return to_struct_array(
            probabilities=self._as_shares(prob_sums),
            byte_shares=self._as_shares(label_counts),
        )

    def _as_shares(self, weights: np.ndarray) -> pa.MapArray:
        shares = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1e-9)
        offsets = np.arange(len(weights) + 1, dtype=np.int32) * len(self.languages)
        return pa.MapArray.from_arrays(
            offsets, list(self.languages) * len(weights), shares.ravel()
        )


def train_language_identifier(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    sample_size: int = 4000,
    sample_bytes: int = 32 << 20,
    hidden_size: int = 8,
    window: int = 96,
    steps: int = 120,
) -> LanguageIdentifier:
    """Train on at most `sample_size` whole documents and `sample_bytes` in total, weighting all languages equally.

    `hidden_size` is the hidden state size per direction. Increase it and `steps` for many or closely related
    languages. Rows with a null label or no text are ignored. With no training data, the only language is `und`.
    """
    examples = docs.select(
        col(id_column).alias("id"),
        null_to_empty(text_column).alias("text"),
        col(label_column).alias("label"),
    )
    texts_by_language, _ = labelled_sample(
        examples.drop("label"), examples.drop("text"), sample_size, sample_bytes
    )
    rng = np.random.default_rng(0)
    tagger = gru.ByteTagger.random(hidden_size, max(len(texts_by_language), 1), rng)
    if len(texts_by_language) > 1:
        learning_rates = np.linspace(_LEARNING_RATE, 0, steps, endpoint=False)
        gru.train(
            tagger,
            _training_batches(list(texts_by_language.values()), window, rng),
            learning_rates,
        )
    return LanguageIdentifier(
        list(map(str, texts_by_language)) or [UNDETERMINED], tagger, window
    )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and `probabilities` and `byte_shares` maps for mixed-language texts.

    A text that is null or has no letters gets `und` with a score of 0. Ties go to the language that sorts first.
    Long texts are processed in bounded batches, and duplicate rows get the same result up to rounding.
    """
    text = null_to_empty(text_column)
    pool_udf = batch_udf(
        identifier.pool,
        "probabilities map<string, double>, byte_shares map<string, double>",
    )
    can_predict = text.rlike(r"\p{L}") & lit(
        list(identifier.languages) != [UNDETERMINED]
    )

    def build_prediction(pooled: Column) -> Column:
        languages = map_keys(pooled["probabilities"])
        probs = map_values(pooled["probabilities"])
        top_language = element_at(
            languages, array_position(probs, array_max(probs)).cast("int")
        )
        return struct(
            when(can_predict, top_language).otherwise(UNDETERMINED).alias("lang_pred"),
            when(can_predict, array_max(probs)).otherwise(0.0).alias("score"),
            pooled["probabilities"].alias("probabilities"),
            pooled["byte_shares"].alias("byte_shares"),
        )

    return with_struct_fields(docs, let(pool_udf(text), build_prediction))


def _windows(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte windows at `starts`, shaped (step, window), and their lengths clipped to the end of each text."""
    return data.take(starts + np.arange(size)[:, None], mode="clip"), np.minimum(
        text_ends - starts, size
    )


def _training_batches(
    texts_by_language: list[list[str]], window: int, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield batches of randomly sampled windows indefinitely, labelling each window with its language index."""
    data, offsets = strings_to_buffers(
        pa.array([text for texts in texts_by_language for text in texts])
    )
    language_offsets = lengths_to_offsets([len(texts) for texts in texts_by_language])
    while True:
        labels = rng.integers(len(texts_by_language), size=_WINDOWS_PER_TRAINING_STEP)
        rows = rng.integers(language_offsets[labels], language_offsets[labels + 1])
        yield *_windows(
            data,
            rng.integers(offsets[rows], offsets[rows + 1]),
            offsets[rows + 1],
            window,
        ), labels

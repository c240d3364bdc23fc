"""Text scoring with a hidden Markov language model trained on the full corpus using Baum-Welch.

A text is tokenised into words, with A-Z lowercased, followed by one end token. The hidden states emit symbols. Each
frequent token has a dedicated symbol. Other tokens are hashed into classes by their suffix bytes and share the class
probability in proportion to their add-one smoothed counts. This keeps the matrices at a fixed size, while every word
in the corpus has its own probability in a table that stays distributed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    zeroifnull,
)

from cardmart.llm.batches import (
    Words,
    batch_udf,
    strings_to_buffers,
    lengths_to_offsets,
    slice_by_size,
    slices,
    to_struct_array,
    sum_segments,
)
from cardmart.llm.columns import null_to_empty
from cardmart.llm.corpus import in_fold, read_table
from cardmart.llm.hmm import HiddenMarkovModel
from cardmart.operators.skew import find_skewed_keys, salted_join
from cardmart.sources.scratch import spilled

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""
NUM_CLASSES = 1021

_SUFFIX_BYTES = 3
_MAX_COMMON_WORD_BYTES = 40
_TEXT_BYTES_PER_SLICE = 4 << 20
_TOKENS_PER_PASS = 1 << 18


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's log10 probability under the HMM and an add-one unigram model. A seventh are held out."""
    docs = read_table(spark, location, "documents")
    held_out = in_fold(2, 7)
    model = train_language_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of a text batch: `indices` point into `distinct`. Text `i` starts at `offsets[i]`."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = Words.of(texts)
        encoded = words.values.dictionary_encode()
        indices = np.insert(
            encoded.indices.to_numpy(), words.offsets[1:], len(encoded.dictionary)
        )
        distinct = pa.concat_arrays([encoded.dictionary, pa.array([END])])
        return cls(distinct, indices, words.offsets + np.arange(len(texts) + 1))


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary subset sent to every task: the common `tokens`, most frequent first, and their `counts`.

    Symbols below `NUM_CLASSES` are word classes, followed by one symbol for each of the first `own` tokens.
    `masses[symbol]` is the sum of count + 1 over the symbol's tokens. Each class also includes one unknown word.
    """

    tokens: pa.Array
    counts: np.ndarray
    own: int
    masses: np.ndarray

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens outside the lexicon."""
        positions = (
            pc.index_in(tokens.distinct, self.tokens)
            .fill_null(len(self.tokens))
            .to_numpy()
        )
        symbols = np.where(
            positions < self.own, NUM_CLASSES + positions, word_classes(tokens.distinct)
        )
        return (
            symbols[tokens.indices],
            np.append(self.counts, 0)[positions][tokens.indices],
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        tokens = Tokens.of(texts)
        return pa.ListArray.from_arrays(
            tokens.offsets.astype(np.int32), self.look_up(tokens)[0].astype(np.int32)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `vocabulary` has the `count` of every training `token`."""

    hmm: HiddenMarkovModel
    lexicon: Lexicon
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int


def word_classes(words: pa.Array) -> np.ndarray:
    """Hash each word into a class by its suffix, which best indicates language, grammatical role and punctuation."""
    data, offsets = strings_to_buffers(words)
    suffix_hashes = np.zeros(len(words), np.int64)
    for suffix_length in range(1, _SUFFIX_BYTES + 1):
        long_enough = np.diff(offsets) >= suffix_length
        suffix_hashes[long_enough] = (
            suffix_hashes[long_enough] * 263
            + data[offsets[1:][long_enough] - suffix_length]
        )
    return suffix_hashes % NUM_CLASSES


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    states: int = 8,
    passes: int = 4,
    own_symbols: int = 2048,
    max_common_tokens: int = 1_000_000,
) -> LanguageModel:
    """Count the tokens in `docs`, then run `passes` Baum-Welch iterations over the full corpus.

    A token is common, and is sent to every task, if its relative frequency exceeds 1 / `max_common_tokens`, so there
    are at most `max_common_tokens` of them. Expected counts are pre-aggregated per task and summed in a shuffle, so
    the driver collects one matrix per iteration.

    A null or empty text contributes only an end token. Duplicate rows are counted each time they occur, and empty
    input produces an empty vocabulary.
    """
    texts = docs.select(null_to_empty(text_column).alias("text"))
    partial_counts = texts.mapInArrow(
        _count_tokens, "token string, class bigint, count bigint"
    )
    vocabulary = spilled(
        partial_counts.groupBy("token", "class").agg(F.sum("count").alias("count"))
    )
    class_stats = (
        vocabulary.groupBy("class")
        .agg(F.sum("count").alias("tokens"), count("*").alias("types"))
        .collect()
    )
    n_tokens = sum(row.tokens for row in class_stats)

    is_common = f"count > {max(1, n_tokens // max_common_tokens)} AND octet_length(token) <= {_MAX_COMMON_WORD_BYTES}"
    common = (
        vocabulary.where(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    top_tokens = common[:own_symbols]
    masses = np.concatenate(
        [np.ones(NUM_CLASSES, np.int64), top_tokens["count"].to_numpy() + 1]
    )
    for row in class_stats:
        masses[row["class"]] += row.tokens + row.types
    np.subtract.at(
        masses, top_tokens["class"].to_numpy(), top_tokens["count"].to_numpy() + 1
    )
    lexicon = Lexicon(
        common["token"].combine_chunks().cast(pa.string()),
        common["count"].to_numpy(),
        len(top_tokens),
        masses,
    )

    encode_udf = batch_udf(lexicon.encode, "array<int>", _TEXT_BYTES_PER_SLICE)
    sequences = spilled(texts.select(encode_udf(col("text")).alias("symbols")))
    hmm = HiddenMarkovModel.initial(masses, states)
    for _ in range(passes):
        hmm = reestimate(hmm, sequences)
    return LanguageModel(
        hmm,
        lexicon,
        vocabulary.drop("class"),
        n_tokens,
        sum(row.types for row in class_stats),
    )


def reestimate(hmm: HiddenMarkovModel, sequences: DataFrame) -> HiddenMarkovModel:
    """Run one Baum-Welch iteration over a DataFrame of `symbols` arrays."""
    n_states = len(hmm.start)
    shape = (1 + n_states + len(hmm.emissions), n_states)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            # Batch sequences by length to limit the time steps that process only a few long sequences.
            lengths = pc.list_value_length(batch["symbols"]).to_numpy()
            order = np.argsort(lengths)
            for chunk in slice_by_size(lengths[order], _TOKENS_PER_PASS):
                symbols = batch["symbols"].take(order[chunk]).flatten().to_numpy()
                counts += hmm.expected_counts(
                    symbols, lengths_to_offsets(lengths[order[chunk]])
                )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.flat[nonzero_indices]}
        )

    partial_counts = sequences.select("symbols").mapInArrow(
        compute_expected_counts, "cell bigint, count double"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    count_matrix = np.zeros(shape)
    count_matrix.flat[total_counts["cell"].to_numpy()] = total_counts[
        "count"
    ].to_numpy()
    return HiddenMarkovModel.from_counts(count_matrix)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ID, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each input row.

    `score` is the text's exact log10 probability under the model, and `base_score` is the add-one unigram baseline.
    `n_known` counts the tokens seen in training. Only rare words are shuffled for the join with the vocabulary.

    A null or empty text is scored as a single end token. IDs may be null or duplicated. Other columns are dropped.
    """
    hmm, lexicon = model.hmm, model.lexicon
    result_schema = (
        "n_tokens bigint, symbol_score double, common_score double, rare array<string>"
    )
    score_udf = batch_udf(
        lambda texts: _score_locally(hmm, lexicon, texts),
        result_schema,
        _TEXT_BYTES_PER_SLICE,
    )
    scored = docs.select(
        col(id_column).alias("id"), score_udf(null_to_empty(text_column)).alias("read")
    )
    partial_scores = spilled(
        scored.select(monotonically_increasing_id().alias("row"), "id", "read.*")
    )

    rare_tokens = partial_scores.select("row", explode("rare").alias("token"))
    known = salted_join(
        rare_tokens,
        model.vocabulary,
        find_skewed_keys(rare_tokens, "token"),
        spread_by=["row"],
    )
    rare_scores = known.groupBy("row").agg(
        expr("count(*) AS n_rare"), expr("sum(log10(count + 1)) AS rare_score")
    )
    common_scores = partial_scores.withColumn(
        "n_common", col("n_tokens") - size("rare")
    ).drop("rare")

    counts_score = col("common_score") + zeroifnull("rare_score")
    unigram_mass = model.train_tokens + model.distinct_tokens + 1
    score = col("symbol_score") + counts_score
    return common_scores.join(rare_scores, "row", "left").select(
        col("id").alias(id_column),
        "n_tokens",
        (col("n_common") + zeroifnull("n_rare")).alias("n_known"),
        (counts_score - col("n_tokens") * float(np.log10(unigram_mass))).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = map(Tokens.of, slices([batch["text"]], _TEXT_BYTES_PER_SLICE))
        counts = pa.concat_tables(
            pa.table({"token": chunk.distinct, "n": np.bincount(chunk.indices)})
            for chunk in chunks
        )
        batch_counts = counts.group_by("token", use_threads=False).aggregate(
            [("n", "sum")]
        )
        words, totals = (
            batch_counts[name].combine_chunks() for name in ("token", "n_sum")
        )
        yield pa.record_batch(
            {"token": words, "class": word_classes(words), "count": totals}
        )


def _score_locally(
    hmm: HiddenMarkovModel, lexicon: Lexicon, texts: pa.Array
) -> pa.StructArray:
    """Compute each text's partial score, excluding rare-word counts, and list its rare words for a later join."""
    tokens = Tokens.of(texts)
    symbols, counts = lexicon.look_up(tokens)
    rare_positions = np.flatnonzero(counts == 0)
    rare_offsets = np.searchsorted(rare_positions, tokens.offsets).astype(np.int32)
    mass_score = sum_segments(np.log10(lexicon.masses)[symbols], tokens.offsets)
    return to_struct_array(
        n_tokens=np.diff(tokens.offsets),
        symbol_score=hmm.log10_likelihoods(symbols, tokens.offsets) - mass_score,
        common_score=sum_segments(np.log10(counts + 1), tokens.offsets),
        rare=pa.ListArray.from_arrays(
            rare_offsets, tokens.distinct.take(tokens.indices[rare_positions])
        ),
    )

"""Quality filtering with outlier detection per language and source, using only built-in Spark functions.

Two fixed rules reject very short and highly repetitive texts. Each remaining text is represented as a feature vector
of transformed statistics, and rejected if its Mahalanobis distance from its group's robust estimate is too large.
This avoids hand-tuned thresholds per statistic and stops outliers from masking themselves by skewing the estimate.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    min_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from cardmart.llm.columns import let, null_to_empty
from cardmart.llm.corpus import read_table
from cardmart.llm.robust_covariance import (
    ROWS_PER_ESTIMATE,
    chi_square_quantile,
    dot,
    fit_mcd,
    join_groups,
    with_distance,
)
from cardmart.sources.scratch import spilled

WINDOW_WORDS = 5
BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SPACE = r"\x20\x09-\x0D"
_WORD = f"[^{_SPACE}]+"
_SYMBOL = "[#*$%&|<>]"


class Feature(NamedTuple):
    """A feature defined as SQL over `text_statistics`. Differences below its `resolution` are negligible."""

    name: str
    value: str
    resolution: float


def _arcsine_ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for the variance-stabilising arcsine square root transform of a ratio."""
    return f"asin(sqrt({numerator} / {denominator}))"


FEATURES = (
    Feature("length", "ln(n_words)", 0.3),
    Feature("word_length", "ln(word_chars / n_words)", 0.05),
    Feature("line_length", "ln(n_words / n_lines)", 0.3),
    Feature("symbols", _arcsine_ratio_sql("n_symbols", "word_chars"), 0.04),
    Feature("non_letters", _arcsine_ratio_sql("n_non_letters", "word_chars"), 0.06),
    Feature("duplicate_lines", _arcsine_ratio_sql("n_dup_lines", "n_lines"), 0.2),
    Feature("repeated_words", _arcsine_ratio_sql("n_repeat_words", "n_words"), 0.15),
)


def quality_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's statistics, whether it fails a base rule, and whether it is kept as a group inlier."""
    results = apply_quality_rules(read_table(spark, location, "documents"))
    return results.select(
        "doc_id", *BASE_STATISTICS, "base_failed", "kept", "distance", "reason"
    )


def apply_quality_rules(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_columns: Sequence[str] = ("lang", "source"),
    features: Sequence[Feature] = FEATURES,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_group_size: int = 50,
    inlier_quantile: float = 0.9999,
    **mcd_options,
) -> DataFrame:
    """Return each input row's id, `text_statistics`, `base_failed`, `distance`, `kept` and rejection `reason`.

    A text fails the base rules if it has fewer than `min_words` words, or over `max_repeat_percent` of them are in
    repeated n-grams. Other texts are rejected if their squared distance exceeds the `inlier_quantile` of the chi-square
    distribution; the reason is the feature that contributes most. Estimates are fitted on all texts that pass the base
    rules. Feature vectors are deduplicated first, so copies cannot dominate an estimate and all get the same result.

    A group with fewer than `min_group_size` distinct vectors falls back to its parent group by dropping the last of
    the `group_columns`, and so on up to the whole corpus. If that is also too small, only the base rules apply and the
    distance is null, as it is for texts that fail them. A null language or source is an ordinary group key.

    Null and empty texts have no words and fail. Texts of any length are read once, in full, and never shuffled. Ids may
    be null or duplicated. Other columns are dropped.
    """
    keys = [col(name).cast("string") for name in group_columns]
    rollup_keys = (
        xxhash64(to_json(array(lit(""), *keys[:depth])))
        for depth in range(len(keys), -1, -1)
    )
    df = docs.select(
        col(id_column).alias("id"),
        array(*rollup_keys).alias("groups"),
        inline(array(text_statistics(null_to_empty(text_column)))),
    )
    stat_columns = df.columns[2:]
    failure = when(col("n_words") < min_words, "too_short")
    failure = failure.when(
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words"), "repetitive"
    )
    vector = when(
        failure.isNull() & (col("n_words") > 0),
        array(*(expr(feat.value) for feat in features)),
    )
    df = spilled(
        df.withColumns(
            {"failure": failure, "vector": vector, "group": col("groups")[0]}
        )
    )

    estimates = spilled(
        _group_estimates(
            df, [feat.resolution for feat in features], min_group_size, mcd_options
        )
    )
    distances = with_distance(df, estimates, estimates.count())
    is_outlier = col("squared_distance") > chi_square_quantile(
        inlier_quantile, len(features)
    )
    reason = coalesce("failure", when(is_outlier, _top_outlier_feature(features)))
    return distances.withColumn("reason", reason).select(
        col("id").alias(id_column),
        *stat_columns,
        col("failure").isNotNull().alias("base_failed"),
        sqrt(F.abs("squared_distance")).alias("distance"),
        col("reason").isNull().alias("kept"),
        "reason",
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text, splitting words on ASCII whitespace.

    `word_chars`, `n_symbols` and `n_non_letters` count code points in words. `n_lines` counts non-blank lines, and
    `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words covered by 5-grams that occur
    more than once.
    """

    def counts(words: Column, lines: Column, non_letters: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(non_letters, lit(_SYMBOL)),
            "n_non_letters": length(non_letters),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(words),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in values.items())
        )

    all_words = regexp_extract_all(text, lit(_WORD), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    non_letters = array_join(
        regexp_extract_all(text, lit(rf"[^a-z{_SPACE}\p{{L}}\p{{M}}]+"), 0), ""
    )
    return let(
        all_words,
        lambda w: let(
            non_blank_lines,
            lambda lines: let(non_letters, lambda c: counts(w, lines, c)),
        ),
    )


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. A hash check skips the sort in the common case of no repeats."""

    def ngram_at(start: Column) -> list[Column]:
        return [
            words[start + offset] if offset else words[start]
            for offset in range(WINDOW_WORDS)
        ]

    def to_ngram_struct(start: Column) -> Column:
        ngram = ngram_at(start)
        return struct(
            xxhash64(*ngram).alias("hash"),
            concat_ws(" ", *ngram).alias("text"),
            start.alias("start"),
        )

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                get(ngrams, i - 1)["text"], get(ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        increments = transform(
            positions,
            lambda pos, i: least(pos - get(positions, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, count: acc + count)

    n_ngrams = size(words) - (WINDOW_WORDS - 1)
    starts = sequence(lit(0), n_ngrams - 1)
    all_distinct = (
        size(
            array_distinct(transform(starts, lambda start: xxhash64(*ngram_at(start))))
        )
        == n_ngrams
    )
    n_repeated = let(
        let(sort_array(transform(starts, to_ngram_struct)), find_repeated_starts),
        count_covered_words,
    )
    return when(n_ngrams < 2, 0).when(all_distinct, 0).otherwise(n_repeated)


def _group_estimates(
    df: DataFrame, resolutions: list[float], min_size: int, mcd_options: dict
) -> DataFrame:
    """Return each `group`'s estimate from the finest level in `groups` that is large enough, or nulls if none is."""
    distinct = spilled(df.select("groups", "vector").distinct())
    leaf_sizes = distinct.groupBy("groups").agg(F.count("vector").alias("size"))
    levels = spilled(
        leaf_sizes.selectExpr(
            "groups[0] AS own", "size", "posexplode(groups) AS (width, group)"
        )
    )
    count = levels.count()
    size_flags = levels.groupBy("group").agg(
        (F.sum("size") >= max(min_size, 1)).alias("is_large")
    )
    finest_group = min_by("group", when(col("is_large"), col("width")))
    mapping = spilled(
        join_groups(levels, size_flags, count)
        .groupBy("own")
        .agg(finest_group.alias("group"))
    )

    vectors = distinct.where("vector IS NOT NULL").select(
        explode("groups").alias("group"), "vector"
    )
    vectors = spilled(join_groups(vectors, mapping.select("group").distinct(), count))
    estimates = join_groups(
        mapping,
        fit_mcd(vectors, resolutions, **mcd_options),
        count * ROWS_PER_ESTIMATE,
        "left",
    )
    return estimates.drop("group").withColumnRenamed("own", "group")


def _top_outlier_feature(features: Sequence[Feature]) -> Column:
    """Return the name of the feature whose removal would reduce the Mahalanobis distance the most."""
    deltas = transform(
        "precision",
        lambda row, i: struct(dot(row, col("offset")) ** 2 / row[i], i.alias("at")),
    )
    return lit([feature.name for feature in features])[array_max(deltas)["at"]]

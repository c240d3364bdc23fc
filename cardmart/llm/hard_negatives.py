"""Hard negative mining for contrastive training.

A useful negative scores almost as high against the anchor as a positive does. One that scores as high or higher is
often a false negative, so negatives are selected from a score window below each positive's score.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    floor,
    forall,
    lit,
    sort_array,
    struct,
    transform,
)

from cardmart.llm.window_search import MAX_SQUARED_NORM, VectorIndex
from cardmart.operators.grouping import last_row_per_group
from cardmart.sources.scratch import spilled


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 3,
    window_percent: tuple[int, int] = (50, 95),
    scale: float = 256,
    **index_options,
) -> DataFrame:
    """Return training triplets: `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`.

    Each component `x` is quantised to `floor(scale * x)`, and a row's score is its inner product with the anchor.
    Rows are ordered by descending score, with ties broken by the smaller id. Each anchor is paired with the top
    `positives` other rows with the same label. Each pair gets the top `negatives` rows with a different label whose
    score is within `window_percent` (inclusive) of the positive's, ranked from 1. A positive with no such negatives
    produces no rows. The search is exact; `index_options` are passed to `VectorIndex.build` and only affect speed.

    Ids are integers, and `is_anchor` is a predicate on the input columns. Rows with a null id, label or vector, or
    with a null or non-finite component, are ignored. Shorter vectors are treated as zero-padded. Rows are deduplicated
    by id, preferring anchors, then the greatest label and vector. Other columns are dropped.
    """
    vector = col(vector_column).cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    rows = embeddings.where(
        col(id_column).isNotNull() & col(label_column).isNotNull() & is_finite
    ).select(
        col(id_column).cast("bigint").alias("id"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
        col(label_column).cast("string").alias("label"),
        transform(vector, lambda value: floor(value * scale)).alias("vector"),
    )
    index = VectorIndex.build(
        spilled(last_row_per_group(rows, ["id"], ["is_anchor", "label", "vector"])),
        **index_options,
    )
    anchors = index.rows.where("is_anchor").drop("is_anchor")

    full_window = _window(lit(-int(MAX_SQUARED_NORM)), lit(int(MAX_SQUARED_NORM)))
    matches = index.best_matches(
        anchors.withColumn("windows", array(full_window)), positives, same_label=True
    )
    pairs = spilled(
        matches.selectExpr(
            "query_id",
            "rank - 1 AS window",
            "id AS positive_id",
            "score AS positive_score",
        )
    )

    def to_window(score: Column) -> Column:
        return _window(
            -_percent_of(-score, window_percent[0]),
            _percent_of(score, window_percent[1]),
        )

    scores = sort_array(collect_list("positive_score"), asc=False)
    windows = pairs.groupBy(col("query_id").alias("id")).agg(
        transform(scores, to_window).alias("windows")
    )
    matches = index.best_matches(
        spilled(anchors.join(windows, "id")), negatives, same_label=False
    )
    return matches.join(pairs, ["query_id", "window"]).selectExpr(
        "query_id AS anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _window(low: Column, high: Column) -> Column:
    return struct(low.alias("low"), high.alias("high"))


def _percent_of(score: Column, percent: int) -> Column:
    """Return `floor(score * percent / 100)` using exact decimal arithmetic."""
    return floor(score.cast("decimal(20)") * percent / 100).cast("bigint")

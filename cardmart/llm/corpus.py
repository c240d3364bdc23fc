"""Helpers for reading corpus tables, assigning holdout folds and sampling training documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    create_map,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.window import Window

# Hash-based sampling oversamples by this factor, plus a fixed margin, before applying the exact row limit.
_OVERDRAW, _SPARE_ROWS = 1.2, 50
_SAMPLING_KEY_RANGE = 1 << 53


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the table stored as `<name>.parquet` under `location`."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def in_fold(fold: int, num_folds: int, id_column: str = "doc_id") -> Column:
    """Return whether a row belongs to `fold`, based on the CRC-32 of its id string modulo `num_folds`."""
    return crc32(col(id_column).cast("string")) % num_folds == fold


def labelled_sample(
    docs_df: DataFrame, labels_df: DataFrame, sample_size: int, max_bytes: int
) -> tuple[dict[object, list[str]], dict[object, int]]:
    """Return a stratified sample of training texts by label, and the total document count per label.

    `docs_df` has columns `id` and `text`, and `labels_df` has `id` and `label`. The `sample_size` and `max_bytes`
    limits are split evenly across labels. Texts are never truncated, so longer texts yield fewer rows. Ids are
    sampled before any text is read, and texts are deduplicated within each label. Sampling is hash-based, so it is
    deterministic across partitionings and retries. Null labels and empty texts are excluded.
    """
    labels_df = (
        labels_df.where("label IS NOT NULL")
        .distinct()
        .join(docs_df.select("id").distinct(), "id")
    )
    label_counts = dict(
        map(tuple, labels_df.groupBy("label").count().take(sample_size + 1))
    )
    if len(label_counts) > sample_size:
        raise ValueError(f"a sample of {sample_size} rows cannot cover all the labels")
    if not label_counts:
        return {}, {}

    rows_per_label = sample_size // len(label_counts)
    label_count = create_map(
        *(lit(item) for entry in label_counts.items() for item in entry)
    )[col("label")]
    sampling_key = pmod(xxhash64("id"), lit(_SAMPLING_KEY_RANGE)) / _SAMPLING_KEY_RANGE
    sampled_ids_df = _limit_per_label(
        labels_df.where(
            sampling_key * label_count < _OVERDRAW * rows_per_label + _SPARE_ROWS
        ),
        sampling_key,
        rows_per_label,
    )

    bytes_per_label = max_bytes // len(label_counts)
    text_bytes = octet_length("text")
    text_hash = xxhash64("text")
    sample_df = (
        docs_df.where(text_bytes.between(1, bytes_per_label))
        .join(broadcast(sampled_ids_df), "id")
        .select("label", "text")
        .distinct()
    )
    sample_df = _limit_per_label(sample_df, text_hash, rows_per_label)
    sample_df = sample_df.withColumn(
        "used", F.sum(text_bytes).over(Window.partitionBy("label").orderBy("place"))
    )
    texts_by_label: dict[object, list[str]] = {}
    for label, _, text in sorted(
        sample_df.where(col("used") <= bytes_per_label)
        .select("label", "place", "text")
        .collect()
    ):
        texts_by_label.setdefault(label, []).append(text)
    return texts_by_label, label_counts


def _limit_per_label(
    candidates_df: DataFrame, sort_key: Column, count: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("label").orderBy(sort_key))
    return candidates_df.withColumn("place", row_number).where(col("place") <= count)

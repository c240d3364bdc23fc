"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardmart.sources.frames import literal_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "ÉTÉ İstanbul ΟΔΟΣ straße",
    "emoji 🙂🙂 and no-break spaces\x85 \x1f\x00 nul",
    "  leading and trailing  ",
    "same same same same same same",
    "x" * 70_000,
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 2
) -> DataFrame:
    """Build a DataFrame of the texts with sequential document IDs starting at 0."""
    return literal_frame(
        spark, enumerate(texts), {"doc_id": "bigint", "text": "string"}
    ).repartition(num_partitions)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def generate_random_text(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()]


def stored(folder: Path, table: str) -> list[dict]:
    return pq.read_table(folder / f"{table}.parquet").to_pylist()

"""Convert raw documents to token IDs: filter by quality, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes the previous stage's output and the directory containing the `labels` and `benchmark` tables.
All but the last preserve the input columns, updating `n_chars` when the text changes. Every stage processes texts
of any length without truncation, ignores extra columns regardless of name, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from cardmart.llm.corpus import read_table
from cardmart.llm.decontamination import decontaminate
from cardmart.llm.personal_data import sanitise
from cardmart.llm.piece_model import PieceModel
from cardmart.llm.pieces import encode_pieces
from cardmart.llm.quality import is_held_out, score_quality, train_quality_classifier
from cardmart.llm.simhash import drop_near_duplicates
from cardmart.sources.files import Folder
from cardmart.sources.scratch import new_scratch_path, spilled


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression-based quality classifier.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    classifier = train_quality_classifier(
        docs, read_table(spark, sf_dir, "labels").where(~is_held_out())
    )
    return _unpack_metadata(
        score_quality(_pack_metadata(docs), classifier).where("predicted = 1"), docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest `doc_id` in each near-duplicate group.

    Null, empty and blank texts form one group. Fully identical rows are either all kept or all dropped.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that are mostly contaminated.

    Null and empty texts are unchanged. Duplicate rows get the same result.
    """
    decontaminated_df = decontaminate(
        _pack_metadata(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_metadata(decontaminated_df.where("keep"), docs, "clean_text")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses and numbers with their PII type, and generalise or remove terms that reveal them.

    No rows are dropped. Null and empty texts are unchanged, and duplicate rows get the same result.
    """
    return _unpack_metadata(sanitise(_pack_metadata(docs)), docs, "clean_text")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the text, adding `token_ids`, `n_tokens` and `round_trip` (whether the IDs decode to the text).

    Existing columns with those names are overwritten. No rows are dropped; null and empty texts have no tokens.
    """
    return encode_pieces(docs, PieceModel.load())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to shared storage as Parquet and reading it back.

    Each output is deleted once the next is written, so at most two exist at a time and only the final one remains.
    """
    # Fail fast if the tokenizer is missing, rather than after the first four stages.
    PieceModel.load()
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        output_dir = Folder(spark, new_scratch_path(spark, f"stage-{name}"))
        docs = spilled(stage(spark, docs, sf_dir), output_dir.path)
        if previous_dir:
            previous_dir.remove()
        previous_dir = output_dir
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack all columns except `text` into a struct so an operator's output columns cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _unpack_metadata(
    result: DataFrame, docs: DataFrame, text_column: str = "text"
) -> DataFrame:
    """Restore the columns of `docs`, taking the text from `text_column` and updating `n_chars` if it changed."""
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col(text_column)
    }
    if "n_chars" in columns:
        is_edited = col(text_column) != col("text")
        columns["n_chars"] = when(is_edited, length(text_column)).otherwise(
            columns["n_chars"]
        )
    return result.select(*(column.alias(name) for name, column in columns.items()))

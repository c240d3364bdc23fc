"""Materialize intermediate results on shared storage, so that they survive executor loss unchanged."""

import tempfile
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`, made ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="cardmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's folder on shared storage."""
    return f"{ensure_checkpoint_root(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def scratch_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table. On exit, drop its catalog entry but keep its files."""
    name = f"cardmart_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def pinned(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate their lineage with a reliable checkpoint."""
    ensure_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def spilled(
    rows: DataFrame,
    path: str | None = None,
    rows_per_file: int = 0,
    plain: Collection[str] = (),
) -> DataFrame:
    """Write `rows` to Parquet, at a new `path` or a scratch path, and read them back.

    Prefer this to `pinned` when readers benefit from column pruning, and in loops: a checkpoint keeps the
    optimizer's size estimate, which every self-join multiplies until query planning becomes slow. Setting
    `rows_per_file` increases read parallelism when few tasks write the data. Dictionary encoding is disabled for
    the `plain` columns to save write time.
    """
    path = path or new_scratch_path(rows.sparkSession, "spill")
    writer = (
        rows.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else rows.write
    )
    writer.options(
        **{f"parquet.enable.dictionary#{name}": False for name in plain}
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

"""Spark session defaults and a helper for running independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

# Tuning defaults. None is required for correctness, and the cluster configuration takes precedence.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by the cluster config and then `settings`."""
    conf = SparkConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    conf.setAll(list((settings or {}).items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("cardmart").config(conf=conf).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

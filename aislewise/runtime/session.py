"""Spark session setup and concurrent execution of independent Spark jobs."""

import contextvars
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Joins on user and product keys rely on adaptive query execution to split skewed partitions,
# even when that adds an extra shuffle.
SKEW_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Limit Arrow batches by row count only. Any lower byte limit triggers a size check after every row.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
}

MAX_CONCURRENT_JOBS = 6


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; master and resources come from ``spark-submit`` or ``options``."""
    config = {**STARTUP_OPTIONS, **SKEW_OPTIONS, **(options or {})}
    return SparkSession.builder.appName("aislewise").config(map=config).getOrCreate()


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run functions that submit Spark jobs in a thread pool, and return their results in input order.

    This lets one job use cores that another leaves idle. Exceptions propagate only after all jobs finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
        return [future.result() for future in futures]

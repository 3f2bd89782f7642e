"""Intermediate results, written as Parquet to the shared folder named by ``spark.checkpoint.dir``.

A written result outlives the executors that made it, cuts the lineage of iterative jobs, and tells
the optimizer its true size, which then decides whether it may be broadcast.
"""

import functools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aislewise.runtime.filesystem import ManagedFolder

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_materialized_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_folder = ManagedFolder(
            spark, f"file://{tempfile.gettempdir()}", prefix="aislewise-"
        )
        temp_folder.keep_until_exit()
        folder = temp_folder.path
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


@functools.cache
def _get_application_folder(spark: SparkSession) -> str:
    folder = ManagedFolder(spark, get_checkpoint_folder(spark), prefix="aislewise-")
    folder.keep_until_exit()
    return folder.path


def _new_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(spark, _scope_folder.get() or _get_application_folder(spark))


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up with the enclosing scratch scope, or else on application exit."""
    return _new_folder(spark).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results written inside the block when it exits."""
    folder = _new_folder(spark)
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, using the ``spark`` session if given."""
    spark = spark or rows.sparkSession
    folder = _new_folder(spark)
    rows.write.parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def delete_materialized(materialized_df: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result that is no longer needed."""
    _materialized_folders.pop(materialized_df).remove()


def materialize_measured(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the given aggregates in the same pass."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_measured(rows, n_rows=F.count("*"))
    return materialized_df, metrics["n_rows"]

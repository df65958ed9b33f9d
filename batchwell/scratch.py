"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import AbstractContextManager
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from batchwell.folders import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_FOLDER_BY_DATAFRAME: WeakKeyDictionary[DataFrame, StoragePath] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _create_local_temp_folder()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application exits."""
    return _create_folder(spark).path


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create an empty folder that is deleted when the ``with`` block exits."""
    return StoragePath(spark, get_checkpoint_folder(spark)).temporary_child()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet once and return a DataFrame that reads the result.

    This truncates the lineage, keeps nondeterministic results stable across actions, and gives the optimizer
    accurate size statistics.
    """
    folder = _create_folder(rows.sparkSession)
    path = f"{folder.path}/rows"
    # Dictionary encoding takes a third of the write time, which is not worth it for files read once or twice.
    rows.write.option("parquet.enable.dictionary", False).parquet(path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _FOLDER_BY_DATAFRAME[materialized] = folder
    return materialized


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized, metrics = materialize_with_metrics(rows, count=count("*"))
    return materialized, metrics["count"]


def release_materialized(*dfs: DataFrame) -> None:
    """Free the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        _FOLDER_BY_DATAFRAME.pop(df).discard()


def _create_folder(spark: SparkSession) -> StoragePath:
    folder = StoragePath(spark, get_checkpoint_folder(spark)).child(
        f"batchwell-{uuid.uuid4().hex}"
    )
    folder.make_until_exit()
    return folder


@cache
def _create_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='batchwell-')}"

"""SparkSession builder with default settings tuned for these jobs.

Results do not depend on these settings or on the time zone. Jobs do not modify the session they are given
unless their docstring says so (for example, ``functions.json_values.with_json_document``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions, even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state off-heap, and upload only the changelog on each trigger.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A job generates more classes than the default codegen cache holds (100), so later passes would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "batchwell",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()

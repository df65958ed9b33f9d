"""A versioned object store, with expiry of versions that were superseded before a retention cutoff.

Versions are partitioned by the run that uploaded them, so expiry rewrites only the affected runs. An expired
version keeps its row with null content, because that row still determines when earlier versions were superseded.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, octet_length, when

from batchwell.functions.times import instant, run_key_column
from batchwell.operators.running import with_running_extreme
from batchwell.scratch import materialize, release_materialized
from batchwell.sources.tables import RUN_KEY, ExpiryResult, RunPartitionedTable

log = logging.getLogger(__name__)

_SCHEMA = "put_id bigint, object_key string, landed_at timestamp, size_bytes bigint, csv_text string"


def open_version_store(spark: SparkSession, location: str) -> RunPartitionedTable:
    """Open the version store at ``location``."""
    return RunPartitionedTable(spark, location, _SCHEMA)


def import_versions(uploads: DataFrame, store: RunPartitionedTable) -> None:
    """Write the uploads to the store, overwriting the run partitions they belong to."""
    derived_columns = {
        RUN_KEY: run_key_column(col("logical_date")),
        "size_bytes": octet_length("csv_text"),
    }
    store.replace_runs(uploads.withColumns(derived_columns).hint("rebalance", RUN_KEY))


def compute_version_states(store: RunPartitionedTable, cutoff: datetime) -> DataFrame:
    """Return every version with its ``state``, ``replaced_at`` and current ``stored_bytes``.

    ``replaced_at`` is the earliest ``landed_at`` among later uploads of the same key. The state is ``current`` if
    there is no later upload, ``expired`` if ``replaced_at`` is before the cutoff, and ``retained`` otherwise.
    """
    versions = (
        store.read()
        .withColumn("stored_bytes", octet_length("csv_text").cast("long"))
        .drop("csv_text")
    )
    history = with_running_extreme(
        versions, "object_key", "put_id", "replaced_at", F.min, "landed_at", later=True
    )
    replaced_at = col("replaced_at")
    state = (
        when(replaced_at.isNull(), "current")
        .when(replaced_at < instant(cutoff), "expired")
        .otherwise("retained")
    )
    return history.withColumn("state", state)


def expire_versions(store: RunPartitionedTable, cutoff: datetime) -> ExpiryResult:
    """Purge the content of expired versions and free the underlying files with ``RunPartitionedTable.expire``.

    The operation is idempotent and atomic per run: an interruption leaves each run either unchanged or fully purged.
    Concurrent writes to the affected runs are not supported.
    """
    needs_purge = (col("state") == "expired") & isnotnull("stored_bytes")
    expired = materialize(
        compute_version_states(store, cutoff)
        .filter(needs_purge)
        .select(RUN_KEY, "put_id", "state")
    )
    if run_keys := [row[0] for row in expired.select(RUN_KEY).distinct().collect()]:
        versions = store.read_keys(run_keys).join(
            expired.drop(RUN_KEY), "put_id", "left"
        )
        purged = versions.withColumn("csv_text", when(isnull("state"), col("csv_text")))
        store.replace_runs(purged.hint("rebalance", RUN_KEY))
    release_materialized(expired)
    result = store.expire(replaced_before=None, abandoned_before=cutoff)
    log.info(
        "freed %d bytes; %d paths of earlier runs are ready for removal",
        result.freed_bytes,
        len(result.left),
    )
    return result

"""An append-only upload log that connects producers of CSV objects to streaming consumers.

A file stream over the producer's folder would miss empty files and overwrites of existing files. The log instead
records each upload as a row with an increasing id, so consumers see every overwrite of a key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    to_timestamp,
    when,
)

from batchwell.folders import StoragePath
from batchwell.functions.times import run_key
from batchwell.operators.positions import ROW_INDEX, RowIndexer
from batchwell.scratch import materialize, release_materialized
from batchwell.sources.catalog import read_table, stream_table
from batchwell.sources.objects import list_objects, with_content
from batchwell.sources.tables import RunPartitionedTable

_TABLE_NAME = "landed_files"
_OBJECT_KEY_PATTERN = r"\A([^/]+)/([^/]+)/(\d{8}T\d{6}(?:_\d{6})?)/batch_(\d+)\.csv\z"


class UploadLog:
    """The ``landed_files`` table in an input data folder. Supports only one writer at a time.

    Each write of an object is logged once, so recording is idempotent, even after an interruption.
    Writes are identified by modification time, so two writes within the store's timestamp resolution count as one.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self._folder = StoragePath(spark, f"{data_dir}/{_TABLE_NAME}.parquet")
        if not self._folder.exists():
            self._folder.touch("_CREATED")

    def stream(self) -> DataFrame:
        """Return the uploads as a streaming DataFrame."""
        return stream_table(self._spark, self._data_dir, _TABLE_NAME)

    def record_run(
        self,
        pages: RunPartitionedTable,
        logical_date: datetime,
        dataset: str,
        feed: str,
    ) -> int:
        """Log a run's landed pages under keys that are stable across reruns. Return the number of new uploads."""
        (folder,) = pages.folders_of(logical_date)
        objects = list_objects(self._spark, folder, "*.csv").withColumnRenamed(
            "object_key", "file"
        )
        batch_no = regexp_extract("file", r"\Abatch_id=(\d+)/", 1)
        key = concat(
            lit(f"{dataset}/{feed}/{run_key(logical_date)}/batch_"),
            batch_no,
            lit(".csv"),
        )
        return self._record(
            objects.withColumn("object_key", key), folder, objects.count()
        )

    def record_folder(self, folder: str, batches_per_run: int) -> int:
        """Log the CSV files that an external producer has added or overwritten in a folder. Return their count.

        Keys must match ``<dataset>/<feed>/<run key>/batch_<number>.csv``. Any other key fails the job rather than
        being silently skipped.
        """
        objects = list_objects(self._spark, folder, "*.csv")
        return self._record(
            objects.withColumn("file", col("object_key")), folder, batches_per_run
        )

    def _record(self, objects: DataFrame, folder: str, batch_count: int) -> int:
        existing = read_table(self._spark, self._data_dir, _TABLE_NAME)
        new_objects = materialize(
            _parse_object_key(
                objects.join(existing, ["object_key", "landed_at"], "anti")
            )
        )
        indexer = RowIndexer(new_objects, "object_key")
        if indexer.count:
            last_id = existing.agg(F.max("put_id")).first()[0] or 0
            metadata_columns = {
                "put_id": col(ROW_INDEX) + last_id + 1,
                "batch_count": lit(batch_count),
            }
            uploads = with_content(
                indexer.indexed().withColumns(metadata_columns), folder, key="file"
            )
            uploads.select(*existing.columns).write.mode("append").parquet(
                self._folder.path
            )
        release_materialized(new_objects)
        return indexer.count


def _parse_object_key(objects: DataFrame) -> DataFrame:
    key = col("object_key")
    valid_key = when(key.rlike(_OBJECT_KEY_PATTERN), key).otherwise(
        raise_error(concat(lit("unexpected key: "), key))
    )
    dataset, feed, run, batch_no = (
        regexp_extract(valid_key, _OBJECT_KEY_PATTERN, group) for group in range(1, 5)
    )
    logical_date = to_timestamp(concat(run, lit("Z")), "yyyyMMdd'T'HHmmss[_SSSSSS]X")
    return objects.withColumns(
        {
            "dataset": dataset,
            "feed": feed,
            "logical_date": logical_date,
            "batch_no": batch_no.cast("int"),
        }
    )

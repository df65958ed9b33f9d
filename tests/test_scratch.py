from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import current_timestamp

from batchwell import scratch
from batchwell.folders import StoragePath
from tests.support import assert_rows, collect_rows


def test_materialized_result_is_stable_and_stored_in_checkpoint_dir(spark):
    materialized_df, count = scratch.materialize_with_count(
        spark.range(5).select(current_timestamp().alias("now"))
    )
    assert count == 5
    assert_rows(materialized_df.select("*"), collect_rows(materialized_df))
    assert all(
        scratch.get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_checkpoint_folder(configured_session) == "hdfs:///shared"


def test_local_mode_creates_checkpoint_dir_without_modifying_context():
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
        conf={},
    )
    assert Path(scratch.get_checkpoint_folder(session).removeprefix("file:")).is_dir()


def test_release_deletes_materialized_files_and_other_paths_are_protected(
    spark, tmp_path
):
    materialized_df = scratch.materialize(spark.range(5))
    path = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
    scratch.release_materialized(materialized_df)
    assert not path.parent.exists()
    with pytest.raises(PermissionError):
        StoragePath(spark, tmp_path).discard()

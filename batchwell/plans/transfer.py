"""Jobs that copy or merge rows into a file-backed or database table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from batchwell.operators.projection import project
from batchwell.operators.reconcile import build_merge_plan
from batchwell.scratch import materialize_with_metrics
from batchwell.sources.files import write_tsv, read_tsv
from batchwell.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CopyReport:
    """Row counts before and after a copy. ``difference`` is the actual minus the expected target row count."""

    source_rows: int
    target_rows_before: int
    target_rows_after: int
    difference: int


def copy_table(
    source: DataFrame,
    column_mapping: Mapping[str, str],
    target: Table,
    append: bool = False,
) -> CopyReport:
    """Overwrite or append to the target with the source rows, and reconcile the row counts.

    ``column_mapping`` maps source columns to target columns. Source rows are counted during the write.
    """
    count_before = target.count()
    projected = project(source, column_mapping)
    rows_written = target.append(projected) if append else target.replace(projected)
    count_after = target.count()
    report = CopyReport(
        rows_written,
        count_before,
        count_after,
        difference=count_after - rows_written - (count_before if append else 0),
    )
    log.log(logging.WARNING if report.difference else logging.INFO, "%s", report)
    return report


def copy_via_tsv(
    source: DataFrame, column_mapping: Mapping[str, str], export_dir: str, target: Table
) -> int:
    """Export the source to a new directory of TSV files, then overwrite the target from those files."""
    projected = project(source, column_mapping)
    write_tsv(projected, export_dir)
    return target.replace(read_tsv(source.sparkSession, export_dir, projected.schema))


def merge_into(source: DataFrame, target: Table, keys: Sequence[str]) -> DataFrame:
    """Merge the source into the target, leaving one row per source key, and return the merge action for each key.

    Inserts, updates and deletes are applied atomically. The write is skipped if there are no changes.
    """
    action = col("merge_action")
    plan, metrics = materialize_with_metrics(
        build_merge_plan(source, target.read(), keys),
        changes=count_if(action != "keep"),
    )
    if metrics["changes"]:
        target.replace(plan.filter(action != "delete").select(*source.columns))
    return plan

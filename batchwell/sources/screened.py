"""Tables that store rejected records, with their reject reasons, alongside valid records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from batchwell.operators.screening import (
    VERDICT,
    ValidationResult,
    raise_on_rejects,
    split_by_verdict,
    with_verdict,
)
from batchwell.sources.tables import StoredTable


def write_validated(
    validated_df: DataFrame,
    location: str,
    evidence: Sequence[str] = (),
    strict: bool = False,
) -> ValidationResult:
    """Overwrite the table at ``location``, writing valid and rejected rows to separate partitions.

    ``evidence`` lists large columns, such as the raw text, that are retained only for rejected rows. With ``strict``,
    any rejected row raises :class:`RejectedRecordsError` before anything is written.
    """
    if strict:
        raise_on_rejects(validated_df)
    labeled_df = with_verdict(validated_df, evidence)
    table = StoredTable(
        validated_df.sparkSession, location, labeled_df.schema, split_by=[VERDICT]
    )
    table.replace(labeled_df)
    return split_by_verdict(table.read(), evidence)

"""Split validated rows into accepted and rejected records.

A *validated* DataFrame has a ``reject_reason`` column, which is null for valid rows. Keeping valid and invalid
rows together until they are written means that the input is parsed only once and no row is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from batchwell.errors import RejectedRecordsError

REJECT_REASON = "reject_reason"
VERDICT = "verdict"


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of a stored load."""

    accepted: DataFrame
    rejected: DataFrame


def with_verdict(validated_df: DataFrame, evidence: Sequence[str] = ()) -> DataFrame:
    """Add the ``verdict`` partition column and set the ``evidence`` columns to null for accepted rows."""
    is_rejected = col(REJECT_REASON).isNotNull()
    masked_cols = {name: when(is_rejected, col(name)) for name in evidence}
    return validated_df.withColumns(
        {**masked_cols, VERDICT: when(is_rejected, "rejected").otherwise("accepted")}
    )


def split_by_verdict(
    stored_df: DataFrame, evidence: Sequence[str] = ()
) -> ValidationResult:
    """Split a stored table into accepted and rejected DataFrames, each of which reads only its own partition."""
    return ValidationResult(
        accepted=stored_df.filter(col(VERDICT) == "accepted").drop(
            VERDICT, REJECT_REASON, *evidence
        ),
        rejected=stored_df.filter(col(VERDICT) == "rejected").drop(VERDICT),
    )


def raise_on_rejects(validated_df: DataFrame) -> None:
    """Raise :class:`RejectedRecordsError` with an example row if any row was rejected."""
    rejected_row = validated_df.filter(col(REJECT_REASON).isNotNull()).first()
    if rejected_row is not None:
        non_null_fields = {
            name: value
            for name, value in rejected_row.asDict().items()
            if value is not None
        }
        raise RejectedRecordsError(f"strict mode refuses {non_null_fields}")

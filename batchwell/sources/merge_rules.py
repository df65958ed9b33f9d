"""How the partial results in a stream's table add up. The rule is stored with the table, so every reader applies it."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from batchwell.folders import StoragePath

_FILE_NAME = "merge.json"


@dataclass(frozen=True)
class MergeRule:
    """Groups rows by ``keys`` and merges each remaining column with its SQL aggregate in ``columns``.

    ``shown`` lists the SQL expressions that are selected from the merged rows and returned to readers.
    """

    keys: Sequence[str]
    columns: Mapping[str, str]
    shown: Sequence[str] = ("*",)

    @classmethod
    def stored_in(cls, folder: StoragePath) -> MergeRule | None:
        """Load the rule for the table in ``folder``, or return ``None`` if its rows need no merging."""
        rule_json = folder.read_text(_FILE_NAME)
        return None if rule_json is None else cls(**json.loads(rule_json))

    def store_in(self, folder: StoragePath) -> None:
        """Save this rule with the table. Raises ``ValueError`` if the table already has a different rule."""
        rule_json = json.dumps(asdict(self), indent=2)
        existing_json = folder.read_text(_FILE_NAME)
        if existing_json is None:
            folder.write_text(_FILE_NAME, rule_json)
        elif existing_json != rule_json:
            raise ValueError(
                f"{folder.path} was written by another job, or with other settings"
            )

    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Aggregate to one row per key. The result is itself a partial aggregate and can be merged again."""
        return partials_df.groupBy(*self.keys).agg(
            *(expr(sql).alias(name) for name, sql in self.columns.items())
        )

    def show(self, merged_df: DataFrame) -> DataFrame:
        """Project merged rows to the output columns returned to readers."""
        return merged_df.selectExpr(*self.shown)

"""Land responses from a schemaless JSON API as one typed table, using schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from batchwell.operators.json_inference import infer_json_columns, extract_typed_columns
from batchwell.operators.json_records import RECORD_COLUMN, explode_pages
from batchwell.operators.screening import VERDICT, ValidationResult
from batchwell.sources.screened import write_validated


def land_with_inferred_schema(responses: DataFrame, location: str) -> ValidationResult:
    """Overwrite the table at ``location`` with one row per record and one typed column per JSON key.

    ``responses`` has ``http_status``, ``body`` and identifier columns, which are copied to each record alongside
    its ``record_no``. Failed and invalid responses are quarantined with a reject reason. The input is read twice,
    once to infer the schema and once to extract values, so responses from a live service must be persisted first.
    """
    records = explode_pages(responses, "map<string,variant>")
    inferred_columns = infer_json_columns(
        records, RECORD_COLUMN, taken=[*records.columns, VERDICT]
    )
    typed_records = records.select(
        "*", *extract_typed_columns(col(RECORD_COLUMN), inferred_columns)
    ).drop(RECORD_COLUMN)
    return write_validated(typed_records, location, evidence=["http_status", "body"])

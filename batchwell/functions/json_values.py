"""Strictly typed access to JSON documents.

``from_json`` coerces any value to a string when the schema asks for one, and both it and ``parse_json`` ignore
trailing content after the first value. Here a document is accepted only if the entire text is valid JSON, and a
type mismatch yields null without affecting other fields. For duplicate keys, the last value is used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    get,
    lit,
    nullif,
    octet_length,
    raise_error,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from batchwell.functions.evaluation import evaluate_once

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# Accept only standard JSON, but lift the parser's default limits on string and number length.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
# Shorter text cannot hit any VARIANT parser limit; the lowest limit is the number of digits in a number.
_MAX_SAFE_LENGTH = 1000


@dataclass(frozen=True, eq=False)
class JsonAccessor:
    """A JSON path into a VARIANT column, built by indexing: ``document["weather"][0]["main"].text()``."""

    variant: Column
    path: str = "$"

    def __getitem__(self, key: str | int) -> JsonAccessor:
        if isinstance(key, int):
            return JsonAccessor(self.variant, f"{self.path}[{key}]")
        quote = "'" if '"' in key else '"'
        return JsonAccessor(self.variant, f"{self.path}[{quote}{key}{quote}]")

    def exists(self) -> Column:
        """Check whether a value exists at this path. JSON ``null`` counts as a value."""
        return self._as("variant").isNotNull()

    def text(self) -> Column:
        """Return the value if it is a string. Casts via binary, since only strings can be cast to that type."""
        return self._as("binary").cast("string")

    def number(self, data_type: DataType | str = "double") -> Column:
        """Return the value if it is a number that fits in ``data_type``."""
        return self.spelling().try_cast(data_type)

    def typed(self, data_type: DataType) -> Column:
        """Return the value if its JSON type corresponds to ``data_type``."""
        if isinstance(data_type, StringType):
            return self.text()
        if isinstance(data_type, NumericType):
            return self.number(data_type)
        if isinstance(data_type, BooleanType):
            return when(self.spelling().isin("true", "false"), self._as("boolean"))
        return self._as(data_type.simpleString())

    def elements(self, element_type: str = "variant") -> Column:
        """Return the value if it is an array. Elements that cannot be cast to ``element_type`` become null."""
        return self._as(f"array<{element_type}>")

    def members(self) -> Column:
        """Return the value as ``map<string,variant>`` if it is an object."""
        return self._as("map<string,variant>")

    def spelling(self) -> Column:
        """Serialize the value to a JSON string. JSON ``null`` becomes SQL null."""
        return nullif(to_json(self._as("variant")), lit("null"))

    def _as(self, data_type: str) -> Column:
        if (self.path, data_type) == ("$", "variant"):
            return self.variant
        return try_variant_get(self.variant, self.path, data_type)


def starts_with_token(text: Column, token: str) -> Column:
    """Check whether JSON text starts with ``token``, which identifies the top-level type of a valid document."""
    return text.rlike(rf"\A[ \t\r\n]*+\{token}")


def with_json_document(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse ``text`` into ``output_col`` for :func:`get_json_root`; null unless it is exactly one JSON value.

    To detect trailing content, the text is parsed as the first element of an array whose second element is a
    checksum of the text. Trailing content either makes the array invalid or displaces the checksum. Valid JSON that
    exceeds the VARIANT limits (128 MiB in total, 20 million characters per string) fails the job instead of being
    treated as malformed.

    Spark only supports configuring duplicate key handling per session, so this function updates the session config.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    is_too_large = (octet_length(text) > _MAX_SAFE_LENGTH) & _parse_value_as_text(
        text
    ).isNotNull()
    size_error = raise_error(
        format_string(
            "valid JSON of %d bytes exceeds a VARIANT's limits", octet_length(text)
        )
    )
    parsed_pair = coalesce(
        try_parse_json(_wrap_with_checksum(text)), when(is_too_large, size_error)
    )
    checksum_matches = try_variant_get(col("_pair"), "$[1]", "long") == xxhash64(text)
    return (
        df.withColumn("_pair", evaluate_once(parsed_pair))
        .withColumn(output_col, when(checksum_matches, col("_pair")))
        .drop("_pair")
    )


def with_json_object(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Like :func:`with_json_document`, but accept only JSON objects."""
    object_text_df = df.withColumn(
        "_text", evaluate_once(when(starts_with_token(text, "{"), text))
    )
    return with_json_document(object_text_df, output_col, col("_text")).drop("_text")


def with_json_array(
    df: DataFrame, output_col: str, text: Column, element_type: str = "variant"
) -> DataFrame:
    """Parse a JSON array, which may be double-encoded as a string, into ``output_col``; null for other input."""
    decoded_df = df.withColumn(
        "_text",
        evaluate_once(
            when(starts_with_token(text, '"'), _parse_value_as_text(text)).otherwise(
                text
            )
        ),
    )
    parsed_df = with_json_document(decoded_df, output_col, col("_text")).drop("_text")
    return parsed_df.withColumn(
        output_col, evaluate_once(get_json_root(output_col).elements(element_type))
    )


def get_json_root(parsed_col: Column | str) -> JsonAccessor:
    """Return the root accessor for a column created by :func:`with_json_document` or :func:`with_json_object`."""
    return JsonAccessor(col(parsed_col) if isinstance(parsed_col, str) else parsed_col)[
        0
    ]


def _wrap_with_checksum(text: Column) -> Column:
    return concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))


def _parse_value_as_text(text: Column) -> Column:
    """Decode a JSON string of any length, or return any other value as JSON text; null if ``text`` is invalid."""
    parsed_pair = from_json(
        _wrap_with_checksum(text), "array<string>", _STRICT_JSON_OPTIONS
    )
    return when(
        get(parsed_pair, 1) == xxhash64(text).cast("string"), get(parsed_pair, 0)
    )

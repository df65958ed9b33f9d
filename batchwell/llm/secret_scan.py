"""Detect credentials in text so they can be redacted before a model memorizes them.

Three kinds are detected by regex: a value assigned to a key such as ``password`` (``assign``), a cloud access key
(``access``) and a long hex string (``hex``). Every value in a credential context, which also includes command lines,
headers and URLs, is then scored by the estimated number of guesses needed to crack it. Placeholders and dictionary
words score low. A high-scoring value is also reported as a ``credential``, whether or not it matches another kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    greatest,
    lit,
    make_valid_utf8,
    struct,
    substr,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from batchwell.llm.guess_cost import COMMON_WORDS, GuessModel
from batchwell.llm.texts import limit_arrow_batch_size

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "credential")
MIN_GUESSES_LOG10 = 7.0

_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE
_SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        _IGNORE_CASE_FLAGS,
    ),
    "access": re.compile("(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile("([0-9a-f]{24,})"),
}
_MIN_VALUE_LENGTH = 6

_CREDENTIAL_KEY_PATTERN = "pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|secret|auth)[_-]?key"
_VALUE_PATTERN = r"""(?:"([^"\n]++)"|'([^'\n]++)'|([^\s"',;]++))"""
_CONTEXT_PATTERNS = [
    re.compile(pattern, _IGNORE_CASE_FLAGS)
    for pattern in (
        rf"""(?:{_CREDENTIAL_KEY_PATTERN})["']?[ \t]*+(?::=|=>|[:=])[ \t]*+{_VALUE_PATTERN}""",
        rf"--(?:{_CREDENTIAL_KEY_PATTERN}) ++(?!-){_VALUE_PATTERN}",
        r"authorization: *+(?:bearer|basic) ++([\w+/.=~-]++)",
        r"://[^\s/:@]*+:([^\s/@]++)@",
    )
]
# Variables, templates and function calls, which reference a credential without exposing its value.
_PLACEHOLDER_PATTERN = re.compile(
    r"\$[{(]|\$[A-Z_]+$|\{\{|%\(|<.*>$|[\w.]+[(\[](?:.*[)\]])?$"
)
# Any text containing a secret matches this pattern, and Arrow filters out the rest much faster than Python.
_PREFILTER_PATTERN = (
    f"(?i:{_CREDENTIAL_KEY_PATTERN}|authorization:)|://[^/]*@|AKIA|[0-9a-f]{{24}}"
)

_SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "guesses_log10": pa.float64(),
            "patterns": pa.list_(pa.string()),
            "match_start": pa.int64(),
        }
    )
)


def scan_secrets(
    docs: DataFrame,
    min_guesses_log10: float = MIN_GUESSES_LOG10,
    words: Sequence[str] = COMMON_WORDS,
) -> DataFrame:
    """Add or replace a ``secrets`` column listing the secrets found in each full ``text``. Requires no shuffle.

    Each secret has a ``kind`` and its value's ``start`` and exclusive ``end``, as zero-based code point offsets.
    Secrets are sorted by start, then in ``SECRET_KINDS`` order; different kinds may overlap. Values in a credential
    context also have ``guesses_log10`` and the ``patterns`` of their lowest-cost segmentation, with ``words`` as the
    attacker's dictionary. ``match_start`` is the start of the key name for ``assign``, and equals ``start`` otherwise.
    Null or empty text yields an empty list, and duplicate rows are scanned independently.
    """
    limit_arrow_batch_size(docs.sparkSession)
    model = GuessModel(words)

    @arrow_udf(from_arrow_type(_SECRETS_TYPE))
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        secrets = [[]] * len(texts)
        for row_idx in np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)
        ):
            secrets[row_idx] = _scan(texts[row_idx].as_py(), model, min_guesses_log10)
        return pa.array(secrets, _SECRETS_TYPE)

    return docs.withColumn(
        "secrets", find_secrets_udf(make_valid_utf8(col("text").cast("string")))
    )


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each secret, or each run of overlapping secrets, with a single ``mask``. Null text stays null."""

    def mask_secret(acc: Column, secret: Column) -> Column:
        preceding_text = text.substr(acc["end"] + 1, secret["start"] - acc["end"])
        masked_chunk = when(
            secret["start"] >= acc["end"], concat(preceding_text, lit(mask))
        ).otherwise("")
        end = greatest(acc["end"], secret["end"])
        return struct(concat(acc["text"], masked_chunk).alias("text"), end.alias("end"))

    initial = struct(lit("").alias("text"), lit(0).cast("long").alias("end"))
    return aggregate(
        secrets,
        initial,
        mask_secret,
        lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
    )


def _scan(text: str, model: GuessModel, min_guesses_log10: float) -> list[tuple]:
    spans = [
        (kind, *match.span(1), match.start())
        for kind, pattern in _SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= _MIN_VALUE_LENGTH
    ]
    value_spans = {
        *_find_credential_spans(text),
        *((start, end) for kind, start, end, _ in spans if kind == "assign"),
    }
    guess_costs = {}
    for start, end in value_spans:
        cost, segments = model.cheapest(text[start:end])
        guess_costs[start, end] = cost, [segment.pattern for segment in segments]
    spans += [
        ("credential", *span, span[0])
        for span, (cost, _) in guess_costs.items()
        if cost >= min_guesses_log10
    ]
    spans.sort(key=lambda span: (span[1], SECRET_KINDS.index(span[0]), span[2]))
    return [
        (kind, start, end, *guess_costs.get((start, end), (None, None)), match_start)
        for kind, start, end, match_start in spans
    ]


def _find_credential_spans(text: str) -> Iterator[tuple[int, int]]:
    for pattern in _CONTEXT_PATTERNS:
        for match in pattern.finditer(text):
            value = match[match.lastindex]
            if len(value) >= _MIN_VALUE_LENGTH and not _PLACEHOLDER_PATTERN.match(
                value
            ):
                yield match.span(match.lastindex)

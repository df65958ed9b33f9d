"""Tests for secret scanning. All credentials in this module are fake."""

import hashlib
import math
import random
import re
from functools import cache

import pytest
from pyspark.sql.functions import col

from batchwell.llm import queries
from batchwell.llm.guess_cost import GuessModel, brute_force_cost_per_char
from batchwell.llm.secret_scan import redact, scan_secrets
from tests.support import assert_rows, collect_rows

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def assert_scan_report(spark, input_dir, rows):
    report = {
        doc_id: rest
        for doc_id, *rest in collect_rows(queries.secret_report(spark, str(input_dir)))
    }
    assert len(report) == len(rows)
    for doc_id, text in rows:
        matches = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        spans, ranks = [span for _, _, span in matches], [
            rank for _, rank, _ in matches
        ]
        *counts, digest, reported_spans, _, _ = report[doc_id]
        assert counts == [ranks.count(rank) for rank in range(3)]
        assert digest == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in reported_spans.split(",")
            if span and not span.startswith("credential")
        ] == spans


def test_report_matches_reference_regexes_on_supplied_documents(
    spark, supplied, supplied_tables
):
    assert_scan_report(spark, supplied_tables, supplied("documents", "doc_id", "text"))


def test_report_matches_reference_regexes_on_random_text(spark, documents, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "ToKen",
        "toKen",
        "ſecret",
        "api_key",
        "passwd",
        "=",
        ":",
        " ",
        '"',
        "'",
        "😀",
        "\n",
        "x",
    ]
    fragments += ["AKIA", "ABCDEFGH", "0123456789ab", "abcde", "token=", "secret: "]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=25)) for _ in range(1500)),
        "é " * 500_000 + "a" * 24,
    ]
    documents(enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    assert_scan_report(spark, tmp_path, list(enumerate(texts)))


def test_assignment_span_starts_at_key_name(spark, documents, tmp_path):
    # Fake credentials. In the last text, the hex run overlaps the first letter of the key name.
    texts = [
        '😀 Token = "changeme"',
        "secret=AKIA" + "Q7ZP2XW9LM4KD8RT",
        "0" * 23 + "apikey:changeme",
    ]
    documents(enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    base_spans = ["assign:2:19", "assign:0:27,access:7:27", "hex:0:24,assign:23:38"]
    spans = [base_spans[0], f"{base_spans[1]},credential:7:27", base_spans[2]]
    digests = [
        hashlib.sha256(doc_spans.encode()).hexdigest() for doc_spans in base_spans
    ]
    report_df = queries.secret_report(spark, str(tmp_path))
    assert_rows(
        report_df.select("doc_id", "base_sha256", "spans"),
        zip(range(3), digests, spans),
    )


def test_redacts_hard_to_guess_values_in_credential_contexts(documents):
    cases = {
        "😀 pwd = k7#Qz!p2Lw;": "😀 pwd = [SECRET];",
        "db://admin:Zx8q!!Vn3@host/x": "db://admin:[SECRET]@host/x",
        "run --password 'h4 Tq 9z Lm' now": "run --password '[SECRET]' now",
        "Authorization: Bearer eyJhbGciOi.J9x": "Authorization: Bearer [SECRET]",
        "password=abcdef!Zq#81x and token="
        + "0f" * 12: "password=[SECRET] and token=[SECRET]",
    }
    non_secrets = [
        "pwd: changeme",
        "pwd=P@ssw0rd2024",
        "pwd: ********",
        "pwd=${VAULT_X9}",
        "pwd=get_pwd(x)",
        "",
        None,
    ]
    cases |= {text: text for text in non_secrets}
    scanned_df = scan_secrets(documents([(None, text) for text in cases] * 2))
    assert_rows(
        scanned_df.select("text", redact(col("text"), col("secrets"))),
        [*cases.items()] * 2,
    )
    assert_rows(scan_secrets(documents([])), [])


def test_placeholder_is_reported_as_assignment_but_not_credential(documents):
    scanned_df = scan_secrets(
        documents([(1, "password=changeme1999"), (2, "password=x8Kq2vLp7Z")])
    )
    assert_rows(
        scanned_df.select("doc_id", "secrets.kind", col("secrets")[0]["patterns"]),
        [
            (1, ["assign"], ["word", "date"]),
            (2, ["assign", "credential"], ["brute_force"]),
        ],
    )


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("dragon24.12.1999", ["word", "date"]),
        ("k9k9k9k9k9", ["repeat"]),
        ("zxcvbnm,./", ["keyboard"]),
        ("1qazxsw2", ["keyboard"]),
        (
            "Monkey1987asdfghQ7x!mmmmmm",
            ["word", "date", "keyboard", "brute_force", "repeat"],
        ),
    ],
)
def test_segments_value_into_expected_patterns(value, patterns):
    assert [segment.pattern for segment in GuessModel().cheapest(value)[1]] == patterns


def test_segmentation_has_minimum_cost():
    rng = random.Random(2)
    model = GuessModel()
    join_cost = math.log10(5)
    for _ in range(300):
        value = "".join(
            rng.choices(
                ["pass", "w0rd", "1999", "12", "asd", "aa", "Q", "#", "İ", "key"], k=5
            )
        )
        patterns = list(model.patterns(value))

        @cache
        def min_cost_from(start):
            steps = [
                (end, (end - start) * brute_force_cost_per_char(value))
                for end in range(start + 1, len(value) + 1)
            ]
            steps += [
                (match.end, match.cost) for match in patterns if match.start == start
            ]
            return min(
                (cost + join_cost + min_cost_from(end) for end, cost in steps),
                default=-join_cost,
            )

        cost, segments = model.cheapest(value)
        assert cost == pytest.approx(min_cost_from(0))
        assert (
            "".join(value[segment.start : segment.end] for segment in segments) == value
        )


def test_long_values_are_scored_without_truncation():
    random_value = "".join(random.Random(3).choices("abcdefXYZ0189+/", k=30_000))
    assert GuessModel().cheapest(random_value)[0] > 30_000
    assert GuessModel().cheapest("as" * 15_000)[0] < 8

"""Test the JSON, CSV, number and URL functions against the Python standard library. Malformed inputs are synthetic."""

import csv
import json
import random
from itertools import product
from urllib.parse import quote_plus

import pytest
from pyspark.sql.functions import array_size, col, isnotnull, lit
from pyspark.sql.types import BooleanType

from batchwell.functions import csv_text, numbers, urls
from batchwell.functions.json_values import (
    get_json_root,
    with_json_document,
    with_json_array,
)
from tests.support import assert_rows, random_text


def generate_all_strings(symbols, max_length):
    return [
        "".join(parts)
        for length in range(max_length + 1)
        for parts in product(symbols, repeat=length)
    ]


def test_json_validation_matches_stdlib(frame):
    def is_valid(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    texts = generate_all_strings(["[", "]", "{", "}", '"a"', ":", ",", "1"], 5)
    parsed_df = with_json_document(
        frame("text string", [(text,) for text in texts]), "parsed", col("text")
    )
    assert_rows(
        parsed_df.filter(isnotnull("parsed")).select("text"),
        [(text,) for text in texts if is_valid(text)],
    )


def test_json_values_are_not_type_coerced(frame):
    cases = {
        '"7"': ("7", None, None, None),
        "7": (None, 7.0, 7, None),
        "7.5": (None, 7.5, None, None),
        "3000000000": (None, 3e9, None, None),
        "true": (None, None, None, True),
        '"true"': ("true", None, None, None),
        '"\\u00e9\\n"': ("é\n", None, None, None),
        "[7]": (None, None, None, None),
        "null": (None, None, None, None),
    }
    df = frame(
        "spelling string, text string",
        [(literal, f'{{"a.b": {literal}}}') for literal in cases],
    )
    value = get_json_root("parsed")["a.b"]
    typed_cols = (
        value.text(),
        value.number(),
        value.number("int"),
        value.typed(BooleanType()),
    )
    result_df = with_json_document(df, "parsed", col("text")).filter(
        value.exists() & ~get_json_root("parsed")["a"].exists()
    )
    assert_rows(
        result_df.select("spelling", *typed_cols),
        [(literal, *values) for literal, values in cases.items()],
    )


def test_json_array_accepts_double_but_not_triple_encoding(frame):
    encoded = json.dumps([1, "two"])
    texts = [
        encoded,
        " " + json.dumps(encoded),
        json.dumps(json.dumps(encoded)),
        json.dumps(encoded + "]"),
    ]
    parsed_df = with_json_array(
        frame("text string", [(text,) for text in texts]), "elements", col("text")
    )
    assert_rows(
        parsed_df.select("text", array_size("elements")), zip(texts, [2, 2, None, None])
    )


def test_duplicate_json_key_keeps_last_value_with_default_conf(spark):
    default_session = spark.newSession()
    assert default_session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    parsed_df = with_json_document(
        default_session.range(1),
        "parsed",
        lit('{"cod": 1, "main": {"a": 2, "a": 3}, "cod": 4}'),
    )
    assert_rows(
        parsed_df.select(
            get_json_root("parsed")["cod"].number(),
            get_json_root("parsed")["main"]["a"].number(),
        ),
        [(4, 3)],
    )


def test_json_array_parses_double_encoded_25mb_page_and_raises_over_variant_limit(
    frame,
):
    def parse_array_sizes(*texts):
        df = frame("text string", [(text,) for text in texts])
        return with_json_array(df, "elements", col("text")).select(
            array_size("elements")
        )

    page = json.dumps(json.dumps([{"id": i, "name": "x" * 480} for i in range(50_000)]))
    assert len(page) > 25_000_000
    assert_rows(parse_array_sizes(page, page[:-9]), [(50_000,), (None,)])
    with pytest.raises(Exception, match="exceeds a VARIANT's limits"):
        parse_array_sizes(json.dumps(["x" * 21_000_000])).collect()


def test_parse_fields_accepts_only_well_formed_csv_lines(frame):
    def parse_strict(line):
        fields = next(csv.reader([line])) or [""]
        encodings = [
            {'"' + f.replace('"', '""') + '"'}
            | ({f} if not set(f) & set('",') else set())
            for f in fields
        ]
        return fields if line in map(",".join, product(*encodings)) else None

    lines = generate_all_strings('a,"\\', 6)
    df = frame("line string", [(line,) for line in lines])
    assert_rows(
        df.select("line", csv_text.parse_fields(col("line"))),
        [(line, parse_strict(line)) for line in lines],
    )


def test_parse_fields_handles_very_long_quoted_fields(frame):
    df = frame("line string", [('"' + 'a,""' * 200_000 + '",b',)])
    assert_rows(
        df.select(csv_text.parse_fields(col("line"))), [(['a,"' * 200_000, "b"],)]
    )


def test_count_records_skips_header_and_empty_lines(frame):
    texts = generate_all_strings("a\r\n", 6)
    expected = [
        (text, sum(map(bool, text.replace("\r\n", "\n").split("\n")[1:])))
        for text in texts
    ]
    df = frame("text string", [(text,) for text in texts])
    assert_rows(df.select("text", csv_text.count_records(col("text"))), expected)


def test_number_parsing_accepts_only_finite_decimal_literals(frame):
    cases = {
        "-12": (-12, -12.0),
        "+3": (3, 3.0),
        "1.": (None, 1.0),
        "2e3": (None, 2e3),
        str(2**63): (None, 2.0**63),
    }
    cases |= dict.fromkeys(
        [" 1", "1\n", "NaN", "Infinity", "1e999", "1d", "0x1p3", "١", ".", ""],
        (None, None),
    )
    text_col = col("text")
    parsed_df = frame("text string", [(case,) for case in cases]).select(
        text_col, numbers.parse_integer(text_col), numbers.parse_decimal(text_col)
    )
    assert_rows(parsed_df, [(case, *values) for case, values in cases.items()])


def test_ceil_div_is_exact_for_64_bit_integers(frame):
    values = [-81, -1, 0, 1, 80, 380, 2**63 - 1]
    df = frame("n long", [(value,) for value in values])
    assert_rows(
        df.select(numbers.ceil_div(col("n"), 80)),
        [(-(-value // 80),) for value in values],
    )


def test_form_encode_matches_quote_plus(frame):
    rng = random.Random(1)
    texts = [
        *(random_text(rng) for _ in range(500)),
        "".join(map(chr, range(128))),
        "%7E",
    ]
    encoded_df = frame("text string", [(text,) for text in texts]).select(
        "text", urls.form_encode(col("text"))
    )
    assert_rows(encoded_df, [(text, quote_plus(text)) for text in texts])


def test_build_url_appends_to_existing_query_string(frame):
    url = urls.build_url(
        "https://a.example/x?v=1", {"city name": col("city"), "n": lit(2)}
    )
    assert_rows(
        frame("city string", [(None,)]).select(urls.strip_scheme(url)),
        [("a.example/x?v=1&city+name=&n=2",)],
    )

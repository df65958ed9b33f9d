import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from batchwell.llm import queries
from batchwell.llm.capture_index import build_capture_index, merge_sorted_runs, url_key
from batchwell.llm.warc import read_archives, write_archives
from tests.support import assert_rows, at, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), hashlib.sha1(payload).hexdigest()


def test_supplied_pages_round_trip_with_positions_ordered_by_url_key(
    spark, supplied, supplied_tables
):
    captures_df = queries.archived_captures(spark, supplied_tables)
    expected = [
        (page_id, *payload_length_and_digest(html), "response", None)
        for page_id, html in supplied("pages", "page_id", "html")
    ]
    assert_rows(captures_df.select(captures_df.columns[:5]), expected)
    positions, url_keys = zip(
        *sorted(collect_rows(captures_df.select("position", "url_key")))
    )
    assert list(positions) == list(range(len(expected))) and list(url_keys) == sorted(
        url_keys
    )


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    cluttered, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = random.Random(1).randbytes(1_000_000).hex()
    pages = [
        (1, large_html),
        (7, large_html),
        (7, large_html),
        (None, large_html),
        (2, small_html),
        (3, small_html),
        (4, None),
        (5, ""),
    ]
    pages += [(6, "a\r\n\r\nWARC/1.1\r\n\x00"), (8, huge_html)]
    urls = {
        4: (None, "about:blank"),
        6: ("http://a/é\r\nX: y", "http://a/%C3%A9%0D%0AX:%20y"),
    }
    rows, expected = [], []
    for page_id, html in pages:
        input_url, stored_url = urls.get(page_id, ("http://a/?b=%20",) * 2)
        rows.append((page_id, input_url, html))
        type_and_ref, payload = (
            (("revisit", 7), None)
            if page_id in (1, None)
            else (("response", None), (html or "").encode())
        )
        expected.append(
            (
                page_id,
                stored_url,
                at(12),
                *type_and_ref,
                *payload_length_and_digest(html),
                payload,
            )
        )
    records_df = read_archives(
        write_archives(
            cluttered(PAGES_SCHEMA, rows), str(tmp_path / "a folder"), at(12)
        )
    )
    assert_rows(records_df.drop("archive", "record_offset", "record_bytes"), expected)
    for archive, offset, size in collect_rows(
        records_df.select("archive", "record_offset", "record_bytes")
    ):
        member = gzip.decompress(
            Path(archive.removeprefix("file:")).read_bytes()[offset : offset + size]
        )
        assert member.startswith(b"WARC/1.1\r\nWARC-Type: ") and member.endswith(
            b"\r\n\r\n"
        )
    assert all(
        path.name.endswith(".warc.gz") for path in (tmp_path / "a folder").iterdir()
    )


def test_empty_input_produces_no_captures(frame, tmp_path):
    assert_rows(
        build_capture_index(
            read_archives(
                write_archives(frame(PAGES_SCHEMA, []), str(tmp_path), at(12))
            )
        ),
        [],
    )


def test_detects_corrupt_archives(frame, tmp_path):
    pages_df = frame(
        f"{PAGES_SCHEMA}, fetched_at timestamp",
        [(1, "http://a/", "some page", at(3, microsecond=5))],
    )
    archives = write_archives(pages_df, str(tmp_path), at(12))
    assert_rows(read_archives(archives).select("fetched_at"), [(at(3, microsecond=5),)])
    (path,) = tmp_path.iterdir()
    original_bytes = path.read_bytes()
    # Deliberately corrupt the archive in two ways: truncate it and modify its payload.
    modified_bytes = gzip.compress(
        gzip.decompress(original_bytes).replace(b"some page", b"same page")
    )
    for content, expected_error in (
        (original_bytes[:-9], "ends inside"),
        (modified_bytes, "does not match"),
    ):
        path.write_bytes(content)
        with pytest.raises(PythonException, match=expected_error):
            read_archives(archives).collect()


def test_captures_are_ordered_across_runs_and_ranges_with_hot_url(cluttered):
    rng = random.Random(2)
    url_keys = {None: ")/", "http://hot.org/": "org,hot)/"} | {
        f"http://s{n}.com/é": f"com,s{n})/é" for n in range(30)
    }
    urls = [rng.choice([*url_keys, *["http://hot.org/"] * 30]) for _ in range(500)]
    rows = [
        (url, rng.choice([None, at(1), at(2), at(3)]), rng.choice("ab"), n)
        for n, url in enumerate(urls)
    ]
    rows += rows[:3]
    captures_df = cluttered(
        "url string, fetched_at timestamp, archive string, record_offset long", rows
    )
    capture_counts, expected = Counter(), []
    for position, row in enumerate(
        sorted(rows, key=lambda row: (url_keys[row[0]], row[1] or at(0), *row[2:]))
    ):
        expected.append((row[3], url_keys[row[0]], position, capture_counts[row[0]]))
        capture_counts[row[0]] += 1
    index_df = build_capture_index(captures_df, run_captures=23, range_captures=40)
    assert_rows(
        index_df.select("record_offset", "url_key", "position", "capture_no"), expected
    )


def test_equivalent_urls_have_same_surt_key(frame):
    urls = ["http://www.Site.org/A?y=1&x=2#top", "https://me@site.org:443/a?x=2&y=1"]
    urls += ["http://site.org", "http://site.org/?"]
    keys_df = frame("url string", [(url,) for url in urls]).select(url_key(col("url")))
    assert_rows(keys_df, [("org,site)/a?x=2&y=1",)] * 2 + [("org,site)/",)] * 2)


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merge_uses_one_comparison_per_level(count):
    comparisons = Counter()

    class CountingInt(int):
        def __lt__(self, other):
            comparisons["made"] += 1
            return int(self) < int(other)

    rng = random.Random(count)
    runs = [sorted(rng.choices(range(40), k=rng.randint(0, 30))) for _ in range(count)]
    expected = sorted(value for run in runs for value in run)
    assert list(merge_sorted_runs([map(CountingInt, run) for run in runs])) == expected
    assert comparisons["made"] <= count + len(expected) * (count - 1).bit_length()

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import col, xxhash64
from xxhash import xxh64_intdigest

from batchwell.llm import queries, simhash
from batchwell.llm.simhash import (
    link_similar_fingerprints,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    groups_of,
    collect_rows,
    measure_shuffle_bytes,
)


def reference_simhash(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def brute_force_clusters(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = groups_of(
        (a, b)
        for (a, x), (b, y) in combinations(fingerprints, 2)
        if (x ^ y).bit_count() <= 3
    )
    return [
        (doc_id, f"{bits:016x}", min(groups.get(doc_id, {doc_id})))
        for doc_id, bits in fingerprints
    ]


def signed(bits):
    return bits - (bits >> 63 << 64)


def test_groups_match_brute_force_on_supplied_documents(
    spark, supplied, supplied_tables
):
    expected = brute_force_clusters(supplied("documents", "doc_id", "text"))
    assert_rows(queries.near_duplicates(spark, supplied_tables), expected)


def test_handles_edge_cases_and_empty_input(documents):
    long_text = " ".join(f"w{i}" for i in range(70_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (5, "oNE"),
        (6, "É b"),
        (7, "é\x0bb"),
        (8, "é\xa0b"),
    ]
    rows += [(9, long_text), (10, long_text + " end"), (11, "a b c d"), (11, "a b c d")]
    null_id_rows = [
        (None, f"{reference_simhash('one'):016x}", 4),
        (None, f"{reference_simhash('alone'):016x}", None),
    ]
    result_df = find_near_duplicate_groups(
        documents([*rows, (None, "one"), (None, "alone")])
    )
    assert_rows(result_df, brute_force_clusters(rows) + null_id_rows)
    assert_rows(find_near_duplicate_groups(documents([])), [])


def test_near_duplicates_link_transitively_through_null_and_duplicate_ids(documents):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[start : start + 300]) for start in range(60)]
    rows = [
        *((i // 2, text) for i, text in enumerate(texts)),
        (3, texts[6]),
        (40, None),
        (41, ""),
    ]
    rows = [(None if doc_id % 5 == 0 else doc_id, text) for doc_id, text in rows]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = groups_of(
        (x, y)
        for _, x in fingerprints
        for _, y in fingerprints
        if (x ^ y).bit_count() <= 3
    )
    assert max(map(len, groups.values())) > 10
    min_doc_ids = {
        bits: min(doc_id for doc_id, x in fingerprints if doc_id and x in group)
        for bits, group in groups.items()
    }
    expected = [
        (doc_id, f"{bits:016x}", min_doc_ids[bits]) for doc_id, bits in fingerprints
    ]
    assert_rows(find_near_duplicate_groups(documents(rows)), expected)


def test_single_shingle_fingerprint_matches_spark_xxhash64(frame):
    hashes_df = frame("text string", [("a é c",)]).select(
        fingerprint(col("text")), xxhash64("text")
    )
    assert len(set(collect_rows(hashes_df)[0])) == 1


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_preserves_connectivity_at_max_distance_and_in_dense_clusters(
    frame, max_distance
):
    rng = random.Random(max_distance)

    def flip_random_bits(bits, count):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    values = {
        *centers,
        *(
            flip_random_bits(center, max_distance + extra)
            for center in centers
            for extra in (0, 1)
        ),
    }
    values |= {flip_random_bits(centers[2], rng.randint(1, 5)) for _ in range(400)}
    similar_pairs = {
        frozenset(map(signed, (a, b)))
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= max_distance
    }
    fingerprints_df = frame("bits long", [(signed(value),) for value in values])
    links = collect_rows(
        link_similar_fingerprints(
            fingerprints_df, len(values), max_distance, shard_variants=40_000
        )
    )
    assert set(map(frozenset, links)) <= similar_pairs
    assert groups_of(links) == groups_of(similar_pairs)


@pytest.mark.parametrize("count", [2_000, 20_000])
def test_shuffle_bytes_per_fingerprint_stay_bounded_as_shard_count_grows(spark, count):
    fingerprints_df = spark.range(count, numPartitions=2).selectExpr(
        "if(id < 2, id, xxhash64(id))"
    )
    links_df = link_similar_fingerprints(fingerprints_df, count, shard_variants=500_000)
    assert 0 < measure_shuffle_bytes(links_df) < 100 * count
    assert_rows(links_df, [(0, 1)])


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_skewed_shard_is_split_without_losing_links(
    frame, configured, monkeypatch, settings
):
    rng = random.Random(0)
    max_variants = 60_000
    original_collide = simhash._collide
    center = rng.getrandbits(64)
    values = {
        center ^ sum(1 << bit for bit in rng.sample(range(16, 64), 5))
        for _ in range(1500)
    }
    values |= {
        value ^ sum(1 << bit for bit in rng.sample(range(16, 64), 3))
        for value in sorted(values)[::3]
    }
    similar_pairs = [
        (signed(a), signed(b))
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= 3
    ]

    def collide_within_limit(variants, origins):
        if len(variants) > max_variants:
            raise MemoryError(f"{len(variants)} variants at once")
        return original_collide(variants, origins)

    monkeypatch.setattr(simhash, "_collide", collide_within_limit)
    fingerprints_df = frame("bits long", [(signed(value),) for value in values])
    with configured(settings):
        links = collect_rows(
            link_similar_fingerprints(
                fingerprints_df, len(values), shard_variants=max_variants
            )
        )
    assert groups_of(links) == groups_of(similar_pairs)

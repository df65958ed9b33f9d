import json
import random
import struct
import zlib
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from batchwell.llm import queries, token_ids
from batchwell.llm.packing import (
    assemble_sequences,
    best_two_fit,
    chunk_documents,
    pack_chunks,
)
from tests.support import assert_rows, collect_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.get_default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_pieces(doc_id, ids, capacity):
    ends = sorted(range(len(ids), 0, -capacity))
    for chunk_idx, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, chunk_idx, start, end - start, zlib.crc32(
            struct.pack(f"<{end - start}I", *ids[start:end])
        )


def sequence_lengths(packed_df, capacity):
    length_by_sequence = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == length_by_sequence[sequence_id] and offset + length <= capacity
        length_by_sequence[sequence_id] += length
    return list(length_by_sequence.values())


def test_packs_supplied_documents_into_near_minimal_sequence_count(
    spark, supplied, supplied_tables, ids_of
):
    packed_df = queries.packed_pieces(spark, supplied_tables)
    rows = supplied("documents", "doc_id", "text")
    expected = [
        chunk
        for doc_id, text in rows
        for chunk in expected_pieces(doc_id, [*ids_of(text), 0], 2048)
    ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    lengths = sequence_lengths(packed_df, 2048)
    assert len(lengths) <= sum(lengths) / 2048 + 2


def test_splitting_at_word_boundaries_preserves_token_ids(ids_of):
    rng = random.Random(1)
    parts = [
        *" \n\t\r\x0b\x1c\x85\xa0 　.,!'\"#)<|×é字😀7aZ",
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    encoder = token_ids.TokenEncoder(queries.get_default_tokenizer_path())
    for _ in range(30):
        texts = [
            None,
            "",
            *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(200)),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == list(map(ids_of, texts))


def test_rejects_tokenizer_incompatible_with_word_splitting(tmp_path):
    tokenizer_config = json.loads(
        Path(queries.get_default_tokenizer_path()).read_text()
    ) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="byte-level"):
        token_ids.TokenEncoder(str(tmp_path / "other.json"))


def test_edge_case_rows_round_trip_through_packing(documents, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, " word" * 20_000),
    ]
    rows += [(10 + count, " a" * count) for count in range(36)]
    chunks_df = chunk_documents(
        documents(rows), queries.get_default_tokenizer_path(), capacity=16
    )
    packed_df = pack_chunks(chunks_df, capacity=16, pieces_per_shard=15)
    expected = [
        chunk
        for doc_id, text in rows
        for chunk in expected_pieces(doc_id, [*ids_of(text), 0], 16)
    ]
    assert_rows(packed_df.drop("ids", "sequence_id", "offset"), expected)
    assert sum(sequence_lengths(packed_df, 16)) == sum(chunk[3] for chunk in expected)
    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    for sequence_id, offset, length, crc in collect_rows(
        packed_df.select("sequence_id", "offset", "length", "ids_crc32")
    ):
        assert (
            zlib.crc32(
                struct.pack(
                    f"<{length}I", *sequences[sequence_id][offset : offset + length]
                )
            )
            == crc
        )
    with pytest.raises(ValueError, match="does not fit"):
        pack_chunks(chunks_df, capacity=15)


def test_packing_handles_empty_input_and_null_text(documents):
    assert_rows(
        pack_chunks(
            chunk_documents(documents([]), queries.get_default_tokenizer_path())
        ),
        [],
    )
    null_text_df = pack_chunks(
        chunk_documents(documents([(1, None)]), queries.get_default_tokenizer_path())
    )
    assert_rows(null_text_df.select("doc_id", "ids", "offset"), [(1, [0], 0)])


def test_best_two_fit_swaps_smallest_item_for_better_fitting_pair():
    lengths = [5, 4, 4, 3, 2, 2]
    assert [
        [lengths[item] for item in items] for items in best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 4, 2]]


def test_best_two_fit_bin_fill_matches_exhaustive_pair_search():
    rng = random.Random(2)
    for _ in range(200):
        lengths = [
            rng.randint(rng.choice([1, 8]), 50) for _ in range(rng.randint(1, 30))
        ]
        unpacked = sorted(lengths, reverse=True)
        bins = list(best_two_fit(lengths, 50))
        assert sorted(item for items in bins for item in items) == list(
            range(len(lengths))
        )
        for items in bins:
            greedy_bin, remaining = [], []
            for length in unpacked:
                (greedy_bin if sum(greedy_bin) + length <= 50 else remaining).append(
                    length
                )
            swap_fills = (
                [sum(greedy_bin[:-1]) + a + b for a, b in combinations(remaining, 2)]
                if len(greedy_bin) > 1
                else []
            )
            assert sum(lengths[item] for item in items) == max(
                fill for fill in [sum(greedy_bin), *swap_fills] if fill <= 50
            )
            for item in items:
                unpacked.remove(lengths[item])

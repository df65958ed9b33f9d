import random

import pytest

import corpus_pipeline
from tests.support import assert_rows, collect_rows

DOCUMENTS_SCHEMA = "source string, doc_id long, text string, lang string"


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(num_words))


@pytest.fixture(scope="module")
def corpus(cluttered, frame, tmp_path_factory):
    """Write a corpus with clean documents 1 to 3 and one document for each of the four filters to drop."""
    texts = {
        1: generate_text(1, 3000),
        2: generate_text(2, 40) + "\n",
        3: generate_text(3, 1),
        10: "12 345",
        11: generate_text(2, 40),
    }
    texts |= {
        12: generate_text(1, 3000) + " abc",
        13: f"{generate_text(4, 30)} {generate_text(5, 10)} {generate_text(6, 30)}",
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    cluttered(
        DOCUMENTS_SCHEMA, [(None, *row, "xx") for row in texts.items()]
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    frame("item_id long, text string", [(1, generate_text(5, 20))]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_only_its_target_document_and_preserves_schema(
    spark, corpus, tmp_path
):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    schema, rows = docs_df.schema, collect_rows(docs_df)
    for (name, stage), dropped_id in zip(corpus_pipeline.STAGES, [10, 11, 12, 13]):
        stage(spark, docs_df, corpus).write.parquet(f"{tmp_path}/{name}")
        docs_df, rows = spark.read.parquet(f"{tmp_path}/{name}"), [
            row for row in rows if row[1] != dropped_id
        ]
        assert docs_df.schema == schema
        assert_rows(docs_df, rows)


def test_full_pipeline_packs_clean_documents(spark, corpus, tmp_path):
    pieces_df = corpus_pipeline.run(spark, corpus)
    assert_rows(pieces_df.filter("piece = 0").select("doc_id"), [(1,), (2,), (3,)])
    corpus_pipeline.write_sequences(spark, corpus, f"{tmp_path}/sequences")
    lengths_df = pieces_df.groupBy("sequence_id").sum("length").drop("sequence_id")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/sequences").selectExpr("size(ids)"),
        collect_rows(lengths_df),
    )


@pytest.mark.parametrize(
    ("name", "rejected"),
    [
        ("language_id", [(1, "12 345 " * 5000), (None, "678")]),
        (
            "exact_dedup",
            [
                (1, generate_text(2, 40)),
                (None, generate_text(2, 40)),
                (9, generate_text(1, 3000)),
                (None, generate_text(9, 30)),
            ],
        ),
        (
            "simhash_near_dedup",
            [
                (1, generate_text(1, 2999)),
                (9, generate_text(1, 3000) + " abc"),
                (None, generate_text(9, 30).upper()),
            ],
        ),
        (
            "benchmark_decontamination",
            [
                (1, f"{generate_text(4, 4000)} {generate_text(5, 10)}"),
                (None, generate_text(5, 12)),
            ],
        ),
    ],
)
def test_documents_with_duplicate_or_null_ids_are_filtered_individually(
    spark, cluttered, corpus, name, rejected
):
    clean_rows = [
        (1, generate_text(1, 3000)),
        (1, generate_text(2, 40) + "\n"),
        (2, generate_text(9, 30)),
    ]
    clean_rows += [(None, generate_text(7, 30)), (None, generate_text(8, 30))]
    docs_df = cluttered(
        DOCUMENTS_SCHEMA,
        [(None, *row, "xx") for row in [*clean_rows, clean_rows[0], *rejected]],
    )
    assert_rows(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus).select(
            "doc_id", "text"
        ),
        clean_rows,
    )


def test_language_id_does_not_drop_entire_unlabeled_corpus(spark, frame, corpus):
    docs_df = frame(DOCUMENTS_SCHEMA, [(None, 1, "é", None), (None, 2, "42", None)])
    assert_rows(
        corpus_pipeline.identify_languages(spark, docs_df, corpus).select("doc_id"),
        [(1,)],
    )


def test_language_id_keeps_only_scripts_of_trained_languages(spark, frame, corpus):
    rows = [
        (1, generate_text(1, 50), "xx"),
        (2, generate_text(2, 50), None),
        (3, "река и луг", "ru"),
        (4, "луг и река", None),
    ]
    docs_df = frame(
        DOCUMENTS_SCHEMA, [(None, *row) for row in [*rows, (5, "河水在夜里上涨", None)]]
    )
    assert_rows(
        corpus_pipeline.identify_languages(spark, docs_df, corpus).select("doc_id"),
        [(1,), (2,), (3,), (4,)],
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 4, 4, 5, None]),
        ("exact_dedup", [1, 3, 4, 4, 5, None]),
        ("simhash_near_dedup", [1, 3, 4, 4, 5, None]),
        ("benchmark_decontamination", [1, 2, 3, 4, 4, 5, None]),
        ("best_fit_packing", [1, 2, 3, 3, 4, 4, 5, None]),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, cluttered, corpus, name, kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (1, None, "xx"),
        (2, "", None),
        *[(3, "twice over", "xx")] * 2,
        (4, "short", None),
        (4, "the longer", "xx"),
    ]
    rows += [(5, "long " * 200_000, None), (None, "no id", "xx")]
    docs_df = cluttered(DOCUMENTS_SCHEMA, [(None, *row) for row in rows])
    result_df = stage(spark, docs_df, corpus)
    per_doc_df = (
        result_df.filter("piece = 0") if name == "best_fit_packing" else result_df
    )
    assert_rows(per_doc_df.select("doc_id"), [(doc_id,) for doc_id in kept])
    assert_rows(stage(spark, docs_df.limit(0), corpus), [])

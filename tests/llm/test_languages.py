import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from batchwell.llm import queries
from batchwell.llm.languages import (
    fit_language_model,
    fit_mixture_weights,
    detect_language,
)
from tests.support import assert_rows, collect_rows

# Three synthetic languages with disjoint syllable sets.
SYLLABLES = {
    "ka": ["ka", "ki", "mu", "to"],
    "ör": ["ör", "sch", "eb", "lü"],
    "ру": ["ру", "ск", "ий", "да"],
}


def generate_text(lang, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def predict_languages(docs_df, model):
    return docs_df.select(
        "doc_id", detect_language(col("text"), model).alias("found")
    ).select("doc_id", "found.*")


@pytest.fixture(scope="module")
def model(cluttered):
    rows = [
        (lang, generate_text(lang, 200, seed))
        for lang in SYLLABLES
        for seed in range(5)
    ]
    return fit_language_model(
        cluttered(
            "lang string, text string",
            [*rows, (None, "ka"), ("ka", None), ("xx", "12 !")],
        )
    )


def test_detects_language_of_held_out_documents(spark, supplied, supplied_tables):
    labels = dict(supplied("documents", "doc_id", "lang"))
    predictions = collect_rows(queries.document_languages(spark, supplied_tables))
    assert len(predictions) == len(labels) and all(
        0 <= score <= 1 for _, _, _, score, _ in predictions
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in predictions
    )
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, *_ in predictions
                if held_out
            ]
        )
        >= 0.99
    )


def test_held_out_labels_do_not_leak_into_training(spark, frame, tmp_path):
    rows = [
        (
            n,
            generate_text("ka", 20, n),
            "secret" if zlib.crc32(str(n).encode()) % 4 == 2 else "ka",
        )
        for n in range(30)
    ]
    frame("doc_id long, text string, lang string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(
        queries.document_languages(spark, str(tmp_path)).select("lang_pred").distinct(),
        [("ka",)],
    )


def test_estimates_language_shares_and_ignores_single_foreign_word(documents, model):
    mixtures = [
        {"ka": 70, "ör": 30},
        {"ka": 40, "ör": 60, "ру": 100},
        {"ру": 999, "ka": 1},
    ]
    texts = [
        " ".join(
            generate_text(lang, num_words, 9) for lang, num_words in mixture.items()
        )
        for mixture in mixtures
    ]
    predictions = sorted(
        collect_rows(predict_languages(documents(enumerate(texts)), model))
    )
    expected = [{"ka": 0.7, "ör": 0.3}, {"ka": 0.2, "ör": 0.3, "ру": 0.5}, {"ру": 1.0}]
    for (_, lang, score, shares), expected_shares in zip(
        predictions, expected, strict=True
    ):
        assert {entry["lang"]: entry["share"] for entry in shares} == pytest.approx(
            expected_shares, abs=0.01
        )
        assert (lang, score) == (
            max(expected_shares, key=expected_shares.get),
            pytest.approx(max(expected_shares.values()), abs=0.01),
        )


def test_unknown_script_lowers_score(documents, frame):
    # One Greek word among thousands must not register Greek as a script of this language.
    rows = [
        ("ka", generate_text("ka", 3000) + " και"),
        ("ру", generate_text("ру", 200)),
    ]
    model = fit_language_model(frame("lang string, text string", rows))
    texts = [
        "河水在夜里上涨。",
        "και το νερό",
        "النهر",
        "kamu" * 6 + " 河水在夜里上涨了",
        "«kamu»… kamu😀 kamué",
        "да",
    ]
    predictions_df = predict_languages(documents(enumerate(texts)), model)
    assert_rows(
        predictions_df.select("doc_id", F.round("score", 2)),
        enumerate([0.0, 0.0, 0.0, 0.75, 1.0, 1.0]),
    )
    assert_rows(predictions_df.filter(~col("lang").isin(model.languages)), [])


def test_detect_language_handles_edge_case_rows(documents, model):
    assert model.languages == sorted(SYLLABLES)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 … 😀 ×"),
        (4, "ÖRSCH!"),
        (4, "ÖRSCH!"),
        (None, "да"),
        (5, "kamu " * 900_000),
    ]
    predictions_df = predict_languages(documents(rows), model).select(
        "doc_id", "lang", F.round("score", 1), size("shares")
    )
    expected = [(doc_id, "und", 0.0, 0) for doc_id in (1, 2, 3)] + [
        (4, "ör", 1.0, 1)
    ] * 2
    assert_rows(predictions_df, [*expected, (None, "ру", 1.0, 1), (5, "ka", 1.0, 1)])
    assert_rows(predict_languages(documents([]), model), [])


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(
    documents, frame
):
    ddl = "lang string, text string"
    docs_df = documents([(1, "same")])
    tied_model = fit_language_model(frame(ddl, [("b", "same"), ("a", "same")]))
    assert_rows(predict_languages(docs_df, tied_model).drop("shares"), [(1, "a", 0.5)])
    assert_rows(
        predict_languages(docs_df, fit_language_model(frame(ddl, []))),
        [(1, "und", 0.0, [])],
    )


def test_model_size_is_bounded_with_many_languages(documents, frame):
    rng = random.Random(3)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(100)
    ]
    large_model = fit_language_model(
        frame("lang string, text string", [(word, word) for word in words])
    )
    assert large_model.log_grams.size <= 1 << 23
    assert_rows(
        predict_languages(documents(enumerate(words)), large_model).select(
            "doc_id", "lang"
        ),
        list(enumerate(words)),
    )


def test_expectation_maximization_matches_grid_search_optimum():
    likelihoods = np.random.default_rng(0).random((2, 90)).astype(np.float32) ** 6
    shares, _ = fit_mixture_weights(
        likelihoods, np.array([50, 40]), np.ones((2, 2), bool)
    )
    grid = np.linspace(0, 1, 1001)[:, None]
    for doc_idx, (likelihoods_a, likelihoods_b) in enumerate(
        np.split(likelihoods, [50], axis=1)
    ):
        best_share = grid[
            np.log(grid * likelihoods_a + (1 - grid) * likelihoods_b)
            .sum(axis=1)
            .argmax(),
            0,
        ]
        assert shares[0, doc_idx] == pytest.approx(best_share, abs=0.005)

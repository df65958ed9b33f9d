"""Detect training documents that contain benchmark text, so that a model is not evaluated on its training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from batchwell.llm.postings import PostingsIndex, tokenize_for_index
from batchwell.llm.texts import text_or_empty
from batchwell.operators.joins import join_on
from batchwell.scratch import materialize, temporary_folder

WINDOW_WORDS = 10
SLOP_WORDS = 2

_DOCUMENT_KEYS = ["segment", "doc_no"]


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = SLOP_WORDS,
) -> DataFrame:
    """Run :func:`find_contamination_in_index` on documents (``doc_id``, ``text``) using a temporary index."""
    with temporary_folder(docs_df.sparkSession) as temp_dir:
        return materialize(
            find_contamination_in_index(
                PostingsIndex.build(docs_df, f"{temp_dir}/postings"),
                benchmark_df,
                window,
                slop,
            )
        )


def find_contamination_in_index(
    index: PostingsIndex,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = SLOP_WORDS,
) -> DataFrame:
    """Search the index for every ``window``-word n-gram of the benchmark items (``item_id``, ``text``).

    Returns one row per indexed document: ``doc_id``, ``n_words``, the word ``spans`` covered by exact matches, their
    total length ``n_hit``, a ``contaminated`` flag, and the sorted ``item_ids`` that match exactly, as strings.
    ``near_item_ids`` also includes items that match with up to ``slop`` words inserted.

    An item shorter than ``window`` is searched as a single phrase. Null text has no words, and an item without words
    matches nothing. Items that share an id count as one. An item with a null id contributes to the spans but is
    omitted from the id lists.
    """
    ngrams_df = _build_benchmark_ngrams(benchmark_df, window)
    phrases_df = materialize(
        ngrams_df.select("words")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    matches_df = index.search(phrases_df, slop)
    phrase_items_df = (
        join_on(ngrams_df, phrases_df, ["words"])
        .select("phrase_id", "item_id")
        .distinct()
    )
    doc_phrases_df = matches_df.groupBy(*_DOCUMENT_KEYS, "phrase_id").agg(
        (F.min("gaps") == 0).alias("exact")
    )
    doc_items_df = (
        join_on(doc_phrases_df, phrase_items_df, ["phrase_id"])
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            sort_array(collect_set(when(col("exact"), col("item_id")))).alias(
                "item_ids"
            ),
            sort_array(collect_set("item_id")).alias("near_item_ids"),
        )
    )
    spans_df = _merge_match_spans(matches_df.filter(col("gaps") == 0))
    joined_df = (
        index.documents()
        .join(spans_df, _DOCUMENT_KEYS, "left")
        .join(doc_items_df, _DOCUMENT_KEYS, "left")
    )
    return joined_df.select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        col("n_hit").isNotNull().alias("contaminated"),
        *(
            coalesce(name, array()).alias(name)
            for name in ("spans", "item_ids", "near_item_ids")
        ),
    )


def _build_benchmark_ngrams(benchmark_df: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark_df.select(
        col("item_id").cast("string"), tokenize_for_index(text_or_empty("text"))
    ).toDF("item_id", "words")
    starts = sequence(lit(1), greatest(lit(1), size("words") - window + 1))
    exploded_df = items_df.filter(size("words") > 0).select(
        "item_id", "words", explode(starts).alias("start")
    )
    return exploded_df.select(
        "item_id", F.slice("words", col("start"), window).alias("words")
    )


def _merge_match_spans(matches_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into ``spans``, with their word count as ``n_hit``."""
    longest_matches_df = matches_df.groupBy(*_DOCUMENT_KEYS, "start").agg(
        F.max("end").alias("end")
    )
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = longest_matches_df.withColumn("opens", col("start") > previous_max_end)
    with_span_id_df = flagged_df.withColumn("span", count_if("opens").over(doc_window))
    spans_df = with_span_id_df.groupBy(*_DOCUMENT_KEYS, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans_df.groupBy(*_DOCUMENT_KEYS).agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
    )

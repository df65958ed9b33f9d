"""Pipeline stages that wrap the operators. Each filters a DataFrame of documents and preserves all of its columns.

A document is identified by ``doc_id`` and ``text`` together. Rows that match on both are deduplicated, and every other
row is evaluated separately, even if its ID is null or duplicated. Empty input produces empty output.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from batchwell.llm import languages
from batchwell.llm.decontamination import find_contamination
from batchwell.llm.digest_index import DigestIndex, text_digest
from batchwell.llm.simhash import find_near_duplicate_groups
from batchwell.llm.texts import text_or_empty
from batchwell.scratch import materialize


def filter_known_languages(
    docs: DataFrame, min_score: float = languages.MIN_SCORE
) -> DataFrame:
    """Fit a language model on the rows with a ``lang`` label, and drop texts with no confidently detected language.

    Texts that are null, contain no letters or use a script the model was not trained on are also dropped. A
    document's own label is ignored when filtering it. If no rows are labeled, the model has no languages and only
    texts without letters are dropped.
    """
    model = languages.fit_language_model(docs)
    text = col("text")
    is_known_language = (
        languages.is_confident_detection(
            languages.detect_language(text, model), min_score
        )
        if model.languages
        else text.rlike(r"\pL")
    )
    unique_id_docs, ambiguous_id_docs = _split_by_id_uniqueness(docs, sha2("text", 256))
    return unique_id_docs.unionByName(ambiguous_id_docs).filter(is_known_language)


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Keep one document per text that is not already in the index. Null and blank texts are treated as identical."""
    digest = text_digest(text_or_empty("text"))
    unique_id_docs, ambiguous_id_docs = _split_by_id_uniqueness(docs, digest)
    dedup_results = index.add(unique_id_docs.unionByName(ambiguous_id_docs))
    duplicates = materialize(
        dedup_results.filter(~col("kept")).select(
            "doc_id", unhex("text_sha256").alias("digest")
        )
    )
    join_condition = ambiguous_id_docs["doc_id"].eqNullSafe(duplicates["doc_id"]) & (
        digest == duplicates["digest"]
    )
    return _exclude_documents(unique_id_docs, duplicates).unionByName(
        ambiguous_id_docs.join(duplicates, join_condition, "anti")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group. Texts with no words form a single group.

    Null IDs sort last, and ties on ID are broken in favor of the longest text.
    """
    keyed_docs = _with_unique_ids(docs)
    members = find_near_duplicate_groups(keyed_docs).join(
        keyed_docs.select("doc_id", "rank"), "doc_id"
    )
    canonical_ids = members.groupBy("component_id").agg(
        min_by("doc_id", "rank").alias("doc_id")
    )
    return _exclude_documents(
        keyed_docs, keyed_docs.select("doc_id").join(canonical_ids, "doc_id", "anti")
    ).select("row.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that contain verbatim benchmark text. Texts with no words are kept."""
    keyed_docs = _with_unique_ids(docs)
    return _exclude_documents(
        keyed_docs, find_contamination(keyed_docs, benchmark).filter("contaminated")
    ).select("row.*")


def _split_by_id_uniqueness(
    docs: DataFrame, digest: Column
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a unique non-null ``doc_id`` and the rest, deduplicated by ID and ``digest``.

    Deduplication keeps the longest text. Duplicate IDs are detected from the ID column alone, so as long as there are
    few of them, the text of the other rows is not shuffled.
    """
    non_null_id_docs = docs.filter(isnotnull("doc_id"))
    duplicate_ids = materialize(
        non_null_id_docs.groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .select("doc_id")
    )
    row = struct("*")
    ambiguous_id_docs = non_null_id_docs.join(
        duplicate_ids, non_null_id_docs["doc_id"] == duplicate_ids["doc_id"], "semi"
    )
    ambiguous_id_docs = ambiguous_id_docs.unionByName(docs.filter(isnull("doc_id")))
    rank = struct(F.length("text"), to_json(row))
    ranked = ambiguous_id_docs.select(
        "doc_id", digest.alias("digest"), row.alias("row"), rank.alias("rank")
    )
    deduplicated = (
        ranked.groupBy("doc_id", "digest")
        .agg(max_by("row", "rank").alias("row"))
        .select("row.*")
    )
    return _anti_join_ids(non_null_id_docs, duplicate_ids), deduplicated


def _with_unique_ids(docs: DataFrame) -> DataFrame:
    """Nest each document in a ``row`` struct, alongside its ``text``, a ``rank`` by ID and a unique ``doc_id``.

    Null or duplicate IDs are replaced with surrogate keys, regenerated with a new seed if any collides with a real ID.
    """
    doc_id = col("doc_id").cast("long")
    digest = sha2("text", 256)

    def nest_with_rank(df: DataFrame, length: Column, tiebreaker: Column) -> DataFrame:
        rank = struct(
            doc_id.isNull().alias("last"),
            doc_id.alias("id"),
            (-length).alias("brevity"),
            tiebreaker.alias("tie"),
        )
        return df.select(
            doc_id.alias("doc_id"), "text", rank.alias("rank"), struct("*").alias("row")
        )

    unique_id_docs, ambiguous_id_docs = _split_by_id_uniqueness(docs, digest)
    unique_id_docs, ambiguous_id_docs = nest_with_rank(
        unique_id_docs, lit(0), lit("")
    ), nest_with_rank(ambiguous_id_docs, F.length("text"), digest)
    numbered = materialize(
        ambiguous_id_docs.withColumn("doc_id", monotonically_increasing_id())
    )
    candidates = (
        numbered.withColumn("doc_id", xxhash64(lit(seed), "doc_id")) for seed in count()
    )
    return unique_id_docs.unionByName(
        next(
            candidate
            for candidate in candidates
            if unique_id_docs.join(candidate, "doc_id", "semi").count() == 0
        )
    )


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``, materializing the IDs first so Spark can use their actual size to avoid shuffling text."""
    return _anti_join_ids(docs, materialize(excluded.select("doc_id")))


def _anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "anti")

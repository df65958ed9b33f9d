"""Predefined corpus reports. Each takes a SparkSession and the directory containing the input tables."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from batchwell.llm import languages, packing, secret_scan, warc
from batchwell.llm.capture_index import build_capture_index
from batchwell.llm.decontamination import find_contamination
from batchwell.llm.digest_index import DigestIndex
from batchwell.llm.simhash import find_near_duplicate_groups
from batchwell.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from batchwell.scratch import create_scratch_folder

CRAWLED_AT = datetime(2024, 3, 10, 12, tzinfo=UTC)
URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, counts by kind and lowest guess cost.

    A span covers the full match, so the span of an assignment starts at the key name.
    """
    scanned = secret_scan.scan_secrets(read_corpus_table(spark, data_dir, "documents"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        end = secret["end"]
        kind_rank = array_position(lit(list(secret_scan.SECRET_KINDS)), kind)
        return struct(
            start, kind_rank, end, concat_ws(":", kind, start, end).alias("span")
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, to_sortable_span))["span"], ",")

    counts = {
        kind: size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in secret_scan.SECRET_KINDS
    }
    return scanned.select(
        "doc_id",
        *(counts[kind] for kind in secret_scan.PATTERN_KINDS),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        counts["credential"],
        array_min("secrets.guesses_log10").alias("least_guesses_log10"),
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and list each capture with its position in the merged index."""
    archives = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        create_scratch_folder(spark),
        CRAWLED_AT,
    )
    return build_capture_index(warc.read_archives(archives, with_payload=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    contamination = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from model training."""
    split_bucket = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", split_bucket.eqNullSafe(2)
    )
    model = languages.fit_language_model(docs.filter(~col("held_out")))
    return docs.select(
        "doc_id",
        "held_out",
        languages.detect_language(col("text"), model).alias("found"),
    ).select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        array_join("found.shares.lang", ",").alias("languages"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in the packed 2,048-token training sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return packing.pack_chunks(
        packing.chunk_documents(docs, get_default_tokenizer_path(), with_ids=False)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by URL rule or by its host's trust and distrust scores."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its connected component of near-duplicates."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all documents to a new digest index and report the canonical document retained for each."""
    return DigestIndex(spark, create_scratch_folder(spark)).add(
        read_corpus_table(spark, data_dir, "documents")
    )

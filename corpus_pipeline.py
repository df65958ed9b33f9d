"""Pipeline that turns raw documents into packed training sequences. Each stage reads the previous stage's output.

Usage: ``spark-submit corpus_pipeline.py DATA OUTPUT``, where ``DATA`` contains ``documents`` and ``benchmark``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from batchwell.llm import packing, stages
from batchwell.llm.digest_index import DigestIndex
from batchwell.llm.queries import get_default_tokenizer_path, read_corpus_table
from batchwell.scratch import materialize, release_materialized, create_scratch_folder
from batchwell.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or have no dominant known language."""
    return stages.filter_known_languages(docs)


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by lowest id."""
    return stages.drop_exact_duplicates(
        docs, DigestIndex(spark, create_scratch_folder(spark))
    )


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each connected component of documents within word-trigram SimHash Hamming distance 3."""
    return stages.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return stages.drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk documents and pack the chunks into 2,048-token sequences. A null text yields only the EOS token."""
    return packing.pack_chunks(
        packing.chunk_documents(docs, get_default_tokenizer_path(), with_ids=False)
    )


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, and return each chunk's sequence assignment."""
    return _run_stages(STAGES, spark, sf_dir)


def write_sequences(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Like :func:`run`, but keep the token ids and write one row per training sequence to a new directory."""
    chunks = packing.chunk_documents(
        _run_stages(STAGES[:-1], spark, data_dir), get_default_tokenizer_path()
    )
    packing.assemble_sequences(packing.pack_chunks(chunks)).write.parquet(output_dir)


def _run_stages(
    steps: list[tuple[str, Stage]], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet and then releasing the previous one."""
    docs = source_docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in steps:
        previous_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        if previous_docs is not source_docs:
            release_materialized(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("data", help="folder of input tables")
    parser.add_argument("output", help="new folder for the sequences")
    options = parser.parse_args()
    write_sequences(build_session("batchwell corpus"), options.data, options.output)

"""Main text extraction for web pages, removing boilerplate such as menus, notices, adverts, forms and comments.

A page is treated as a sequence of leaf blocks. A linear-chain conditional random field (CRF) scores each block by its
ancestors and text, and each adjacent pair by their labels. The highest-scoring label sequence selects the blocks to keep.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from batchwell.llm.block_features import extract_block_features
from batchwell.llm.crf import LinearChainCRF, fit_crf
from batchwell.llm.html_blocks import HtmlPage
from batchwell.llm.texts import limit_arrow_batch_size, text_or_empty

LABEL_ATTRIBUTE = "data-main"
MAX_TRAINING_SEQUENCES = 1000
MAX_BLOCKS_PER_SEQUENCE = 128


def fit_block_model(
    labelled_df: DataFrame, max_chains: int = MAX_TRAINING_SEQUENCES
) -> LinearChainCRF:
    """Train on pages whose ``html`` marks the article with ``data-main="1"``, and exclusions inside it with ``"0"``.

    Executors split the pages into sequences of at most ``MAX_BLOCKS_PER_SEQUENCE`` blocks. The CRF is fitted to a
    deterministic sample of up to ``max_chains`` sequences. Raises ``ValueError`` if the pages contain no text.
    """
    schema = "draw long, features array<string>, labels array<int>"
    sequences_df = labelled_df.select(
        text_or_empty("html").cast("binary").alias("html")
    ).mapInArrow(_build_training_batches, schema)
    sample = sequences_df.orderBy(*sequences_df.columns).limit(max_chains).collect()
    if not sample:
        raise ValueError("there are no labelled blocks to learn from")
    interned_names: dict[str, str] = {}
    features = [
        [
            [interned_names.setdefault(name, name) for name in block.split()]
            for block in row.features
        ]
        for row in sample
    ]
    return fit_crf(features, [row.labels for row in sample])


def extract_main_text(html: Column, model: LinearChainCRF) -> Column:
    """Return the article's blocks in page order, space-joined, with HTML entities decoded and whitespace collapsed.

    The whole page is parsed, even if it is long or malformed. Pages that are null, empty or have no article yield an
    empty string. Rows are processed independently, without a shuffle.
    """
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf("string")
    def extract_main_text_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_article_text(_parse_html(page), model) for page in pages],
            pa.string(),
        )

    return extract_main_text_udf(html.cast("binary"))


def _parse_html(html: pa.Scalar) -> HtmlPage:
    return HtmlPage((html.as_py() or b"").decode(errors="replace"))


def _extract_article_text(page: HtmlPage, model: LinearChainCRF) -> str:
    return " ".join(
        block.text
        for block, label in zip(page.blocks, model.decode(extract_block_features(page)))
        if label
    )


def _build_training_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "draw": pa.int64(),
            "features": pa.list_(pa.string()),
            "labels": pa.list_(pa.int32()),
        }
    )
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [
                sequence
                for html in batch["html"]
                for sequence in _iter_labelled_sequences(html)
            ],
            schema,
        )


def _iter_labelled_sequences(html: pa.Scalar) -> Iterator[dict]:
    page = _parse_html(html)
    element_labels = {None: "0"}
    for element in page.elements:
        element_labels[element] = element.attributes.get(
            LABEL_ATTRIBUTE, element_labels[element.parent]
        )
    labels = [int(element_labels[block.element] != "0") for block in page.blocks]
    features = [
        " ".join(sorted(feature_names))
        for feature_names in extract_block_features(page)
    ]
    checksum = zlib.crc32(html.as_py())
    for start in range(0, len(labels), MAX_BLOCKS_PER_SEQUENCE):
        block_slice = slice(start, start + MAX_BLOCKS_PER_SEQUENCE)
        yield {
            "draw": zlib.crc32(str(start).encode(), checksum),
            "features": features[block_slice],
            "labels": labels[block_slice],
        }

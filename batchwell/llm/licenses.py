"""Licence detection for source trees. A file declares a licence or inherits one from its nearest licensed directory.

Licence files and the notices in other files are matched to templates by cosine similarity of sparse TF-IDF vectors
over unigrams and bigrams. Only joins and aggregations are used, so no Python runs on the executors. Only the template
weights are broadcast, and notices are deduplicated so that each is scored once.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    get,
    isnotnull,
    lit,
    log,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    unhex,
    when,
    zip_with,
)

from batchwell.llm.texts import text_or_empty
from batchwell.operators.joins import left_join_lookup, join_on
from batchwell.scratch import materialize

MIN_SIMILARITY = 0.6
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying)(?:[-_][^/]*|\.(?:txt|md|rst|lesser|lib))?$"
_KEYWORD_PATTERN = (
    "licen[sc]|copyright|rights reserved|public domain|permission|redistribut|warrant"
)
# A notice is a run of lines containing a licence keyword, with at most three other lines between any two of them.
_KEYWORD_LINE_PATTERN = rf"(?=[^\n]*?(?:{_KEYWORD_PATTERN}))[^\n]*+"
_NOTICE_PATTERN = rf"(?dm)^{_KEYWORD_LINE_PATTERN}(?:(?:\n[^\n]*+){{0,3}}?\n{_KEYWORD_LINE_PATTERN})*+"
# Text that varies between notices of the same licence: the copyright holder and the phrase before the licence name.
_COPYRIGHT_HOLDER_PATTERN = r"(?dm)^[^\w\n]*+copyright[^\w\n]++(?:c\W++)?\d{4}.*?(?=$|all rights|licensed |released |spdx)"
_NOTICE_PREFIX_PATTERN = r"(?:this \w++ is )?(?:licen[sc]ed|released|distributed|published|available) under(?: the terms of)?"
_WORD_PATTERN = r"\d++(?:\.\d++)*+|\p{L}++"
_SENTENCE_END_PATTERN = r"[.!?;]\s|[|\n]"
_NEGATION_WORDS = ("not", "never", "longer")


def load_bundled_templates() -> list[tuple[str, str]]:
    """Return (SPDX id, text) pairs: standard notices and tags for common licences, plus the full text of several."""
    template_dir = Path(__file__).with_name("license_templates")
    notices = [
        tuple(line.split("\t"))
        for line in (template_dir / "notices.tsv")
        .read_text(encoding="utf-8")
        .splitlines()
    ]
    tags = [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in dict(notices)
    ]
    return (
        notices
        + tags
        + [
            (path.stem, path.read_text(encoding="utf-8"))
            for path in sorted(template_dir.glob("*.txt"))
        ]
    )


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence of each row of ``doc_id``, ``path`` and ``text``. Notices are matched anywhere in the text.

    Returns ``doc_id``, ``path``, the ``license`` and its ``similarity``, its ``origin`` (``license_file``, ``notice``
    or ``inherited``) and the ``evidence_path`` of the declaring file. The last four are null if no licence is found.

    The most similar template is selected, both per file and per directory; ties go to the id that sorts first. A
    licence file that is empty or matches no template yields ``NOASSERTION``, which blocks inheritance from parent
    directories. A null text declares no licence, a null path inherits none, and duplicate rows are preserved.
    """
    text = lower(text_or_empty("text"))
    is_license = text_or_empty("path").rlike(_LICENSE_FILE_PATTERN)
    passages = when(is_license, array(text)).otherwise(
        regexp_extract_all(text, lit(_NOTICE_PATTERN), 0)
    )
    file_passages_df = materialize(
        files_df.select(
            "doc_id",
            col("path").cast("string").alias("path"),
            monotonically_increasing_id().alias("row_no"),
            is_license.alias("is_license"),
            passages.alias("passages"),
        )
    )
    declared_df = materialize(
        _match_declared_licenses(
            file_passages_df,
            load_bundled_templates() if templates is None else templates,
            min_similarity,
        )
    )
    no_assertion = struct(lit(0.0).alias("rank"), lit("NOASSERTION").alias("license"))
    file_licenses_df = left_join_lookup(
        file_passages_df.drop("passages"), declared_df, ["row_no"]
    ).withColumns(
        {
            "own": coalesce("own", when(col("is_license"), no_assertion)).withField(
                "path", col("path")
            ),
            "directory": array_remove(
                split(regexp_extract("path", "(?s)^(.*)/", 1), "/"), ""
            ),
        }
    )
    effective_license = coalesce("own", "inherited")
    origin = when(col("is_license"), "license_file").when(isnotnull("own"), "notice")
    return left_join_lookup(
        file_licenses_df, _resolve_inherited_licenses(file_licenses_df), ["directory"]
    ).select(
        "doc_id",
        "path",
        effective_license["license"].alias("license"),
        F.abs(effective_license["rank"]).alias("similarity"),
        origin.when(isnotnull("inherited"), "inherited").alias("origin"),
        effective_license["path"].alias("evidence_path"),
    )


def compute_license_similarities(
    texts_df: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return, per ``key``, the ``similarity`` of its lower-case ``wording`` to every ``license`` that shares a term.

    Terms are weighted by inverse document frequency over the templates. Out-of-vocabulary terms get the highest
    weight, so unrelated text lowers the similarity. A licence with several templates appears once per template.
    """
    return _compute_cosine_similarities(texts_df, templates).select(
        "key", "template.license", "similarity"
    )


def _compute_cosine_similarities(
    texts_df: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Like :func:`compute_license_similarities`, but return the full key struct of each ``template``."""
    template_tf_df = materialize(
        _compute_term_frequencies(_build_template_df(texts_df.sparkSession, templates))
    )
    idf_df = template_tf_df.groupBy("term").agg(
        (log((1 + len(templates)) / (1 + count("*"))) + 1).alias("idf")
    )
    weight = (col("tf") * coalesce("idf", log(lit(1 + len(templates))) + 1)).alias(
        "weight"
    )
    norm = sqrt(F.sum(col("weight") ** 2)).alias("norm")

    template_weights_df = template_tf_df.join(broadcast(idf_df), "term").select(
        "key", "term", weight
    )
    unit_vectors_df = template_weights_df.join(
        broadcast(template_weights_df.groupBy("key").agg(norm)), "key"
    )
    unit_vectors_df = unit_vectors_df.select(
        col("key").alias("template"),
        "term",
        (col("weight") / col("norm")).alias("unit"),
    )
    text_terms_df = _compute_term_frequencies(texts_df).join(
        broadcast(idf_df), "term", "left"
    )
    text_vectors_df = materialize(text_terms_df.select("key", "term", weight))
    dot_products_df = text_vectors_df.join(broadcast(unit_vectors_df), "term").groupBy(
        "key", "template"
    )
    dot_products_df = dot_products_df.agg(
        F.sum(col("weight") * col("unit")).alias("product")
    )
    # Round so that floating-point summation order cannot break ties between equally similar templates.
    cosine = F.round(col("product") / col("norm"), 9).alias("similarity")
    return dot_products_df.join(text_vectors_df.groupBy("key").agg(norm), "key").select(
        "key", "template", cosine
    )


def _build_template_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    if not templates:
        raise ValueError("at least one template is needed")
    spdx_ids, texts = (array(*map(lit, column)) for column in zip(*templates))
    indexed_df = spark.range(0, 1, 1, 1).select(
        posexplode(texts).alias("number", "wording")
    )
    words = _words(regexp_replace(lower("wording"), _COPYRIGHT_HOLDER_PATTERN, ""))
    key = struct(
        "number", spdx_ids[col("number")].alias("license"), size(words).alias("size")
    )
    first_bigram = array_join(F.slice(words, 1, 2), " ")
    return indexed_df.select(
        key.alias("key"),
        lower("wording").alias("wording"),
        first_bigram.alias("opening"),
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(
        regexp_replace(text, _NOTICE_PREFIX_PATTERN, "licensed under"),
        lit(_WORD_PATTERN),
        0,
    )


def _compute_term_frequencies(texts_df: DataFrame) -> DataFrame:
    """Return the sublinear term frequency ``tf`` of each unigram and bigram per ``key``."""
    tokenized_df = texts_df.select(
        "key",
        _words(regexp_replace("wording", _COPYRIGHT_HOLDER_PATTERN, "")).alias("words"),
    )
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda word, next_word: concat(word, lit(" "), next_word)
    )
    terms_df = tokenized_df.select(
        "key", explode_outer(concat("words", bigrams)).alias("term")
    ).dropna(subset="term")
    return terms_df.groupBy("key", "term").agg((1 + log(count("*"))).alias("tf"))


def _match_declared_licenses(
    file_passages_df: DataFrame,
    templates: Sequence[tuple[str, str]],
    min_similarity: float,
) -> DataFrame:
    """Return the licence declared by each ``row_no`` as ``own``, a struct that sorts the best match first.

    A short notice may be embedded in other text, so each passage is matched in full, by line, and by sentence or word
    span, in that order of precedence.
    Many open-source notices include "all rights reserved", so that match is used only if there is no other.
    """
    passages_df = file_passages_df.select(
        "row_no", explode("passages").alias("passage")
    )
    lines = regexp_extract_all("passage", lit(f"(?dm)^{_KEYWORD_LINE_PATTERN}"), 0)
    sentences = F.filter(
        split(array_join("lines", "\n"), _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(_KEYWORD_PATTERN),
    )
    passage_and_lines = array_distinct(array_prepend("lines", col("passage")))
    segments_df = passages_df.withColumn("lines", lines).select(
        "row_no", passage_and_lines.alias("wider"), sentences.alias("sentences")
    )
    exploded_segments = posexplode(array_union("wider", "sentences")).alias(
        "place", "wording"
    )
    level = (
        when(col("place") == 0, 0)
        .when(col("place") < col("first_sentence"), 1)
        .otherwise(2)
    )
    candidates_df = segments_df.withColumn("first_sentence", size("wider")).select(
        "row_no", "first_sentence", exploded_segments
    )
    candidates_df = candidates_df.select(
        "row_no", "wording", level.alias("level"), lit(0).alias("size")
    )
    spans_df = materialize(_extract_candidate_spans(passages_df, templates))
    candidates_df = candidates_df.unionByName(spans_df.withColumn("level", lit(2)))
    candidates_df = candidates_df.withColumn(
        "key", struct(unhex(sha2("wording", 256)).alias("digest"), "size")
    )
    scored_df = _compute_cosine_similarities(
        candidates_df.select("key", "wording").distinct(), templates
    )
    # Match spans only to templates of equal length: a truncated span may lack the words that distinguish two licences.
    scored_df = scored_df.filter(
        (col("key.size") == 0) | (col("key.size") == col("template.size"))
    )
    ranked_match = struct(
        (-col("similarity")).alias("rank"), col("template.license").alias("license")
    )
    best_matches_df = (
        scored_df.filter(col("similarity") >= min_similarity)
        .groupBy("key")
        .agg(F.min(ranked_match).alias("own"))
    )
    matched_df = join_on(candidates_df.drop("wording"), best_matches_df, ["key"])
    precedence = struct(col("own.license") == ALL_RIGHTS_RESERVED, "level", "own")
    return matched_df.groupBy("row_no").agg(F.min(precedence)["own"].alias("own"))


def _extract_candidate_spans(
    passages_df: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Extract a ``wording`` of a template's ``size`` wherever its first bigram occurs and does not follow a negation."""
    prefixes_df = (
        _build_template_df(passages_df.sparkSession, templates)
        .select("opening", "key.size")
        .distinct()
    )
    first_bigrams = [
        row.opening for row in prefixes_df.select("opening").distinct().collect()
    ]

    def bigram_at(start: Column) -> Column:
        return concat_ws(" ", get("words", start), get("words", start + 1))

    def is_span_start(start: Column) -> Column:
        is_negated = coalesce(get("words", start - 1), lit("")).isin(*_NEGATION_WORDS)
        return bigram_at(start).isin(first_bigrams) & ~is_negated

    tokenized_df = passages_df.select("row_no", _words(col("passage")).alias("words"))
    tokenized_df = tokenized_df.withColumn(
        "starts", F.filter(sequence(lit(0), size("words")), is_span_start)
    )
    starts_df = tokenized_df.select(
        "row_no", "words", explode_outer("starts").alias("start")
    ).dropna(subset="start")
    spans_df = starts_df.join(
        broadcast(prefixes_df), bigram_at(col("start")) == col("opening")
    )
    span = F.slice("words", col("start") + 1, col("size"))
    return spans_df.select("row_no", array_join(span, " ").alias("wording"), "size")


def _resolve_inherited_licenses(file_licenses_df: DataFrame) -> DataFrame:
    """Return the licence each ``directory`` has ``inherited`` from the nearest licence file in it or an ancestor."""
    declared_df = (
        file_licenses_df.filter("is_license")
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.min("own").alias("own"))
    )
    directories_df = file_licenses_df.select("directory").dropna().distinct()
    ancestors_df = directories_df.select(
        "directory", explode(sequence(lit(0), size("directory"))).alias("depth")
    )
    ancestors_df = ancestors_df.withColumn(
        "ancestor", F.slice("directory", 1, col("depth"))
    )
    ancestor_licenses_df = join_on(ancestors_df, declared_df, ["ancestor"])
    return ancestor_licenses_df.groupBy("directory").agg(
        max_by("own", "depth").alias("inherited")
    )

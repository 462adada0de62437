"""License scanning by diagonal voting, based on FASTA sequence alignment (Pearson and Lipman, 1988).

Every word k-gram of a document is joined by hash to its occurrences in the templates. Each match
votes for a diagonal: its position in the document minus its offset in the template. An exact copy
of a template puts all its votes on one diagonal, while insertions and deletions shift later votes
to a neighbouring one. The diagonals around each peak are therefore merged, and the span they cover
is verified by its word-level edit distance to the template.

Documents are read once, and only their matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.llm.corpus import WHOLE_DOCUMENT, explode_word_positions
from cupel.llm.license_templates import TEMPLATES, Template
from cupel.llm.text import plain_words, window_hash, window_starts, window_text
from cupel.session import create_local_dataframe
from cupel.sources.scratch import materialize

# Template k-grams are broadcast. This limit allows for several hundred full license texts.
MAX_TEMPLATE_CHARS = 4_000_000

# Spark's levenshtein compares characters, so each word is encoded as one character, starting at this code point.
_FIRST_CODE_POINT = 0x10000
_UNKNOWN_WORD_SYMBOL = "?"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    max_shift: int = 6,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the verified license ``spans``, in text order, for each row of ``docs``.

    A span has ``start`` and ``end`` (zero-based normalized word offsets, end exclusive), the ``template``
    name, its ``label`` and the ``similarity``. Diagonals within ``max_shift`` words of a peak are merged
    with it. Span words outside every matching k-gram count as edits, so similarity may be underestimated.
    Exact-match templates are reported at every occurrence, including overlapping ones.

    Null and empty texts have no words and no spans. Duplicate rows and rows with null or duplicate ids
    are each scanned in full. Other columns are ignored, and empty input produces an empty result.
    """
    catalog = _build_template_catalog(docs.sparkSession, templates, ngram_size)
    matches = materialize(_match_ngrams(docs, catalog, ngram_size))
    is_doc_row = F.col("position") == WHOLE_DOCUMENT

    diagonals = (
        matches.filter(~is_doc_row)
        .groupBy(
            "doc", "template", (F.col("position") - F.col("offset")).alias("diagonal")
        )
        .agg(F.collect_set(F.struct("position", "offset")).alias("votes"))
    )
    candidates = _merge_neighbour_votes(diagonals, max_shift).join(
        F.broadcast(catalog.drop("words")), "template"
    )
    span = F.struct("start", "end", "template", "label", "similarity")
    doc_spans = (
        _verify_candidates(candidates, ngram_size)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(span)).alias("spans"))
    )
    rows = (
        matches.filter(is_doc_row)
        .select("doc", "n_words")
        .join(doc_spans, "doc", "left")
    )
    return rows.select(
        "doc.doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Validate the templates and return them with their ``words`` and ``letters`` (one character per word)."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Templates may hold {MAX_TEMPLATE_CHARS} characters in all; scan for them in parts"
        )
    if len({template.name for template in templates}) < len(templates):
        raise ValueError("Templates need distinct names")
    rows = [asdict(template) for template in templates]
    tokenized = create_local_dataframe(
        spark, rows, "name string, label string, text string, min_similarity double"
    ).select(
        F.col("name").alias("template"),
        "label",
        "min_similarity",
        plain_words(F.col("text")).alias("words"),
    )
    if too_short := tokenized.filter(F.size("words") < ngram_size).first():
        raise ValueError(
            f"Template '{too_short.template}' has fewer than {ngram_size} words"
        )

    def encode_word(word: Column) -> Column:
        code_point = F.array_position("words", word) + _FIRST_CODE_POINT
        return F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")

    return tokenized.withColumn(
        "letters", F.array_join(F.transform("words", encode_word), "")
    )


def _match_ngrams(docs: DataFrame, catalog: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per document, plus one per match between a ``position`` and an ``offset`` in a ``template``."""
    words = F.col("words")
    position = F.col("position")
    offset = F.col("offset")
    template_ngrams = catalog.withColumn(
        "offset", F.explode(window_starts(words, ngram_size))
    ).select(
        "template",
        "offset",
        window_hash(words, offset, ngram_size).alias("hash"),
        window_text(words, offset, ngram_size).alias("gram"),
    )
    rolling_hash = F.when(
        position.between(0, F.size(words) - ngram_size),
        window_hash(words, position, ngram_size),
    )
    is_match = F.when(
        F.isnotnull("gram"), window_text(words, position, ngram_size) == F.col("gram")
    )
    return (
        explode_word_positions(docs)
        .join(F.broadcast(template_ngrams), rolling_hash == F.col("hash"), "left")
        .filter((position == WHOLE_DOCUMENT) | is_match)
        .select(
            "doc",
            F.size(words).cast("bigint").alias("n_words"),
            "position",
            "template",
            "offset",
        )
    )


def _merge_neighbour_votes(diagonals: DataFrame, max_shift: int) -> DataFrame:
    """Add ``merged_votes``, the votes of all diagonals within ``max_shift``, to each local peak in vote count."""
    neighbour_window = (
        Window.partitionBy("doc", "template")
        .orderBy("diagonal")
        .rangeBetween(-max_shift, max_shift)
    )
    is_peak = F.size("votes") == F.max(F.size("votes")).over(neighbour_window)
    return diagonals.withColumn(
        "merged_votes",
        F.when(is_peak, F.flatten(F.collect_list("votes").over(neighbour_window))),
    )


def _verify_candidates(candidates: DataFrame, ngram_size: int) -> DataFrame:
    """Reconstruct each span with enough votes from its k-grams, and keep those that meet ``min_similarity``."""
    effective_votes = F.when(F.col("min_similarity") >= 1, F.col("votes")).otherwise(
        F.col("merged_votes")
    )
    eligible = candidates.filter(
        F.size(effective_votes) * ngram_size / F.length("letters")
        >= F.col("min_similarity")
    )
    spans = eligible.withColumn("votes", F.sort_array(effective_votes)).withColumns(
        {
            "start": F.array_min("votes.position"),
            "end": F.array_max("votes.position") + ngram_size,
        }
    )

    def append_ngram(acc: Column, vote: Column) -> Column:
        prefix = F.rpad(acc, vote["position"] - F.col("start"), _UNKNOWN_WORD_SYMBOL)
        return F.concat(prefix, F.substring("letters", vote["offset"] + 1, ngram_size))

    max_length = F.greatest(F.length("letters"), F.col("end") - F.col("start"))
    edit_distance = F.levenshtein(
        F.aggregate("votes", F.lit(""), append_ngram), "letters"
    )
    return spans.withColumn(
        "similarity", (max_length - edit_distance) / max_length
    ).filter("similarity >= min_similarity")

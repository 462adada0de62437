"""Benchmark decontamination: detect and remove benchmark passages in training documents.

The hashes of all benchmark word windows (n-grams) are broadcast, and every document window is
looked up in them during the scan. Only matching windows are emitted. They are then verified
against the window text, so a hash collision never causes a false positive.

Texts are compared as normalized words: A-Z lower-cased, ASCII punctuation and whitespace ignored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.llm.corpus import (
    WHOLE_DOCUMENT,
    document_key,
    exclude_documents,
    explode_word_positions,
)
from cupel.llm.text import (
    PLAIN_CHARACTERS,
    PLAIN_WORD_PATTERN,
    let,
    plain_words,
    window_hash,
    window_text,
)
from cupel.operators.skew import skew_join
from cupel.sources.scratch import materialize, materialize_with_count

WINDOW_WORDS = 10
# About 100 MB as a hash table.
MAX_BROADCAST_HASHES = 2_000_000

# Matches the punctuation and whitespace between two words.
_SEPARATOR_PATTERN = f"[^{PLAIN_CHARACTERS}]*"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text``. A window is ``window_words`` consecutive words of
    an item, or the whole item if it is shorter. A word is a hit if a matching window covers it.
    ``spans`` lists the contiguous ranges of hits (``start`` zero-based, ``end`` exclusive), and
    ``item_ids`` the sorted, distinct ids of the matched items. A benchmark with more than
    ``max_broadcast_hashes`` windows is broadcast in chunks, each costing one scan of the documents.

    Null and empty texts have no words, so such documents are clean and such items match nothing.
    An item with a null id still produces hits but is not listed. Duplicate rows and rows with null or
    duplicate ids are each evaluated on their own full text. Other columns are ignored. With an empty
    benchmark all documents are clean, and empty ``docs`` produces an empty result.
    """
    word_counts, hits = _scan_for_hits(
        docs, benchmark, window_words, max_broadcast_hashes
    )
    return word_counts.join(_merge_hits_into_spans(hits), "doc", "left").select(
        "doc.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a hit, preserving all columns."""
    _, hits = _scan_for_hits(docs, benchmark, window_words, MAX_BROADCAST_HASHES)
    return exclude_documents(docs, materialize(hits.select("doc").distinct()))


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from ``text``, preserving all rows and columns.

    Each span is removed along with its trailing punctuation and whitespace. The remaining text is
    unchanged, and null text stays null. Words that become adjacent after a removal are not rescanned.
    """
    _, hits = _scan_for_hits(docs, benchmark, window_words, MAX_BROADCAST_HASHES)
    spans = materialize(_merge_hits_into_spans(hits).select("doc", "spans"))
    rows = docs.select(document_key().alias("doc"), F.struct("*").alias("row")).join(
        spans, "doc", "left"
    )
    text = F.col("row.text")
    cleaned_text = F.when(F.isnull("spans"), text).otherwise(
        _remove_spans(text, F.col("spans"))
    )
    return rows.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _scan_for_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_hashes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``n_words``, and the verified hits with ``position``, ``length`` and ``item_ids``."""
    items = materialize(
        benchmark.select("item_id", plain_words(F.col("text")).alias("words"))
    ).filter("size(words) > 0")
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
    lengths = items.agg(F.sort_array(F.collect_set("length"))).first()[0] or [
        window_words
    ]
    windows, window_count = materialize_with_count(
        _build_benchmark_windows(items, lengths)
    )
    num_chunks = max(1, math.ceil(window_count / max_hashes))
    hashes = windows.select("hash").distinct()
    scans = [
        materialize(
            _probe_hashes(docs, hashes.filter(F.pmod("hash", num_chunks) == i), lengths)
        )
        for i in range(num_chunks)
    ]

    is_doc_row = F.col("position") == WHOLE_DOCUMENT
    candidates = reduce(DataFrame.union, scans).filter(~is_doc_row).drop("n_words")
    hits = skew_join(
        candidates,
        windows.select("window", "item_ids"),
        "window",
        right_may_be_hot=False,
    )
    return scans[0].filter(is_doc_row).select("doc", "n_words"), hits


def _build_benchmark_windows(items: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return each distinct ``window`` with its ``hash`` and the ``item_ids`` that contain it."""
    positions = items.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
    )
    windows = _with_hashes(positions, lengths).groupBy(
        _current_window_text().alias("window"), _window_hash(lengths).alias("hash")
    )
    return windows.agg(F.collect_set("item_id").alias("item_ids"))


def _with_hashes(positions: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Add a hash column for each of the ascending ``lengths``. Hashes are chained, so a word is hashed only once."""
    prefix_hash_cols = []
    for prev_length, length in pairwise([0, *lengths]):
        suffix_hash = window_hash(
            F.col("words"), F.col("position") + prev_length, length - prev_length
        )
        positions = positions.withColumn(
            f"hash_{length}", F.xxhash64(*prefix_hash_cols, suffix_hash)
        )
        prefix_hash_cols = [f"hash_{length}"]
    return positions


def _window_hash(lengths: Sequence[int]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("length") == length, F.col(f"hash_{length}"))
            for length in lengths
        )
    )


def _current_window_text() -> Column:
    return window_text(F.col("words"), F.col("position"), F.col("length"))


def _probe_hashes(
    docs: DataFrame, hashes: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Return one row per document, plus one per window whose hash is in ``hashes``."""
    in_bounds = F.col("position").between(0, F.size("words") - F.col("length"))
    is_doc_row = (F.col("position") == WHOLE_DOCUMENT) & (F.col("length") == lengths[0])
    return (
        _with_hashes(explode_word_positions(docs), lengths)
        .withColumn("length", F.explode(F.lit(list(lengths))))
        .join(
            F.broadcast(hashes),
            F.when(in_bounds, _window_hash(lengths)) == F.col("hash"),
            "left",
        )
        .filter(is_doc_row | F.isnotnull("hash"))
        .select(
            "doc",
            F.size("words").cast("bigint").alias("n_words"),
            "position",
            "length",
            F.when(in_bounds, _current_window_text()).alias("window"),
        )
    )


def _merge_hits_into_spans(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent hits into spans."""
    item_ids = F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids")
    longest_hits = hits.groupBy("doc", "position").agg(
        F.max(F.col("position") + F.col("length")).alias("end"), item_ids
    )
    doc_window = Window.partitionBy("doc").orderBy("position")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        longest_hits.withColumn("after_gap", F.col("position") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(doc_window))
        .groupBy("doc", "span")
        .agg(F.min("position").alias("start"), F.max("end").alias("end"), item_ids)
    )
    return spans.groupBy("doc").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sort_array(item_ids).alias("item_ids"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def drop_spans(tokens: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(tokens))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
            )
        )

    prefix = F.regexp_extract(text, rf"\A{_SEPARATOR_PATTERN}", 0)
    return F.concat_ws(
        "",
        prefix,
        let(
            F.regexp_extract_all(
                text, F.lit(PLAIN_WORD_PATTERN + _SEPARATOR_PATTERN), 0
            ),
            drop_spans,
        ),
    )

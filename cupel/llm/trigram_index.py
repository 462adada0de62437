"""An inverted index from trigrams to documents, partitioned by document.

Each index row is a segment of up to 64 ``documents`` and their ``postings``, which map each trigram
to a bitmap of the documents that contain it. Intersecting postings is then a bitwise AND.
Segments store their own texts, so building and searching need no shuffle and frequent trigrams
do not become hot keys. The index is a plain DataFrame that can be persisted and reused.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.batches import byte_windows, lists, text_bytes, split_text_batches
from cupel.llm.text import empty_if_null
from cupel.llm.trigram_query import AllOf, Query

_SCHEMA = "documents array<struct<doc_id: bigint, text: string>>, postings map<int, bigint>, has_all_trigrams boolean"
_SEGMENT_DOCUMENTS = 64
_SEGMENT_BYTES = 1 << 20
_ALL_DOCUMENTS, _NO_DOCUMENTS = -1, 0


def build_index(
    docs: DataFrame, trigrams: Collection[bytes] | None = None
) -> DataFrame:
    """Index all trigrams in the texts, or only the given ``trigrams``. Null text is indexed as empty.

    Queries that use an unindexed trigram still find every match, but are less selective.
    """
    selected_keys = (
        None
        if trigrams is None
        else np.array(sorted(map(int.from_bytes, set(trigrams))), np.int64)
    )

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_selected = np.full(1 << 24, selected_keys is None)
        if selected_keys is not None:
            is_selected[selected_keys] = True
        for batch in split_text_batches(batches, _SEGMENT_BYTES, _SEGMENT_DOCUMENTS):
            occurrences, doc_indices = _find_trigram_occurrences(
                batch["text"], is_selected
            )
            keys = np.unique(occurrences) if selected_keys is None else selected_keys
            bitmaps = np.zeros(len(keys), np.int64)
            np.bitwise_or.at(
                bitmaps,
                np.searchsorted(keys, occurrences),
                np.left_shift(1, doc_indices),
            )
            yield pa.record_batch(
                {
                    "documents": lists(
                        np.array([0, batch.num_rows]), batch.to_struct_array()
                    ),
                    "postings": pa.MapArray.from_arrays(
                        [0, len(keys)], keys.astype(np.int32), bitmaps
                    ),
                    "has_all_trigrams": [selected_keys is None],
                }
            )

    return docs.select(
        F.col("doc_id").cast("bigint"), empty_if_null("text").alias("text")
    ).mapInArrow(build_segments, _SCHEMA)


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return every document's ``doc_id``, ``text`` and ``candidate_for`` (the indices of the queries it satisfies)."""
    segments = index.select(
        F.array(*map(_query_bitmap, queries)).cast("array<bigint>").alias("bitmaps"),
        "documents",
    )
    documents = segments.select(
        "bitmaps", F.posexplode("documents").alias("slot", "document")
    )
    matched_queries = F.transform(
        "bitmaps",
        lambda bitmap, query: F.when(F.bit_get(bitmap, F.col("slot")) == 1, query),
    )
    return documents.select(
        "document.*", F.array_compact(matched_queries).alias("candidate_for")
    )


def _find_trigram_occurrences(
    texts: pa.Array, is_selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return occurrences of the selected trigrams and their text indices, excluding any that cross a text boundary."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    trigrams = byte_windows(data, 3)
    end_positions = np.flatnonzero(is_selected[trigrams])
    doc_indices = np.searchsorted(offsets, end_positions, side="right") - 1
    is_within_doc = end_positions - 2 >= offsets[doc_indices]
    return trigrams[end_positions[is_within_doc]], doc_indices[is_within_doc]


def _query_bitmap(query: Query) -> Column:
    """Return a bitmap of the documents in a segment that satisfy the query."""
    if isinstance(query, bytes):
        default_bitmap = F.when(F.col("has_all_trigrams"), _NO_DOCUMENTS).otherwise(
            _ALL_DOCUMENTS
        )
        return F.coalesce(F.col("postings")[int.from_bytes(query)], default_bitmap)
    bitmaps = map(_query_bitmap, query.parts)
    if isinstance(query, AllOf):
        return reduce(
            lambda acc, bitmap: acc.bitwiseAND(bitmap), bitmaps, F.lit(_ALL_DOCUMENTS)
        )
    return reduce(
        lambda acc, bitmap: acc.bitwiseOR(bitmap), bitmaps, F.lit(_NO_DOCUMENTS)
    )

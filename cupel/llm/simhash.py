"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before
comparison, so exact duplicates share a single search key. The trie self-join in
:mod:`cupel.llm.hamming` links similar fingerprints, and each connected component forms a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cupel.llm.batches import split_text_batches
from cupel.llm.corpus import deduplicate_by_key, document_key
from cupel.llm.hamming import BITS, find_spanning_edges
from cupel.llm.text import empty_if_null
from cupel.operators.graph import connected_components
from cupel.operators.skew import skew_join
from cupel.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Matches the seed of Spark's ``xxhash64``, so shingle hashes can be reproduced in SQL.
HASH_SEED = 42

_SLICE_BYTES = 8 << 20
# The largest batch that cannot overflow the 16-bit counters.
_HASHES_PER_BATCH = (1 << 16) - 1


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the document key ``doc`` and the SimHash ``fingerprint`` for each row.

    A fingerprint bit is set if it is set in the XXH64 hashes of more than half of the shingles.
    Shingles are n-grams of whitespace-delimited words with A-Z lowercased, and duplicates are counted.
    A text shorter than ``shingle_words`` is a single shingle. Null and blank texts have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            fingerprints = [
                _majority_bits(_hash_shingles(text.as_py(), shingle_words))
                for text in batch["text"]
            ]
            yield pa.record_batch(
                {"doc": batch["doc"], "fingerprint": pa.array(fingerprints, pa.int64())}
            )

    texts = docs.select(
        document_key().alias("doc"), empty_if_null("text").cast("binary").alias("text")
    )
    return texts.mapInArrow(
        fingerprint_partition, f"doc {texts.dtypes[0][1]}, fingerprint bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the group) for each row of ``docs``.

    Fingerprints within a Hamming distance of ``max_distance`` are linked, and each connected
    component forms a group.

    Long texts are not truncated. Null and empty texts have fingerprint 0, which is matched like any other.
    Duplicate rows share a group, but rows with the same id and different texts might not. ``component_id``
    is null only if every id in the group is null. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    grouped = skew_join(
        fingerprints,
        _select_canonical_documents(fingerprints, max_distance),
        "fingerprint",
        right_may_be_hot=False,
    )
    return grouped.select(
        "doc.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row with the smallest id from each group of :func:`find_near_duplicate_groups`."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    canonical_keys = (
        _select_canonical_documents(fingerprints, max_distance)
        .select(F.col("keeper").alias("doc"))
        .distinct()
    )
    return (
        deduplicate_by_key(docs, document_key())
        .join(canonical_keys, "doc")
        .select("row.*")
    )


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Hash each shingle. Uses bytes rather than str so ``lower`` and ``split`` only act on A-Z and ASCII whitespace."""
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)


def _majority_bits(hashes: np.ndarray) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _select_canonical_documents(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``keeper``, the smallest document key in its group (null ids last)."""
    sort_key = F.struct(F.isnull("doc.doc_id").alias("lacks_id"), "doc")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance)
    )
    labelled = materialize(
        distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "first", "component"
        )
    )
    isolated = labelled.filter("component IS NULL")
    connected = labelled.filter("component IS NOT NULL")
    canonical_docs = connected.groupBy("component").agg(F.min("first").alias("first"))
    merged = skew_join(
        connected.drop("first"), canonical_docs, "component", right_may_be_hot=False
    )
    return isolated.unionByName(merged).select(
        "fingerprint", F.col("first.doc").alias("keeper")
    )

"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cupel.llm import queries
from cupel.llm.hamming import find_spanning_edges
from cupel.llm.simhash import drop_near_duplicates, compute_fingerprints
from tests.llm.support import (
    documents,
    lower,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_dataframe


def simhash(text: str | None) -> int:
    words = split_on_whitespace(lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    bits = np.array(fingerprints, np.uint64)
    return [
        (fingerprints[i], fingerprints[j])
        for i, j in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
        if i < j
    ]


def find_connected_components(
    fingerprints: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in fingerprints}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in fingerprints}


def test_assigns_fingerprint_and_min_doc_id_of_component(spark, corpus):
    doc_fingerprints = [
        (doc_id, simhash(text)) for doc_id, text, *_ in corpus.documents
    ]
    distinct_fingerprints = sorted({fingerprint for _, fingerprint in doc_fingerprints})
    components = find_connected_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints, 4)
    )
    expected = []
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if components[other_fingerprint] == components[fingerprint]
            and other_id is not None
        ]
        expected.append((doc_id, f"{fingerprint:016x}", min(member_ids, default=None)))
    assert to_multiset(queries.simhash_groups(spark, corpus.folder)) == to_multiset(
        expected
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    texts = {
        " One\tTWO\x0b\nthree ": "one two three",
        "Ä\x1cB\u00a0C\x85 😀": "Ä\x1cb\u00a0c\x85 😀",
        "a": "a",
    }
    expected = documents(spark, texts.values()).select("doc_id", F.xxhash64("text"))
    assert to_multiset(
        compute_fingerprints(documents(spark, texts), 3).select(
            "doc.doc_id", "fingerprint"
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("distance", "max_pair_keys"),
    [(0, 5000), (1, 5000), (4, 5000), (4, 150), (9, 5000)],
)
def test_trie_join_components_match_brute_force(spark, distance, max_pair_keys):
    rng = random.Random(distance)

    def flip_random_bits(bits: int, count: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    base_fingerprints = [
        0,
        2**64 - 1,
        2**63,
        *(rng.getrandbits(64) for _ in range(800)),
    ]
    boundary_cases = [
        flip_random_bits(bits, distance + i % 2)
        for i, bits in enumerate(base_fingerprints)
    ]
    dense_cluster = [
        flip_random_bits(base_fingerprints[3], rng.randrange(6)) for _ in range(600)
    ]
    fingerprints = sorted({*base_fingerprints, *boundary_cases, *dense_cluster})
    signed_df = create_dataframe(
        spark,
        "fingerprint bigint",
        [(bits - (bits >> 63 << 64),) for bits in fingerprints],
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_spanning_edges(signed_df, distance, max_pair_keys).collect()
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    assert len(edges) < 10 * len(fingerprints)


def test_deduplication_keeps_one_row_per_group(spark, like_a_cluster):
    long_text = generate_text(0, 3000)
    texts = [
        long_text + " more",
        long_text,
        long_text.upper(),
        generate_text(1, 50),
        None,
        "",
        *[generate_text(2, 30)] * 50,
    ]
    assert (
        0
        < (
            simhash(long_text) ^ simhash(long_text + " " + generate_text(3, 20))
        ).bit_count()
        <= 4
    )
    docs = with_conflicting_columns(
        documents(spark, [*texts, long_text + " " + generate_text(3, 20)])
    )
    assert to_multiset(drop_near_duplicates(docs.union(docs))) == to_multiset(
        docs.filter("doc_id IN (0, 3, 4, 6)")
    )

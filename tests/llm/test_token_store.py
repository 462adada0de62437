"""Test stored token IDs against whole-text tokenization, and check the ORC file layout."""

from __future__ import annotations

import os
import random
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from cupel.llm import queries
from cupel.llm.token_store import OrcLayout, read_tokens, write_tokens
from cupel.llm.tokenizing import encode_texts
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import to_multiset, create_dataframe


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_whole_text_encoding(vocabulary):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    )
    fragments = [
        *"   \n\n\n\t\r..,,''-1aZsé語😀\u00a0\u2003\u3000\u0085\x1c\x00",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    rng, cache = random.Random(0), []
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    for batch in (
        pa.array(texts),
        pa.array(texts, pa.large_string()).slice(5, 900),
        pa.array(["", ""]),
    ):
        expected = [encode_text(tokenizer, text) for text in batch.to_pylist()]
        assert encode_texts(tokenizer, batch, 2, cache).to_pylist() == expected


def test_store_contains_all_rows_sorted_by_doc_id(spark, corpus, like_a_cluster):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    encoded_docs = [
        (doc_id, encode_text(tokenizer, text)) for doc_id, text, *_ in corpus.documents
    ]
    expected = [
        (
            doc_id,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for doc_id, token_ids in encoded_docs
    ]
    rows = sorted(
        queries.token_store_listing(spark, corpus.folder).collect(),
        key=lambda row: row.start,
    )
    assert to_multiset(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in rows
    ) == to_multiset(expected)
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))


def count_scanned_rows(df) -> int:
    """Run the query and return the number of rows the ORC reader emitted before Spark's own filter."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_lookups_are_pruned_and_stripes_are_read_in_parallel(spark, settings, tmp_path):
    path = str(tmp_path / "store")
    rows = [(2 * i, generate_text(i, 40)) for i in range(3000)]
    docs = with_conflicting_columns(
        create_dataframe(spark, "doc_id bigint, text string", rows)
    )
    settings("spark.sql.shuffle.partitions", "1")
    write_tokens(
        docs,
        path,
        queries.tokenizer_file(),
        2,
        OrcLayout(stripe_bytes=64 << 10, row_group_rows=1000),
    )
    (file,) = (tmp_path / "store" / "tokens").glob("*.orc")
    orc_file = orc.ORCFile(file)
    assert (orc_file.nstripes, orc_file.row_index_stride, orc_file.file_version) == (
        3,
        1000,
        "0.12",
    )

    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.files.maxPartitionBytes", str(file.stat().st_size // 6))
    tokens_df = read_tokens(spark, path)
    assert tokens_df.selectExpr("spark_partition_id()").distinct().count() == 3
    lookup_df = tokens_df.filter("doc_id = 3000")
    assert lookup_df.first().token_ids == encode_text(
        Tokenizer.from_file(queries.tokenizer_file()), rows[1500][1]
    )
    assert count_scanned_rows(lookup_df) == 1000
    assert (
        count_scanned_rows(tokens_df.filter("doc_id = 3001")) == 0
    ), "only a Bloom filter rules out an id inside the range"

    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(docs, path, queries.tokenizer_file(), 2)

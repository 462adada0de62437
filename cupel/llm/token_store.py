"""ORC storage for token ids, sorted by document id.

ORC stores the ids with integer run-length encoding, in stripes that tasks read in parallel. The
row index holds min/max statistics and a Bloom filter on ``doc_id`` for every thousand rows, so
lookups can skip files, stripes and row groups using only metadata.

A store is a directory containing ``tokens``, with one file per shard, and ``shards``, with each shard's
start offset in the global token stream. ``shards`` is written last, so its presence marks a complete store.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cupel.llm.batches import split_text_batches
from cupel.llm.text import empty_if_null
from cupel.llm.tokenizing import encode_texts
from cupel.session import create_local_dataframe

_ENCODED_SCHEMA = "doc_id bigint, offset bigint, n_tokens bigint, token_ids array<int>"
_TOKENS_SCHEMA = f"{_ENCODED_SCHEMA}, shard int"
_SHARDS_SCHEMA = "shard int, shard_start bigint"
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class OrcLayout:
    """ORC layout settings. The minimum read unit is a stripe for a task and a row group for a lookup."""

    stripe_bytes: int = 32 << 20
    row_group_rows: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            # Format 0.12 enables RLE v2, and the COMPRESSION strategy packs values to exact bit widths.
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "COMPRESSION",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(self.row_group_rows),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.row_group_rows),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: OrcLayout | None = None,
) -> None:
    """Tokenize every text, append ``end_id``, and write a new store in ascending ``doc_id`` order.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and is only needed on the driver. No special
    tokens are added, and texts are never truncated or padded.

    Null or empty text is encoded as just ``end_id``. Every row is stored, including duplicates. Null ids
    sort first, and rows with the same id are ordered by text hash. Other columns are ignored. Empty
    input produces an empty store, and an existing store is never overwritten.
    """
    spark = docs.sparkSession
    sort_keys = ("doc_id", F.xxhash64("text"))
    # Salt with the source partition id so that range boundaries can split large groups of identical rows.
    sorted_docs = (
        docs.select(F.col("doc_id").cast("bigint"), empty_if_null("text").alias("text"))
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
    )
    shards = _encode_documents(
        sorted_docs.drop("origin"), tokenizer_file, end_id
    ).withColumn("shard", F.spark_partition_id())
    shards.write.options(**(layout or OrcLayout()).options()).orc(f"{path}/tokens")

    sizes = sorted(
        _read_token_files(spark, path).groupBy("shard").agg(F.sum("n_tokens")).collect()
    )
    starts = accumulate((size for _, size in sizes), initial=0)
    rows = [
        {"shard": shard, "shard_start": start}
        for (shard, _), start in zip(sizes, starts, strict=False)
    ]
    create_local_dataframe(spark, rows, _SHARDS_SCHEMA).coalesce(1).write.orc(
        f"{path}/shards"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids`` from a store.

    Filters on ``doc_id`` are pushed down to the row index and Bloom filters. One row per shard is broadcast.
    """
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards")
    start = (F.col("shard_start") + F.col("offset")).alias("start")
    return (
        _read_token_files(spark, path)
        .join(F.broadcast(shards), "shard")
        .select("doc_id", start, "n_tokens", "token_ids")
    )


def ids_checksum(token_ids: Column) -> Column:
    """Compute the unsigned CRC-32 of a token id array, serialized as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def checksum(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
        )

    return checksum(token_ids)


def _read_token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")


def _encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Return each document's token ids and their ``offset`` within the partition's token stream."""
    driver_tokenizer = Tokenizer.from_file(tokenizer_file)
    driver_tokenizer.no_truncation()
    driver_tokenizer.no_padding()
    # Each Python worker deserializes a broadcast once, so its copy of the cache is reused across its tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((driver_tokenizer, []))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, cache = broadcast_state.value
        next_offset = 0
        for batch in split_text_batches(batches, _SLICE_BYTES):
            ids = encode_texts(tokenizer, batch["text"], end_id, cache)
            offsets = ids.offsets.to_numpy().astype("int64") + next_offset
            next_offset = offsets[-1]
            yield pa.record_batch(
                [batch["doc_id"], offsets[:-1], offsets[1:] - offsets[:-1], ids],
                names=["doc_id", "offset", "n_tokens", "token_ids"],
            )

    return docs.mapInArrow(encode_partition, _ENCODED_SCHEMA)

"""Helpers for building small text tables with edge-case rows for every operator."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.corpus import SCHEMAS
from tests.support import create_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc row row_id words position hash fingerprint keeper size start end spans n_words kept stratum queue epoch "
    "target taken origin shard offset token_ids unit count trains host path rule verdict label features grams "
    "payload content original documents postings item_id quality"
).split()

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def tokenize_normalized(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower(text))


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, empty and long texts, unusual characters, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\r\n\v\f ",
        "Word",
        "two words\n",
        "ÄÖ İstanbul ſ \u212a\u00a0no-break\u2003em 😀 e\u0301\u0085next\u2028line \x00nul\x1cfs",
        "  leading,  double   and trailing spaces \n\n\nblank lines\r\nit's I'LL 3.14, a.b <|endoftext|> x \n y",
        "same line\nsame line\n\n\n \n \nsame line \n#1 | $2 <b> & 100% *",
        "again and " * 40,
        generate_text(1, 70_000),
    ]
    rows = [
        (1000 + i, text, "en", "odd", len(text or "")) for i, text in enumerate(texts)
    ]
    return [
        *rows,
        *[(2000, generate_text(2, 40), "en", "odd", 0)] * 3,
        (2000, generate_text(3, 40), "de", "Odd", 0),
        (None, generate_text(4, 40), "en", "", 0),
        (None, generate_text(2, 40), "en", "ödd", 0),
        (-(2**63), generate_text(5, 40), None, None, None),
        (2**63 - 1, generate_text(6, 40), None, None, None),
        (None, None, None, None, None),
    ]


def make_edge_case_pages() -> list[tuple]:
    """Like :func:`make_edge_case_documents`, with payloads around the 1000-byte boundary. The URLs are synthetic."""
    large_payload = "é" * 500
    small_payload = "x" * 999
    return [
        (1000, None, None),
        (1001, "", ""),
        (1002, "example.com/en/no-scheme", small_payload),
        (1003, "HTTP://WWW.Example.COM/en/A?b=/c#d", small_payload),
        (1004, "http://example.com", large_payload),
        (1005, "http://a.example.com/EN/?next=http://b.example.net/fr/", large_payload),
        *[(1006, "http://myexample.com/en/", large_payload)] * 2,
        (
            None,
            "http://ÄB.example.net/es/ü\r\nWARC-Type: forged\r\n\r\n",
            large_payload,
        ),
        (1007, "x://example.com:80/en/#", "WARC/1.1\r\n\r\n\r\n\r\n\x00"),
        (1008, "http://example.net/fr/" + "long/" * 20_000, generate_text(7, 400_000)),
        (None, None, None),
    ]


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all text tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in map(str.split, ddl.split(","))
            }
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], schema),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(folder)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with a single language and source, and IDs starting at 0."""
    return create_dataframe(
        spark,
        SCHEMAS["documents"],
        [(doc_id, text, "en", "web", 0) for doc_id, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )

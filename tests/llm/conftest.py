"""Fixtures that combine the sample text tables with edge-case rows."""

from __future__ import annotations

from dataclasses import dataclass

import pytest

from cupel.llm.corpus import SCHEMAS
from tests.llm.support import (
    make_edge_case_documents,
    make_edge_case_pages,
    generate_text,
    write_tables,
)
from tests.support import read_table


@dataclass(frozen=True)
class Corpus:
    folder: str
    documents: list[tuple]
    pages: list[tuple]
    benchmark: list[tuple]
    labels: list[tuple]


@pytest.fixture(scope="session")
def corpus(data_root, tmp_path_factory) -> Corpus:
    tables = {name: read_table(data_root / "sf0.001", name) for name in SCHEMAS}
    tables["documents"] += make_edge_case_documents()
    tables["pages"] += make_edge_case_pages()
    tables["benchmark"] += [
        (100, None),
        (101, "?!"),
        (102, "Two, words"),
        (9, "two words"),
        (None, generate_text(6, 12)),
    ]
    tables["benchmark"] += [
        (200 + length, generate_text(1, length)) for length in range(1, 10)
    ]
    tables["labels"] += [
        (None, 1, 0),
        (1000, None, None),
        (2000, 1, 0),
        (2000, 0, 0),
        (5000, 1, 1),
    ]
    return Corpus(write_tables(tmp_path_factory.mktemp("corpus"), **tables), **tables)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))

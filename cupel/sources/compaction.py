"""Compaction for appended tables, which would otherwise accumulate one folder per write indefinitely."""

from __future__ import annotations

from collections import defaultdict

from cupel.schemas import Table
from cupel.sources.warehouse import Warehouse

MAX_WRITES = 32


def group_folders_by_write(warehouse: Warehouse, table: Table) -> list[list[str]]:
    """Group the table's folders by the write that created them."""
    folders_by_write = defaultdict(list)
    for folder in warehouse.folders(table):
        folders_by_write[folder.partition("/table=")[0]].append(folder)
    return list(folders_by_write.values())


def get_stored_bytes(warehouse: Warehouse, folders: list[str]) -> int:
    """Return the total size in bytes of the files in the given warehouse folders."""
    return sum(map(warehouse.root.total_size, folders))


def compact_if_fragmented(warehouse: Warehouse, table: Table) -> None:
    """Compact a table's small writes once it has more than ``MAX_WRITES`` writes.

    A write larger than all smaller writes combined is skipped. This bounds write amplification: a row
    is rewritten only when its write can double in size, so a logarithmic number of times overall.
    """
    writes = group_folders_by_write(warehouse, table)
    if len(writes) <= MAX_WRITES:
        return
    candidates = sorted(
        (get_stored_bytes(warehouse, folders), folders) for folders in writes
    )
    while len(candidates) > 2 and 2 * candidates[-1][0] > sum(
        size for size, _ in candidates
    ):
        candidates.pop()
    warehouse.compact(
        table, [folder for _, folders in candidates for folder in folders]
    )

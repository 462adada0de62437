"""Read the archive of delivered CSV lines and restore deliveries from it as files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.schemas import FEEDS, Feed
from cupel.sources.feeds import (
    find_feed_paths,
    read_lines,
    rejection_reason,
    parse_typed_fields,
    with_fields,
)
from cupel.sources.files import Folder

# CSV options that treat a whole line as a single field: every special character is set to a
# line break, which cannot occur within a line.
_WHOLE_LINE_CSV_OPTIONS = {
    "header": "true",
    "sep": "\r",
    "quote": "\n",
    "escape": "\n",
    "comment": "\n",
}


@dataclass(frozen=True)
class Delivery:
    """A snapshot of the feeds as CSV files, with an audit label and the paths of each feed."""

    label: str
    paths: Mapping[Feed, Sequence[str]]

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> Delivery:
        """Discover the feeds under ``source_dir``. A missing feed raises an error only when it is read."""
        paths_by_feed = {
            feed: find_feed_paths(spark, source_dir, feed) for feed in FEEDS
        }
        return cls(
            str(source_dir),
            {feed: paths for feed, paths in paths_by_feed.items() if paths},
        )

    def lines(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read a feed's raw lines with :func:`read_lines`."""
        if feed not in self.paths:
            raise FileNotFoundError(f"Delivery {self.label} lacks {feed.location}.csv")
        return read_lines(spark, self.paths[feed])


@dataclass(frozen=True)
class ArchivedDelivery:
    """A delivery read directly from the archive, preserving the original file paths and line numbers."""

    archive: DataFrame
    day: date

    @property
    def label(self) -> str:
        return str(self.day)

    def lines(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Return a feed's raw lines without headers, treating each file as a single input split."""
        predicate = (
            (F.col("delivery_date") == self.day)
            & (F.col("feed") == feed.name)
            & (F.col("line_no") != 1)
        )
        return self.archive.filter(predicate).selectExpr(
            "file_path", "0L AS split_start", "line_no", "line_text"
        )


def is_header_or_empty() -> Column:
    """Return a predicate matching archived header and empty lines, which contain no record."""
    return (F.col("line_no") == 1) | (F.col("line_text") == "")


def filter_known_feeds(archive: DataFrame) -> DataFrame:
    """Filter the archive to the six declared feeds."""
    return archive.filter(F.col("feed").isin([feed.name for feed in FEEDS]))


def parse_mixed_lines(lines: DataFrame) -> DataFrame:
    """Add the typed columns of all feeds, populated according to each line's ``feed``, and any rejection ``reason``.

    Each feed is parsed in a separate step that treats lines from other feeds as null. A single
    projection for all feeds would generate a method too large for the JVM to compile.
    """
    for feed in FEEDS:
        lines = with_fields(
            lines, F.when(F.col("feed") == feed.name, F.col("line_text"))
        )
        for new_columns in (
            parse_typed_fields(feed.bronze),
            {"reason": rejection_reason(feed.bronze)},
        ):
            coalesced = {
                name: F.coalesce(name, new_columns[name])
                for name in lines.columns
                if name in new_columns
            }
            lines = lines.withColumns(new_columns | coalesced)
    return lines.drop("fields")


def list_delivery_dates(archive: DataFrame) -> list[date]:
    """Return the distinct delivery dates in ascending order."""
    return sorted(
        row.delivery_date
        for row in archive.select("delivery_date").distinct().collect()
    )


def restore_deliveries(
    archive: DataFrame, delivery_dates: Sequence[date], target_dir: str
) -> dict[date, Delivery]:
    """Restore the deliveries for the given dates as CSV files in a new directory, so they can be replayed.

    Line content is preserved exactly, including malformed lines, but line order and file boundaries
    are not: each task writes its own input with its own header, which avoids a shuffle.
    A feed with no lines is restored as an empty feed.
    """
    lines = filter_known_feeds(archive).filter(
        F.col("delivery_date").isin(list(delivery_dates)) & ~is_header_or_empty()
    )
    (
        lines.select("delivery_date", "feed", "line_text")
        .write.partitionBy("delivery_date", "feed")
        .options(
            **_WHOLE_LINE_CSV_OPTIONS,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        .csv(target_dir)
    )
    target = Folder(archive.sparkSession, target_dir)
    written_partitions = set(target.glob("delivery_date=*/feed=*"))

    def get_paths(day: date, feed: Feed) -> list[str]:
        partition_dir = f"delivery_date={day}/feed={feed.name}"
        return (
            [target.path(partition_dir)] if partition_dir in written_partitions else []
        )

    return {
        day: Delivery(str(day), {feed: get_paths(day, feed) for feed in FEEDS})
        for day in delivery_dates
    }

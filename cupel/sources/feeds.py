"""Read and validate the CSV feeds.

Source files have one header line and comma-separated fields, with no quoting.
Spark's built-in CSV parsing is too lenient for them: it accepts non-ASCII digits and partial
dates, does not enforce string lengths and gives no rejection reason for a malformed row. Files are
therefore read as text lines and the declared schema is applied with column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.functions.measures import zero_if_null
from cupel.operators.ordering import POSITION_MASK
from cupel.schemas import Feed, Table
from cupel.session import clone_session, estimate_size_in_bytes, create_local_dataframe
from cupel.sources.files import Folder

_MIN_SPLIT_BYTES = 4 << 20

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?",
}


def find_feed_paths(spark: SparkSession, source_dir: str, feed: Feed) -> list[str]:
    """Return the feed's existing paths in a delivery: its ``.csv`` file and its folder, if present."""
    delivery_dir = Folder(spark, source_dir)
    return [
        delivery_dir.path(candidate)
        for candidate in (f"{feed.location}.csv", feed.location)
        if delivery_dir.exists(candidate)
    ]


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV files as text lines in a single scan, always skipping the first line of each file.

    Each row has ``file_path``, ``line_text``, ``split_start`` (the byte offset of its file split)
    and ``line_no`` (its line number within that split). Text files have no row index, so each task
    reads exactly one split and the line number is derived from the row's position in the partition.
    """
    empty_df = create_local_dataframe(
        spark,
        [],
        "file_path string, split_start bigint, line_no bigint, line_text string",
    )
    if not paths:
        return empty_df
    lines = _scan_one_split_per_task(spark, paths).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        f"(monotonically_increasing_id() & {POSITION_MASK}) + 1 AS line_no",
        "value",
    )
    # The union rebinds the scan to the caller's session.
    return empty_df.union(lines).filter("split_start > 0 OR line_no > 1")


def _scan_one_split_per_task(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Scan text files with one normal-sized split per task, by setting the file open cost to the split size."""
    scan_session = clone_session(spark, {"spark.sql.files.maxPartitionNum": 2**31 - 1})
    text_df = scan_session.read.text(list(paths))
    sql_conf = spark._jsparkSession.sessionState().conf()
    bytes_per_core = (
        estimate_size_in_bytes(text_df) // spark.sparkContext.defaultParallelism
    )
    split_bytes = min(
        sql_conf.filesMaxPartitionBytes(), max(_MIN_SPLIT_BYTES, bytes_per_core)
    )
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        scan_session.conf.set(key, split_bytes)
    return text_df


def with_file_line_numbers(lines: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Convert ``line_no`` from split-relative to file-relative, using the per-split row counts of ``all_lines``."""
    preceding_splits = (
        Window.partitionBy("file_path")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    header_offset = (F.col("split_start") > 0).cast("int")
    split_counts = all_lines.groupBy("file_path", "split_start").count()
    offsets = split_counts.withColumn(
        "before", zero_if_null(F.sum("count").over(preceding_splits)) + header_offset
    )
    joined_df = lines.join(offsets, ["file_path", "split_start"])
    return joined_df.withColumn("line_no", F.col("line_no") + F.col("before")).select(
        lines.columns
    )


def with_fields(lines: DataFrame, text_col: Column) -> DataFrame:
    """Add a ``fields`` array column by splitting ``text_col`` on commas.

    The split is wrapped in a generator to stop the optimizer from inlining it into every
    predicate of a downstream filter.
    """
    return lines.withColumn("fields", F.explode(F.array(F.split(text_col, ","))))


def parse_typed_fields(table: Table) -> dict[str, Column]:
    """Build expressions that cast ``fields`` to the table's columns by position. Empty or malformed fields are null."""
    typed_columns = {}
    for position, (name, data_type) in enumerate(table.types.items()):
        field_expr = f"get(fields, {position})"
        is_parsable = (
            f"{field_expr} <> ''"
            if data_type == "string"
            else rf"{field_expr} RLIKE r'\A{_PATTERNS_BY_TYPE[data_type]}\z'"
        )
        typed_columns[name] = F.expr(
            f"CASE WHEN {is_parsable} THEN try_cast({field_expr} AS {data_type}) END"
        )
    return typed_columns


def rejection_reason(table: Table) -> Column:
    """Return a line's first schema violation, or null if it is valid. Requires ``fields`` and the typed columns."""
    conditions_by_reason = {
        "field_count": [f"array_size(fields) <> {len(table.columns)}"],
        "bad_integer": [],
        "bad_date": [],
        "too_long": [
            f"length({name}) > {width}" for name, width in table.widths.items()
        ],
    }
    for position, (name, data_type) in enumerate(table.types.items()):
        if data_type != "string":
            reason = (
                "bad_integer"
                if _PATTERNS_BY_TYPE[data_type] == _INTEGER_PATTERN
                else "bad_date"
            )
            conditions_by_reason[reason].append(
                f"{name} IS NULL AND get(fields, {position}) <> ''"
            )
    when_clauses = (
        f"WHEN {' OR '.join(conditions)} THEN '{reason}'"
        for reason, conditions in conditions_by_reason.items()
        if conditions
    )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Add the table's typed columns and the first rejection ``reason``, if any, to each line."""
    typed_df = with_fields(lines, F.col("line_text")).withColumns(
        parse_typed_fields(table)
    )
    return typed_df.withColumn("reason", rejection_reason(table)).drop("fields")


def read_feed(
    spark: SparkSession, paths: Sequence[str], table: Table, strict: bool = True
) -> DataFrame:
    """Read CSV files with the table's declared schema.

    With ``strict``, a malformed line fails the job regardless of column pruning. Otherwise it is dropped.
    """
    error_message = F.format_string(
        "Malformed line (%s) in %s: %s", "reason", "file_path", "line_text"
    )
    is_valid = F.when(F.isnull("reason"), True).otherwise(
        F.raise_error(error_message) if strict else False
    )
    lines = read_lines(spark, paths).filter("line_text <> ''")
    return parse_lines(lines, table).filter(is_valid).select(*table.columns)

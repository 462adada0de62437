"""Load monitoring report, built from the audit and quarantine tables registered in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.functions.measures import zero_if_null
from cupel.plans.audit import LOAD_AUDIT
from cupel.plans.bronze import QUARANTINED_LINES


def get_load_volumes(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return each table load's ``batch``, row counts, change from the previous load and first rejected line.

    Requires only a session that shares the catalog of the warehouse with this ``prefix``.
    """
    reject_details = F.struct("file_path", "line_no", "reason")
    rejects = (
        spark.table(prefix + QUARANTINED_LINES.name)
        .groupBy("run_id", F.concat(F.lit("bronze."), "feed").alias("table_name"))
        .agg(
            F.count("*").alias("rows_rejected"),
            F.min(reject_details).alias("first_bad"),
        )
    )
    loads = spark.table(prefix + LOAD_AUDIT.name).filter(
        "status = 'loaded' AND table_name IS NOT NULL"
    )
    previous_rows_written = F.lag("rows_written").over(
        Window.partitionBy("table_name").orderBy("started_at")
    )
    return loads.join(rejects, ["run_id", "table_name"], "left").select(
        "batch",
        "table_name",
        "rows_read",
        "rows_written",
        zero_if_null("rows_rejected").alias("rows_rejected"),
        (F.col("rows_written") - previous_rows_written).alias("row_change"),
        F.col("first_bad.file_path").alias("first_bad_file"),
        F.col("first_bad.line_no").alias("first_bad_line"),
        F.col("first_bad.reason").alias("first_bad_reason"),
    )

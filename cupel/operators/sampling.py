"""Reproducible random sampling with exact sample sizes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.versions import top_n_per_group


def stratified_sample(
    df: DataFrame, stratum_col: str, row_id_col: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``sample_size`` rows from each stratum, or all rows if the stratum is smaller.

    ``row_id_col`` must distinguish even duplicate rows, for example by source file and row position.
    It is replaced by ``sample_no`` (1-based within the stratum) and ``stratum_rows``. The strata must have
    low, bounded cardinality (such as years), because one row per stratum is broadcast.

    Each row gets a hash-based score, and the rows with the lowest scores are selected. Rows whose chance
    of selection is below 1e-20, given their score and the stratum size, are filtered out before sorting.
    """
    counts_df = df.groupBy(F.col(stratum_col).alias("_stratum")).agg(
        F.count("*").alias("stratum_rows")
    )
    score = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 11) / float(
        1 << 53
    )
    candidates_df = (
        df.withColumn("_ticket", score)
        .join(F.broadcast(counts_df), F.col(stratum_col).eqNullSafe(F.col("_stratum")))
        .filter(
            F.col("_ticket") * F.col("stratum_rows")
            < sample_size + 10 * math.sqrt(sample_size) + 100
        )
    )
    sample_df = top_n_per_group(
        candidates_df, [stratum_col], ["_ticket", row_id_col], sample_size, "sample_no"
    )
    return sample_df.select(
        stratum_col,
        "sample_no",
        "stratum_rows",
        *df.drop(stratum_col, row_id_col).columns,
    )

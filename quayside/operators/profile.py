"""Post-load checks on typed tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group_col: str, value_col: str, rsd: float = 0.01, out: str = "approx_distinct") -> DataFrame:
    """Estimated number of distinct non-NULL ``value_col`` per ``group_col`` value.

    HyperLogLog sketches are built per task and merged after the shuffle,
    so a group holding most rows costs no more than any other; every group
    value appears (NULL as its own group), with 0 when it has no values.
    ``rsd`` is the relative standard deviation (0.01 keeps estimates well
    within 5%).
    """
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value_col, registers))
    return df.groupBy(group_col).agg(F.coalesce(estimate, F.lit(0)).cast("double").alias(out))

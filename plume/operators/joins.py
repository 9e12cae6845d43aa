"""Joins of per-run tables onto sample rows.

A per-run table has at most one row per registered run. When the number of
registered runs is known to be small it is broadcast, so the sample rows are
not shuffled for the join; otherwise the join is a shuffle join on the run key,
which adaptive execution splits when one run is far larger than the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of runs whose per-run tables are broadcast (a per-run row is
# well under 1 KB, so this bounds a broadcast table to a few hundred MB).
BROADCAST_MAX_RUNS = 500_000


def attach(big: DataFrame, per_run: DataFrame, on, how: str = "inner",
           run_bound: int | None = None) -> DataFrame:
    """Join ``per_run`` onto ``big``; broadcast it when ``run_bound`` proves it small."""
    if run_bound is not None and run_bound <= BROADCAST_MAX_RUNS:
        per_run = F.broadcast(per_run)
    return big.join(per_run, on, how)


def run_bound_of(runs: DataFrame) -> int:
    """Number of register lines: an upper bound on the rows of any per-run table."""
    return runs.count()


def attach_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Repeat the columns of a one-row result (such as a global aggregate) on every row.

    The one-row side is broadcast and matched on a constant key.
    """
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one")
            .drop("_one"))


def join_single_rows(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Put several one-row results side by side in one row."""
    out = first
    for other in others:
        out = attach_single_row(out, other)
    return out

"""Limits and repeatable sampling.

Samples are the rows with the smallest seeded hash of their key, so the same
input, size and seed give the same rows whatever the partitioning. Row counts per
range of hashes tell in which range the sample ends; only the keys of that range are
sorted, and a filter then takes the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plume.functions import split_of
from plume.operators.series import row_index
from plume.sources.tables import distinct_runs, ordinal

HASH_BITS = 53

# Ranges of hashes whose rows are counted.
RANGES = 1 << 14


def uniform_hash(seed: int, *keys: str):
    """A value in [0, 1) that is a fixed, well-mixed function of the seed and the key."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return (h.bitwiseAND(F.lit((1 << HASH_BITS) - 1))).cast("double") / float(1 << HASH_BITS)


def first_n_runs(runs: DataFrame, n: int) -> DataFrame:
    """The n lowest uids of each split (copies counted once) with their 1-based rank."""
    reg = distinct_runs(runs).select("uid", split_of("sn").alias("split"))
    ranked = row_index(reg, ["split"], "uid", name="rank")
    return ranked.select("uid", "split", (F.col("rank") + 1).alias("rank")).where(F.col("rank") <= n)


def sample_rows(df: DataFrame, n: int, seed: int = 42, keys=("uid", "pos")) -> DataFrame:
    """Exactly min(n, count) rows, uniformly without replacement, repeatable for a seed."""
    if n <= 0:
        return df.limit(0)
    u = uniform_hash(seed, *keys)
    part = F.floor(u * RANGES)
    below = 0
    for edge, rows in sorted(df.groupBy(part).count().collect()):
        if below + rows >= n:
            break
        below += rows
    else:
        return df
    place = F.struct(u.alias("u"), *keys)
    ranked = ordinal(df.where(part == edge).select(place.alias("place")), ["place"], "rank")
    found = ranked.where(F.col("rank") == n - below).first().place
    last = F.struct(*[F.lit(v) for v in found]).cast(ranked.schema["place"].dataType)
    tied = ranked.where(F.col("place") == last).agg(F.min("rank"), F.max("rank")).first()
    if tied[1] == n - below:
        return df.where(place <= last)
    # several rows have the last key, and not all of them fit
    return df.where(place < last).unionByName(df.where(place == last).limit(n - below - tied[0] + 1))


def sample_fraction(df: DataFrame, ratio: float = 0.2, seed: int = 42, keys=("uid", "pos")) -> DataFrame:
    """Exactly floor(count x ratio) rows in key order; the whole input for ratio >= 1."""
    if ratio >= 1:
        return df
    k = math.floor(df.count() * ratio)
    return sample_rows(df, k, seed, keys).orderBy(*keys)

"""Ordered series per key without putting a whole key into one task.

A run can be very long (one endurance run may hold a large share of all
samples), so ``Window.partitionBy("uid")`` would send all of its rows to a
single task. Here the rows of a key are cut into blocks of the order column
(``pos div BLOCK_SIZE``); windows run per (key, block), so a task never holds
more than one block. What a block needs from the blocks before or after it
comes from a small table with one row per (key, block):

* :func:`with_lags` - values 1..depth rows earlier (rows, not positions), the
  row's 0-based place in its key and the key's row count. Each block sends
  copies of its last ``depth`` rows forward.
* :func:`carry_neighbours` - the nearest non-null value before and after each
  row at any distance; each block sends its last / first non-null value.
* :func:`row_index` - the dense 0-based place of each row in its key.

The big side is shuffled once on (key, block); the small table's windows run
per key over one row per block, and its join back needs no second shuffle of
the big side because both sides are partitioned on (key, block).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Order-column values per block: bounds the rows of one window partition.
BLOCK_SIZE = 1 << 20

UNBOUNDED = Window.unboundedPreceding


def block_size(block: int | None = None) -> int:
    """The given block size, else the module setting (read at call time)."""
    return block or BLOCK_SIZE


def _blk(order: str, block: int | None):
    return F.floor(F.col(order) / F.lit(block_size(block))).cast("long")


def _block_offsets(counts: DataFrame, keys: list[str], total: str | None) -> DataFrame:
    by_key = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    return counts.select(
        *keys, "_blk",
        F.coalesce(F.sum("_bn").over(by_key.orderBy("_blk").rowsBetween(UNBOUNDED, -1)),
                   F.lit(0)).alias("_start"),
        *([F.sum("_bn").over(by_key).alias(total)] if total else []),
    )


def row_index(df: DataFrame, keys: list[str], order: str, name: str = "row_idx",
              block: int | None = None, total: str | None = None) -> DataFrame:
    """Add ``name``, the 0-based place of each row within ``keys`` ordered by ``order``.

    ``order`` must be integral and unique within a key. With ``total`` set the
    key's row count is added under that name.
    """
    d = df.withColumn("_blk", _blk(order, block))
    counts = d.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_bn"))
    d = d.join(_block_offsets(counts, keys, total), [*keys, "_blk"])
    w = Window.partitionBy(*keys, "_blk").orderBy(order)
    return (d.withColumn(name, F.col("_start") + F.row_number().over(w) - 1)
            .drop("_blk", "_start"))


def with_lags(df: DataFrame, keys: list[str], order: str, lags: dict[str, list[int]],
              block: int | None = None, index: str | None = "row_idx",
              total: str | None = "n_rows", prefix: str = "") -> DataFrame:
    """Add ``{prefix}{c}_lag{j}``: the value of ``c`` j rows earlier in the key.

    A lag before the key's first row is null and a lag never reads another
    key. Optionally adds the row's 0-based place (``index``) and the key's row
    count (``total``). Exact for any gaps in ``order``.

    Lags are plain window functions inside each (key, block). A block that
    follows others also gets copies of the last ``depth`` rows before it, which
    are gathered for keys of several blocks alone and left out of the result.
    """
    depth = max(max(js) for js in lags.values())
    cols = list(lags)
    d = df.withColumn("_blk", _blk(order, block))
    by_key = Window.partitionBy(*keys).orderBy("_blk")
    sizes = d.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_bn"))
    starts = _block_offsets(sizes, keys, None)

    # The last `depth` rows of every block that another one follows, newest last.
    followed = sizes.withColumn("_next", F.lead("_blk").over(by_key)).where("_next is not null").select(*keys, "_blk")
    newest = Window.partitionBy(*keys, "_blk").orderBy(F.desc(order))
    row = F.struct(F.col(order).alias("_at"), *cols)
    # One row per block size of positions in a long key, so these are few.
    tails = (d.join(F.broadcast(followed), [*keys, "_blk"], "left_semi").withColumn("_back", F.row_number().over(newest))
             .where(F.col("_back") <= depth).groupBy(*keys, "_blk").agg(F.collect_list(row).alias("_tail")))
    # Every block holds at least one row, so `depth` earlier blocks hold every
    # row a lag of at most `depth` can reach.
    carried = F.array_sort(F.flatten(F.collect_list("_tail").over(by_key.rowsBetween(-depth, -1))))
    copies = (starts.join(tails, [*keys, "_blk"], "left").withColumn("_carry", carried)
              .select(*keys, "_blk", "_start", F.slice("_carry", F.greatest(F.size("_carry") - depth, F.lit(0)) + 1, depth).alias("_carry"))
              .select(*keys, "_blk", (F.col("_start") - F.size("_carry")).alias("_first"), F.inline("_carry"))
              .withColumnRenamed("_at", order))

    # A copy knows the place in the key of the first row that its block sees.
    d = d.withColumn("_first", F.lit(None).cast("long")).unionByName(copies, allowMissingColumns=True)
    w = Window.partitionBy(*keys, "_blk").orderBy(order)
    values = {f"{prefix}{c}_lag{j}": F.lag(c, j).over(w) for c in cols for j in lags[c]}
    if index:
        values[index] = F.coalesce(F.first("_first").over(w.rowsBetween(UNBOUNDED, 0)), F.lit(0)) + F.row_number().over(w) - 1
    d = d.withColumns(values).where("_first is null").drop("_blk", "_first")
    return d.join(sizes.groupBy(*keys).agg(F.sum("_bn").alias(total)), keys) if total else d


def _ignore_nulls(fn: str, column: str, keys: list[str], idx: str):
    """``lag`` / ``lead`` of the nearest non-null value, per (key, block) in ``idx`` order."""
    part = ", ".join([*[f"`{k}`" for k in keys], "_blk"])
    return F.expr(f"{fn}(`{column}`) IGNORE NULLS OVER (PARTITION BY {part} ORDER BY `{idx}`)")


def carry_neighbours(df: DataFrame, keys: list[str], values: list[str], idx: str = "pos",
                     pos: str = "pos", block: int | None = None) -> DataFrame:
    """For every row, the nearest non-null of each column before and after it (exclusive).

    Adds ``_{c}_prev_pos``, ``_{c}_prev``, ``_{c}_next_pos`` and ``_{c}_next``
    for every ``c`` in ``values``. The search runs inside each block first
    (``lag`` / ``lead`` ignoring nulls, one sort); what a block lacks comes from
    the last / first non-null of the other blocks of the key, found on the
    small per-block table.
    """
    d = df.withColumn("_blk", _blk(idx, block))
    aggs = []
    for c in values:
        pair = F.when(F.col(c).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(c).alias("v")))
        d = d.withColumn(f"_{c}_pair", pair)
        d = (d.withColumn(f"_{c}_ip", _ignore_nulls("lag", f"_{c}_pair", keys, idx))
             .withColumn(f"_{c}_in", _ignore_nulls("lead", f"_{c}_pair", keys, idx)))
        known_at = F.when(F.col(f"_{c}_pair").isNotNull(), F.col(idx))
        aggs += [F.max_by(f"_{c}_pair", known_at).alias(f"_{c}_last"),
                 F.min_by(f"_{c}_pair", known_at).alias(f"_{c}_first")]
    # One row per block (every block, so that a block without any value still
    # receives what lies around it); max_by / min_by skip null orderings.
    seg_tab = d.groupBy(*keys, "_blk").agg(*aggs)
    fwd = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(UNBOUNDED, -1)
    bwd = Window.partitionBy(*keys).orderBy(F.col("_blk").desc()).rowsBetween(UNBOUNDED, -1)
    seg_tab = seg_tab.select(*keys, "_blk", *[
        e for c in values for e in (
            F.last(f"_{c}_last", ignorenulls=True).over(fwd).alias(f"_{c}_fp"),
            F.last(f"_{c}_first", ignorenulls=True).over(bwd).alias(f"_{c}_fn"))])
    d = d.join(seg_tab, [*keys, "_blk"], "left")
    for c in values:
        prev = F.coalesce(F.col(f"_{c}_ip"), F.col(f"_{c}_fp"))
        nxt = F.coalesce(F.col(f"_{c}_in"), F.col(f"_{c}_fn"))
        d = (d.withColumn(f"_{c}_prev_pos", prev["p"]).withColumn(f"_{c}_prev", prev["v"])
             .withColumn(f"_{c}_next_pos", nxt["p"]).withColumn(f"_{c}_next", nxt["v"])
             .drop(f"_{c}_pair", f"_{c}_ip", f"_{c}_in", f"_{c}_fp", f"_{c}_fn"))
    return d.drop("_blk")

"""Connected components of links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plume.session import materialize


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per linked id: id and component_id, the smallest id it can reach.

    ``edges`` holds two long columns; order, repeats, self links and nulls do not matter.
    Alternates between linking each id's larger neighbours and its smaller
    neighbours to its smallest one, until every id hangs on its root. All steps
    are joins and partial aggregations, so an id may have any number of links.
    """
    a, b = edges.columns
    edges = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    edges = materialize(edges)
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = (both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low).distinct())
        edges = materialize(edges)
    roots = edges.select(F.col("b").alias("id")).distinct()
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            .union(roots.select("id", F.col("id").alias("component_id"))))


def pair_blocks(rows: DataFrame, group: list[str], weight, limit: float, id_column: str) -> DataFrame:
    """Deal groups out so that every two rows of a group meet in some block of bounded weight.

    Adds the long column ``block``. A group above ``limit`` is cut into parts by
    a hash of the id, and each pair of parts makes a block of its own; a row is then
    repeated once per other part. Rows of one ``part`` meet in several blocks, but in only
    one where their ``own_block`` is true.
    """
    sizes = (rows.groupBy(*group).agg(F.sum(weight).alias("_weight"))
             .select(*group, F.ceil(2 * F.col("_weight") / limit).cast("int").alias("_parts"))
             .withColumn("_parts", F.when(F.col("_parts") > 2, F.col("_parts")).otherwise(1)))
    others = F.when(F.col("_parts") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("_parts") - 1), lambda x: x != F.col("part")))
    return (rows.join(sizes, group).withColumn("part", F.pmod(F.xxhash64(id_column), F.col("_parts")).cast("int"))
            .withColumn("_other", F.explode(others))
            .withColumn("block", F.xxhash64(*group, F.least("part", "_other"), F.greatest("part", "_other")))
            .withColumn("own_block", F.col("_other") == (F.col("part") + 1) % F.col("_parts"))
            .drop("_parts", "_other"))

"""WARC records and fixity audits of replicas by Merkle trees.

A tree per archive file: its leaves are digests of the records in one range of
byte offsets, in order of offset, and each node above digests a fixed number of
neighbouring ranges. Two replicas are compared from the roots down. Only nodes below a
mismatch are looked at, so sound parts of an archive cost one digest each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plume.session import materialize

RANGE_BYTES = 1 << 20
FAN_OUT = 16
FILE_RECORDS = 1_000


def record_text(url: str | Column, content: str | Column, record_id: str | Column, date: str) -> Column:
    """A WARC/1.1 resource record with its header, content and end; a null content is empty."""
    url, content, record_id = (F.col(x) if isinstance(x, str) else x for x in (url, content, record_id))
    content = F.coalesce(content, F.lit(""))
    digest = F.sha2(F.concat_ws(" ", record_id.cast("string"), url), 256)
    parts = [digest.substr(a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), F.concat_ws("-", *parts),
        F.lit(f">\r\nWARC-Date: {date}\r\n"), F.coalesce(F.concat(F.lit("WARC-Target-URI: "), url, F.lit("\r\n")), F.lit("")),
        F.lit("Content-Type: text/html\r\nContent-Length: "), F.octet_length(content), F.lit("\r\n\r\n"), content,
        F.lit("\r\n\r\n"))


def archive(pages: DataFrame, date: str = "2024-01-01T00:00:00Z", file_records: int = FILE_RECORDS) -> DataFrame:
    """Records of (page_id, url, html) as they lie in archive files: file, offset, record.

    A file holds the pages of ``file_records`` consecutive page ids, in their order; pages
    without an id share one file.
    """
    records = pages.select("page_id", F.floor(F.col("page_id") / file_records).alias("file"),
                           record_text("url", "html", "page_id", date).alias("record"))
    before = Window.partitionBy("file").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.select(F.coalesce("file", F.lit(-1)).cast("long").alias("file"),
                          F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).cast("long").alias("offset"), "record")


@dataclass
class Tree:
    """Digests of records (file, offset, length, digest), and of nodes (file, node, digest) from the lowest level up."""
    records: DataFrame
    levels: list[DataFrame]


def hash_records(records: DataFrame) -> DataFrame:
    """Digests of the (file, offset, record) rows of a replica."""
    return records.select(F.col("file").cast("long").alias("file"), F.col("offset").cast("long").alias("offset"),
                          F.octet_length("record").cast("long").alias("length"),
                          F.unhex(F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256)).alias("digest"))


def _digest(*ordered: str) -> Column:
    """Digest of a group's rows in the order of the given columns, digests last."""
    rows = F.sort_array(F.collect_list(F.struct(*ordered)))
    return F.unhex(F.sha2(F.array_join(F.transform(rows, lambda r: F.concat_ws(
        ":", *[F.hex(r[c]) if c == "digest" else r[c].cast("string") for c in ordered])), ",").cast("binary"), 256)).alias("digest")


def build_tree(records: DataFrame, height: int | None = None, range_bytes: int = RANGE_BYTES, fan_out: int = FAN_OUT) -> Tree:
    """The tree of a replica; ``height`` levels, or as many as its longest file needs."""
    hashed = materialize(hash_records(records))
    if height is None:
        ranges = (hashed.agg(F.max("offset")).first()[0] or 0) // range_bytes + 1
        height = 1
        while ranges > 1:
            ranges, height = -(-ranges // fan_out), height + 1
    level = (hashed.groupBy("file", F.floor(F.col("offset") / range_bytes).alias("node"))
             .agg(_digest("offset", "length", "digest")))
    levels = [materialize(level)]
    while len(levels) < height:
        level = levels[-1].withColumn("up", F.floor(F.col("node") / fan_out)).groupBy("file", "up").agg(_digest("node", "digest"))
        levels.append(materialize(level.withColumnRenamed("up", "node")))
    return Tree(hashed, levels)


def _differ(ours: DataFrame, theirs: DataFrame, on: list[str]) -> DataFrame:
    """Keys whose digests differ or that only one side has."""
    pair = ours.select(*on, F.col("digest").alias("ours")).join(theirs.select(*on, F.col("digest").alias("theirs")), on, "full")
    return pair.where(~F.col("ours").eqNullSafe(F.col("theirs")))


def audit(original: DataFrame, replica: DataFrame, range_bytes: int = RANGE_BYTES, fan_out: int = FAN_OUT) -> DataFrame:
    """One row for each record of (file, offset, record) that is not the same in both replicas.

    ``problem`` is changed, missing (from the replica) or added; ``expected`` and ``found`` are SHA-256 digests in hex.
    A record of another length moves those behind it, which are then missing at their old
    offsets and added at new ones. Each file and offset holds one record; null records are empty.
    """
    ours = build_tree(original, None, range_bytes, fan_out)
    theirs = build_tree(replica, None, range_bytes, fan_out)
    if len(ours.levels) != len(theirs.levels):
        height = max(len(ours.levels), len(theirs.levels))
        ours, theirs = (build_tree(side, height, range_bytes, fan_out) for side in (original, replica))
    bad = _differ(ours.levels[-1], theirs.levels[-1], ["file", "node"])
    for mine, other in list(zip(ours.levels, theirs.levels))[-2::-1]:
        above = bad.select("file", F.col("node").alias("up"))
        below = [side.withColumn("up", F.floor(F.col("node") / fan_out)).join(above, ["file", "up"], "left_semi") for side in (mine, other)]
        bad = _differ(*below, ["file", "node"])
    bad = bad.select("file", "node")
    records = [side.records.withColumn("node", F.floor(F.col("offset") / range_bytes)).join(bad, ["file", "node"], "left_semi")
               for side in (ours, theirs)]
    problem = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return _differ(*records, ["file", "offset"]).select(
        "file", "offset", problem.alias("problem"), F.lower(F.hex("ours")).alias("expected"), F.lower(F.hex("theirs")).alias("found"))

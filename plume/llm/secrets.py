"""Secret scans that remember which contents they have seen.

Every version of every path is addressed by the SHA-256 digest of its content. A
ledger, stored as Parquet, holds the findings of each digest and rule version.
A scan reads only contents that some rule version has not seen yet, once each,
and joins the findings back to all paths that ever held them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plume.sources.store import path_exists


@dataclass(frozen=True)
class Rule:
    """A pattern; matches whose ``group`` has fewer than ``least`` characters are dropped."""
    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
)

ENTRY = "blob binary, rules array<string>, findings array<struct<start: int, rank: int, kind: string, end: int>>"


def _lengths(text: Column, rule: Rule, rank: int, todo: Column) -> Column:
    """Lengths of the gap before each match, the match and its tested group; an empty array without a match."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("tested"))
    wanted = F.array_contains(todo, rule.name) & text.rlike(rule.pattern)
    return F.struct(F.lit(rank).alias("rank"), F.when(wanted, found).alias("found"))


def scan_contents(contents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger entries of (blob, todo, text): the findings of the rules named in todo, ordered by start.

    A blob may have one row only.
    Positions count code points from 0; end is exclusive. A rule's matches do not overlap.
    """
    lengths = F.array(*[_lengths(F.col("text"), rule, i, F.col("todo")) for i, rule in enumerate(rules)])
    rows = (contents.select("blob", "todo", F.explode(lengths).alias("r"))
            .select("blob", "todo", "r.rank", F.posexplode_outer("r.found").alias("at", "m"))
            .select("blob", "todo", "rank", "at", "m.gap", "m.size", "m.tested"))
    order = Window.partitionBy("blob", "rank").orderBy("at")
    end = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    kind = F.element_at(F.array(*[F.lit(r.kind) for r in rules]), F.col("rank") + 1)
    least = F.element_at(F.array(*[F.lit(r.least) for r in rules]), F.col("rank") + 1)
    finding = F.struct((end - F.col("size")).cast("int").alias("start"), "rank", kind.alias("kind"),
                       end.cast("int").alias("end"))
    rows = rows.select("blob", "todo", F.when(F.col("tested") >= least, finding).alias("finding"))
    return (rows.groupBy("blob").agg(F.first("todo").alias("rules"), F.sort_array(F.collect_list("finding")).alias("findings")))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every (path, content) row: path, blob and the array ``findings``.

    ``ledger`` is a folder that only these scans write; it is made on first use. A null content is
    empty. Repeated rows give repeated results; the path may be null and of any type.
    """
    spark = versions.sparkSession
    versions = versions.select("path", F.coalesce("content", F.lit("")).alias("text"))
    addressed = versions.select("path", F.unhex(F.sha2("text", 256)).alias("blob"))
    known = spark.read.schema(ENTRY).parquet(ledger) if path_exists(spark, ledger) else spark.createDataFrame([], ENTRY)
    names = F.array(*[F.lit(r.name) for r in rules])
    seen = (known.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen")))
    # one text stands for all rows with the same content
    texts = versions.select(F.unhex(F.sha2("text", 256)).alias("blob"), "text").dropDuplicates(["blob"])
    todo = (texts.join(seen, "blob", "left")
            .select("blob", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))).alias("todo"), "text")
            .where(F.size("todo") > 0))
    scan_contents(todo, rules).write.mode("append").parquet(ledger)

    current = F.array(*[F.struct(F.lit(r.name).alias("name"), F.lit(r.kind).alias("kind")) for r in rules])
    entries = spark.read.schema(ENTRY).parquet(ledger).where(F.size("findings") > 0)
    kinds = F.transform(F.filter(current, lambda r: F.array_contains(F.col("rules"), r["name"])), lambda r: r["kind"])
    findings = (entries.select("blob", F.explode(F.filter("findings", lambda f: F.array_contains(kinds, f["kind"]))).alias("f"))
                .groupBy("blob").agg(F.array_sort(F.collect_set("f")).alias("findings")))
    return addressed.join(findings, "blob", "left").select(
        "path", "blob", F.coalesce("findings", F.array().cast(findings.schema["findings"].dataType)).alias("findings"))


def describe(findings: str = "findings") -> Column:
    """Findings as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def redact(text: str | Column, findings: str | Column, mark: str = "[SECRET]") -> Column:
    """The text with each stretch of findings, overlapping ones together, replaced by ``mark``."""
    text, findings = (F.col(x) if isinstance(x, str) else x for x in (text, findings))
    start = F.struct(F.lit(0).alias("upto"), F.lit("").alias("out"))

    def step(done, f):
        gap = F.concat(text.substr(done["upto"] + 1, f["start"] - done["upto"]), F.lit(mark))
        return F.struct(F.greatest(done["upto"], f["end"]).alias("upto"),
                        F.when(f["start"] >= done["upto"], F.concat(done["out"], gap)).otherwise(done["out"]).alias("out"))
    return F.when(F.size(findings) == 0, text).otherwise(F.aggregate(
        findings, start, step, lambda done: F.concat(done["out"], text.substr(done["upto"] + 1, F.length(text)))))

"""A folder of CSV series files with its metadata file, as a test campaign is handed over.

``metadata.csv`` names the runs; the series files lie in subfolders, one per split. Large files
are read in many parts. Each line keeps the place of its part and its row there, which together give
the order of the lines in the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plume.operators.joins import attach
from plume.session import materialize

METADATA = "metadata.csv"


def _below(spark: SparkSession, folder: str, path: str) -> Column:
    """The part of a file path that lies below the folder; both without scheme, host and percent codes."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = files.makeQualified(root).toUri().getPath().rstrip("/")
    # a plus sign stands for itself in a path
    plain = F.url_decode(F.replace(F.regexp_replace(path, r"^[\w.+-]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    return F.substring(plain, len(root) + 2, 2**31 - 1)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all '.csv' files in subfolders of ``folder``: path below it, byte_offset and line.

    ``byte_offset`` rises with the lines of a file but isn't the exact offset.
    """
    text = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
            .text(folder))
    path = _below(spark, folder, "_metadata.file_path")
    # stored, so that a line has the same place whenever it is read
    lines = materialize(text.select(path.alias("path"), F.col("_metadata.file_block_start").alias("part"),
                                    F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
                        .where(F.instr("path", "/") > 0))
    firsts = materialize(lines.groupBy("path", "part").agg(F.min("row").alias("first_row")))
    # a part has no more lines than bytes, plus one that begins where the next part does
    place = 2 * F.col("part") + F.col("row") - F.col("first_row")
    return attach(lines, firsts, ["path", "part"], run_bound=firsts.count()).select("path", place.alias("byte_offset"), "line")


def read_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """One row per series file named in the metadata: filename, sn, test_pressure and test_mode.

    Copies of a line count once; of several runs with one file name the lowest uid counts. Empty text is null. A missing
    metadata file is an error.
    """
    lines = spark.read.option("header", True).csv(f"{folder.rstrip('/')}/{METADATA}")
    text = lambda name: F.nullif(F.col(name), F.lit(""))
    run = F.struct(text("sn").try_cast("bigint").alias("sn"), text("test_pressure").try_cast("double").alias("test_pressure"),
                   text("test_mode").alias("test_mode"))
    return (lines.where(text("filename").isNotNull()).groupBy("filename")
            .agg(F.min_by(run, text("uid").try_cast("bigint")).alias("run")).select("filename", "run.*"))


def with_run_settings(rows: DataFrame, metadata: DataFrame) -> DataFrame:
    """Sample rows of series files with their split and the settings of their run, null where the metadata lacks it."""
    named = rows.withColumn("filename", F.substring_index("path", "/", -1))
    joined = attach(named, metadata, "filename", "left", run_bound=metadata.count())
    return joined.select("path", "uid", "pos", F.substring_index("path", "/", 1).alias("split"), "sn", "test_pressure", "test_mode",
                         "time_s", "time_text", "ton", "thrust", "mfr", "vl", "anomaly_code", "bad_line")

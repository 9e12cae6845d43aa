"""Stored tables that later stages restart from, and the result writers.

Paths are arguments; on a cluster they name a shared file system. Writes
replace earlier output of the same path and complete with a ``_SUCCESS``
marker, which is what "already stored" checks look for, so a job restarted
after a failure never reuses a half-written table.
"""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from plume.operators import moments as mo
from plume.operators.boosting import BoostedTrees
from plume.operators.cleaning import CLEAN_SAMPLE_COLUMNS
from plume.operators.forest import Forest
from plume.operators.models import FittedModel
from plume.operators.series import block_size


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed write (its ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def write_clean_samples(clean: DataFrame, path: str, block: int | None = None) -> DataFrame:
    """Store cleaned samples with one folder per run, rows in pos order; return the stored table.

    Rows are spread over tasks by (run, position block), so a long run is
    written by several tasks into several files of its folder.
    """
    (clean.repartition("uid", F.floor(F.col("pos") / F.lit(block_size(block))))
     .sortWithinPartitions("uid", "pos")
     .write.mode("overwrite").partitionBy("uid").parquet(path))
    return read_clean_samples(clean.sparkSession, path)


def read_clean_samples(spark: SparkSession, path: str) -> DataFrame:
    d = spark.read.parquet(path)
    return d.select(F.col("uid").cast("long").alias("uid"),
                    *[c for c in CLEAN_SAMPLE_COLUMNS if c != "uid"])


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table (replacing an earlier copy) and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def save_run_table(clean_register: DataFrame, table: DataFrame, root: str) -> DataFrame:
    """Store the cleaned register and the run table; return the stored run table."""
    save_table(clean_register, f"{root}/clean_runs")
    return save_table(table, f"{root}/run_table")


def load_run_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored run table; fails clearly when no completed copy exists."""
    path = f"{root}/run_table"
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no stored run table at {path}; run the profile first")
    return spark.read.parquet(path)


def _flat_for_csv(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON text, since CSV holds only flat values."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


# Results are small tables, whose jobs are mostly latency: some are written side by side.
WRITERS = 4


def _write_csv(df: DataFrame, path: str) -> int:
    """Write a header CSV folder and return its rows, counted on the way."""
    seen = Observation()
    (_flat_for_csv(df).observe(seen, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").option("header", True).csv(path))
    return seen.get["rows"]


def write_results(results: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each result as a header CSV folder named after it; report rows written per table."""
    spark = next(iter(results.values())).sparkSession
    with ThreadPoolExecutor(WRITERS) as pool:
        rows = pool.map(lambda name: _write_csv(results[name], f"{root}/{name}"), results)
        report = list(zip(results, rows))
    return spark.createDataFrame(report, "name string, rows bigint")


def feature_cache_path(root: str, split: str, lag: int, window: int) -> str:
    """Store location keyed on every parameter that changes the feature rows."""
    return f"{root}/features/lag={lag}/window={window}/split={split}"


def feature_cache(spark: SparkSession, compute, split: str, root: str, lag: int = 10, window: int = 10,
                  reuse: bool = True, store: bool = True) -> DataFrame:
    """A split's feature rows: read from the store when present and asked, else computed
    by ``compute(split, lag, window)`` and, if asked, stored and read back."""
    path = feature_cache_path(root, split, lag, window)
    if reuse and path_exists(spark, path):
        return spark.read.parquet(path)
    rows = compute(split, lag, window)
    if not store:
        return rows
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------ models

def save_model(model: FittedModel, path: str) -> None:
    """Store a fitted model with its scaler, type, fit time and training metrics."""
    spark = SparkSession.getActiveSession()
    meta = {"name": model.name, "features": model.features, "fit_seconds": model.fit_seconds,
            "train_metrics": model.train_metrics, "saved_at": time.time()}
    if model.scaling is not None:
        s = model.scaling
        meta["scaling"] = {"mean": s.mean.tolist(), "scale": s.scale.tolist(),
                           "label_mean": s.label_mean, "n": s.n}
    if model.linear is not None:
        meta["kind"] = "linear"
        meta["intercept"] = model.linear.intercept
        meta["coef"] = [float(c) for c in model.linear.coef]
    elif isinstance(model.spark_model, BoostedTrees):
        meta["kind"] = "boosted"
        meta["trees"] = model.spark_model.to_dict()
    else:
        meta["kind"] = "forest"
        meta["trees"] = model.spark_model.to_dict()
        model.spark_model.branches.write.mode("overwrite").parquet(f"{path}/branches")
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(
        f"{path}/meta")


def load_model(spark: SparkSession, path: str) -> FittedModel:
    """Load a model stored by :func:`save_model`; it scores without retraining."""
    meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
    scaling = None
    if "scaling" in meta:
        import numpy as np
        s = meta["scaling"]
        scaling = mo.Scaling(meta["features"], np.array(s["mean"]), np.array(s["scale"]),
                             s["label_mean"], s["n"])
    model = FittedModel(meta["name"], meta["features"], scaling, meta.get("fit_seconds"),
                        meta.get("train_metrics") or {})
    if meta["kind"] == "linear":
        import numpy as np
        model.linear = mo.LinearFit(meta["features"], np.array(meta["coef"]), meta["intercept"])
    elif meta["kind"] == "boosted":
        model.spark_model = BoostedTrees.from_dict(meta["trees"])
    else:
        model.spark_model = Forest.from_dict(meta["trees"], spark.read.parquet(f"{path}/branches"))
    return model


def model_stored(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/meta")

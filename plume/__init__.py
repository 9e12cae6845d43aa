"""plume: telemetry analytics for thruster firing tests on Apache Spark.

A firing test ("run") is one recording of one thruster unit at 100 Hz. The
library cleans the run register and the sample series, reduces each run to
summary features, profiles the resulting run table, builds one-step-ahead lag
features, fits and compares regression models on held-out units, and studies
feature subsets and hyperparameters. Everything is expressed as DataFrame
operations so that the work is partitioned and shuffled by Spark.

Sub-packages:

* ``plume.sources``   - reading the register, samples and file listings; stores.
* ``plume.functions`` - column expressions shared by the operators.
* ``plume.operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plume.plans``     - end-to-end jobs over a data folder (profile, train, ...).
* ``plume.streaming`` - incremental run summaries over a stream of sample lines.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

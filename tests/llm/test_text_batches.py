"""Rows with long texts go to Python in small batches."""

import pyarrow as pa

from plume.session import TEXT_BATCH_ROWS, limit_text_batches


def test_text_batches_are_small_and_a_smaller_setting_stays(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    try:
        for rows, want in ((10_000, TEXT_BATCH_ROWS), (0, TEXT_BATCH_ROWS), (50, 50)):
            spark.conf.set(key, str(rows))
            limit_text_batches(spark)
            assert spark.conf.get(key) == str(want)
            sizes = spark.range(3000, numPartitions=1).mapInArrow(
                lambda batches: (pa.record_batch([pa.array([b.num_rows])], ["id"]) for b in batches), "id long")
            assert max(r.id for r in sizes.collect()) == want
    finally:
        spark.conf.set(key, before)

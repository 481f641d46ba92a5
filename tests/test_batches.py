"""Test that Python worker memory usage stays bounded regardless of task size."""

import mmap
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat

from leadlens.models import summation
from leadlens.runtime import BATCH_LIMIT_SETTING, make_arrow_udf, map_batches


def max_batch_bytes(spark):
    batch_bytes_udf = make_arrow_udf(
        lambda batch: pa.array(np.full(len(batch), batch.nbytes)), "long"
    )
    sizes_df = spark.range(6000, numPartitions=1).select(
        batch_bytes_udf(array_repeat("id", 250)).alias("bytes")
    )
    return sizes_df.agg(F.max("bytes")).first()[0]


def test_arrow_batch_size_is_capped_for_wide_rows(spark):
    assert max_batch_bytes(spark) < 5 << 20


def test_respects_user_configured_batch_size(spark, setting):
    setting(BATCH_LIMIT_SETTING, "32m")
    assert max_batch_bytes(spark) > 10 << 20


def test_worker_releases_freed_memory_to_os(spark, monkeypatch):
    retained_arrays = []

    def fragment_heap(*_):
        # The few arrays that outlive the task fragment the heap, so it cannot shrink automatically.
        retained_arrays.extend([np.ones(8_000) for _ in range(3_000)][99::100])
        return {"tasks": np.ones(1)}

    def map_batches_with_rss_check(df, func, schema):
        def get_rss_bytes():
            return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

        def run_and_check_rss(batches):
            initial_rss = get_rss_bytes()
            yield from func(batches)
            assert get_rss_bytes() - initial_rss < 40 << 20

        return map_batches(df, run_and_check_rss, schema)

    monkeypatch.setattr(summation, "map_batches", map_batches_with_rss_check)
    assert summation.sum_over_partitions(
        spark.range(1, numPartitions=1), 1, fragment_heap, 8
    )["tasks"] == [1]

"""Limit Spark driver memory usage in iterative operators.

Each completed step leaves behind plans, task metadata, broadcasts and shuffles. Spark cleans them
up only after a JVM garbage collection, and the JVM tends to grow its heap instead of running one.
"""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from rimcast.llm.batches import release_freed_memory
from rimcast.sources.folders import materialize

# Below this fraction of the maximum heap size, garbage collection is not worth the pause.
HEAP_SHARE = 0.5


def release_driver_memory(spark: SparkSession) -> None:
    """Release memory left by completed steps in this process and in the session's JVM."""
    runtime = spark._jvm.java.lang.Runtime.getRuntime()
    if runtime.totalMemory() > HEAP_SHARE * runtime.maxMemory():
        # Run Python GC first, since uncollected Python objects keep JVM plans alive.
        gc.collect()
        runtime.gc()
    release_freed_memory()


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate result and release the driver memory used to compute it."""
    materialized = materialize(rows)
    release_driver_memory(rows.sparkSession)
    return materialized

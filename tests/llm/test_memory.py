"""Tests for releasing Spark driver memory held by completed steps."""

from __future__ import annotations

import re

from rimcast.llm import memory
from rimcast.llm.components import connected_components
from tests.helpers import assert_rows_equal


def count_full_gcs(spark):
    collectors = (
        spark._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
    )
    return sum(
        bean.getCollectionCount()
        for bean in collectors
        if re.search("Old|MarkSweep", bean.getName())
    )


def test_high_heap_usage_triggers_gc_after_each_step_and_preserves_results(
    spark, monkeypatch
):
    monkeypatch.setattr(memory, "HEAP_SHARE", 0)
    gcs_before = count_full_gcs(spark)
    roots = connected_components(spark.range(3).selectExpr("id", "id + 1"))
    assert count_full_gcs(spark) >= gcs_before + 3
    assert_rows_equal(roots, [(1, 0), (2, 0), (3, 0)])


def test_low_heap_usage_skips_gc(spark, monkeypatch):
    monkeypatch.setattr(memory, "HEAP_SHARE", 1)
    gcs_before = count_full_gcs(spark)
    memory.release_driver_memory(spark)
    assert count_full_gcs(spark) == gcs_before

"""Intermediate tables: what was shuffled for one is deleted once it is written."""

import time

from pyspark.sql import functions as F

from supplystar.llm.stored import CLEAN_UP, Stored


def test_shuffle_files_go_once_a_table_is_written(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: set(name for name in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name)
    before, setting = files(), spark.conf.get(CLEAN_UP)
    stored = Stored(spark, "shuffled").keep(spark.range(1000).repartition(4, F.xxhash64("id")))
    until = time.time() + 5
    while files() - before and time.time() < until:
        time.sleep(0.1)
    assert not files() - before
    assert spark.conf.get(CLEAN_UP) == setting and stored.count() == 1000

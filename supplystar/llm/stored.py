"""Tables that one run writes to the cluster's shared folder and reads again.

A stored table cuts the lineage, so a lost executor costs one stage and not the whole run, and
Spark knows its true size when it plans the joins that follow. What was shuffled for it goes as soon as it
is written. The files go when they are dropped, and the rest when the driver ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from supplystar.session import fresh_path

#: Without this, Spark keeps the shuffle files of a finished query until the driver happens to collect its garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: For each block of ``working_tables`` that is open, what was stored in it.
_open: list[list[Stored]] = []


@contextmanager
def working_tables() -> Iterator[None]:
    """Deletes, at the end of the block, the tables of every ``Stored`` that was made in it.

    Results that read those tables must have been written by then.
    """
    made: list[Stored] = []
    _open.append(made)
    try:
        yield
    finally:
        _open.pop()
        for store in made:
            store.files.delete(store.path, True)


class Stored:
    """Keeps intermediate tables of one run under a new folder of their own."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = fresh_path(spark, name)
        self.count = 0
        self.kept: list[tuple[DataFrame, str]] = []
        self.path = spark._jvm.org.apache.hadoop.fs.Path(self.root)
        self.files = self.path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.files.mkdirs(self.path)
        self.files.deleteOnExit(self.path)
        if _open:
            _open[-1].append(self)

    def keep(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count}"
        before = self.spark.conf.get(CLEAN_UP)
        self.spark.conf.set(CLEAN_UP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(CLEAN_UP, before)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.kept.append((stored, path))
        return stored

    def drop(self, *tables: DataFrame | None) -> None:
        """Deletes stored tables that nothing reads any more."""
        for stored, path in [pair for pair in self.kept if any(pair[0] is table for table in tables)]:
            self.files.delete(self.spark._jvm.org.apache.hadoop.fs.Path(path), True)
            self.kept = [pair for pair in self.kept if pair[0] is not stored]

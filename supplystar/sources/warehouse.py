"""The warehouse: six typed catalog tables, fully replaced on each load.

Each load writes its own partition of every table. One small table, ``loads``, lists the loads that were
finished, and the six names that users query are views of the newest one. So all six switch at once, when
a load is listed, and a load stopped before that changes nothing they see.

Spark's catalog does not enforce primary keys, foreign keys or column lengths, so a load runs those
checks as queries over the incoming rows and writes nothing unless all of them pass.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplystar import model
from supplystar.plans import quality
from supplystar.plans.star import StarTables
from supplystar.session import fresh_path
from supplystar.sources import star_csv
from supplystar.sources.csv_records import header_names, read_csv
from supplystar.sources.versions import subfolders

log = logging.getLogger(__name__)

CHECK_SCHEMA = "check string, table_name string, violations bigint, passed boolean, column_name string"


class LoadRejected(RuntimeError):
    """Raised when the incoming tables fail a check; the warehouse is left as it was."""

    def __init__(self, failed: list, checks: list):
        self.failed = failed
        self.checks = checks
        super().__init__(f"warehouse load rejected: {failed}")


def warehouse_create(spark: SparkSession, database: str, location: str) -> None:
    """Create the database, its tables with their warehouse types, and the views (idempotent)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.loads (load BIGINT) USING parquet LOCATION '{location}/loads'")
    for t in model.STAR_TABLES:
        partitioned_table(spark, database, location, f"{t.name}_loads", t.warehouse_ddl)
        columns = ", ".join(f"`{name}`" for name in t.names)
        spark.sql(f"CREATE VIEW IF NOT EXISTS `{database}`.`{t.name}` AS SELECT {columns} FROM `{database}`.`{t.name}_loads` "
                  f"WHERE load = (SELECT max(load) FROM `{database}`.loads)")


def partitioned_table(spark: SparkSession, database: str, location: str, name: str, columns: str) -> None:
    """A table with a partition for each load. One that a catalog forgot is picked up from its files."""
    if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({columns}, load BIGINT) USING parquet PARTITIONED BY (load) LOCATION '{location}/{name}'")
        if subfolders(spark, f"{location}/{name}"):
            spark.sql(f"ALTER TABLE `{database}`.`{name}` RECOVER PARTITIONS")


def next_load(spark: SparkSession, database: str) -> int:
    """The number of the load to come. A stopped load's number is used again, and its rows are replaced."""
    return (spark.table(f"`{database}`.loads").agg(F.max("load")).first()[0] or 0) + 1


def write_load(spark: SparkSession, database: str, name: str, load: int, rows: DataFrame) -> None:
    spark.sql(f"INSERT OVERWRITE TABLE `{database}`.`{name}` PARTITION (load = {load}) SELECT * FROM {{rows}}", rows=rows)


def finish_load(spark: SparkSession, database: str, load: int) -> None:
    """Makes a fully written load the one that all six views show."""
    spark.sql(f"INSERT INTO `{database}`.loads VALUES ({load})")


def warehouse_refresh(spark: SparkSession, database: str) -> None:
    """Empty the warehouse: all six tables at once."""
    load = next_load(spark, database)
    for t in model.STAR_TABLES:
        write_load(spark, database, f"{t.name}_loads", load, spark.createDataFrame([], t.warehouse_ddl))
    finish_load(spark, database, load)


def read_positional(spark: SparkSession, path: str, table: model.StarTable) -> DataFrame:
    """A CSV folder read by position (the header line is skipped, not used to bind),
    every field as text; a line with a different number of fields fails the read."""
    raw = read_csv(spark, path, ", ".join(f"`{n}` string" for n in table.names), star_csv.READ_OPTIONS)
    return raw.select(*[star_csv.typed_text(n, t) for n, t in table.columns])


def _check_header_width(spark: SparkSession, path: str, table: model.StarTable) -> None:
    width = len(header_names(spark, path)) or len(table.names)
    if width != len(table.names):
        raise ValueError(f"{table.name}: file has {width} columns, the table declares {len(table.names)}")


def load_checks(star: StarTables) -> DataFrame:
    """Keys, the calendar's required day, references and declared limits, as one result."""
    null_col = F.lit(None).cast("string").alias("column_name")
    return quality.union_all([
        quality.check_primary_keys(star).select(*quality.CHECK_COLUMNS, null_col),
        quality.check_not_null(star).select(*quality.CHECK_COLUMNS, null_col),
        quality.check_foreign_keys(star).select(*quality.CHECK_COLUMNS, null_col),
        quality.check_type_limits(star).select(*quality.LIMIT_COLUMNS),
    ])


def warehouse_load(spark: SparkSession, export_dir: str, database: str, location: str) -> DataFrame:
    """Load the exported CSV folders into the warehouse, log each table's rows and return the check rows.

    Raises ``LoadRejected`` before any table changes when a check fails.
    """
    incoming, copies = {}, fresh_path(spark, "warehouse-load")
    for t in model.STAR_TABLES:
        path = f"{export_dir}/{t.name}"
        _check_header_width(spark, path, t)
        # Text is parsed once; all checks and the load itself read the copy.
        read_positional(spark, path, t).write.parquet(f"{copies}/{t.name}")
        incoming[t.name] = spark.read.schema(t.ddl).parquet(f"{copies}/{t.name}")
    star = StarTables(**incoming)
    checks = load_checks(star).collect()
    failed = [r.asDict() for r in checks if not r["passed"]]
    if failed:
        raise LoadRejected(failed, checks)

    warehouse_create(spark, database, location)
    load = next_load(spark, database)
    for t in model.STAR_TABLES:
        write_load(spark, database, f"{t.name}_loads", load, quality.conform_types(incoming[t.name], t))
    finish_load(spark, database, load)
    counts = quality.row_count_audit(warehouse_tables(spark, database).as_dict()).collect()
    log.info("rows loaded: %s", {row["table_name"]: row["row_count"] for row in counts})
    return spark.createDataFrame(checks, CHECK_SCHEMA)


def warehouse_tables(spark: SparkSession, database: str) -> StarTables:
    """Open the six warehouse tables."""
    return StarTables(**{t.name: spark.table(f"`{database}`.`{t.name}`") for t in model.STAR_TABLES})

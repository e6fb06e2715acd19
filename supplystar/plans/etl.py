"""Whole runs: the gated nightly build of the star, and the exploration run that
profiles, builds and exports without stopping."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplystar import model
from supplystar.operators.lookup import missing_keys
from supplystar.plans import profiling, quality
from supplystar.plans.star import STAR_SQL, StarTables, build_star
from supplystar.sources.star_csv import export_star_csv
from supplystar.sources.versions import complete, current_version, next_version

GATE_SCHEMA = "check string, table_name string, violations bigint, passed boolean"


class GateFailed(RuntimeError):
    """Raised when a gate check fails; nothing has been written."""

    def __init__(self, failed: list):
        self.failed = failed
        super().__init__(f"quality gate failed: {failed}")


def write_star(star: StarTables, target: str) -> None:
    """Write the six Parquet tables as a new version under ``target``, which becomes current at the end.
    Fact files are sorted by date key inside each task, so a date-range filter skips
    row groups without a global sort."""
    tables, spark = star.as_dict(), star.fact_orders.sparkSession
    version = next_version(spark, target)
    for t in model.STAR_TABLES:
        df = tables[t.name]
        if t.name == model.FACT_ORDERS.name:
            df = df.sortWithinPartitions("date_id")
        df.write.parquet(f"{version}/{t.name}")
    complete(spark, version)


def read_star(spark: SparkSession, target: str) -> StarTables:
    """Open the six Parquet tables of the newest complete version that ``write_star`` wrote."""
    version = current_version(spark, target)
    return StarTables(**{t.name: spark.read.parquet(f"{version}/{t.name}") for t in model.STAR_TABLES})


def run_star_etl(spark: SparkSession, extract: DataFrame, target: str, raise_on_failure: bool = True) -> DataFrame:
    """Stage, build the five dimensions and the fact, run the five gate checks, and only
    if all pass replace the six tables in ``target``. Returns the gate rows.

    When a check fails nothing is written: the run raises ``GateFailed``, or with
    ``raise_on_failure=False`` returns the gate rows so a scheduler can report them.
    """
    star = build_star(extract)
    gate = quality.quality_gate(star).collect()
    failed = [r.asDict() for r in gate if not r["passed"]]
    if failed:
        if raise_on_failure:
            raise GateFailed(failed)
        return spark.createDataFrame(gate, GATE_SCHEMA)
    write_star(star, target)
    return spark.createDataFrame(gate, GATE_SCHEMA)


def verification_figures(star: StarTables) -> DataFrame:
    """(measure, value): staging and fact rows, orphan customer and product lines, and
    the unmatched date rate."""
    fact = star.fact_orders

    def figure(df: DataFrame, name: str, value) -> DataFrame:
        return df.agg(value.cast("double").alias("value")).select(F.lit(name).alias("measure"), "value")

    orphan_c = missing_keys(fact.select("customer_id"), star.dim_customer, "customer_id", "customer_id")
    orphan_p = missing_keys(fact.select("product_id"), star.dim_product, "product_id", "product_id")
    return quality.union_all([
        figure(star.staging, "staging_rows", F.count(F.lit(1))),
        figure(fact, "fact_rows", F.count(F.lit(1))),
        figure(orphan_c, "orphan_customer_rows", F.count(F.lit(1))),
        figure(orphan_p, "orphan_product_rows", F.count(F.lit(1))),
        quality.unmatched_date_rate(fact).select(F.lit("unmatched_date_rate").alias("measure"), F.col("rate").alias("value")),
    ])


def notebook_build_and_export(
    spark: SparkSession,
    extract: DataFrame,
    target: str,
    show: Callable[[str, list], None] | None = None,
) -> DataFrame:
    """Profile the extract, build the star with the wide location table, show the
    verification figures and export six CSV folders whatever the figures say.

    ``show`` receives each profile's (small) result rows; by default they are printed.
    """
    show = show or (lambda name, rows: print(name, *rows, sep="\n  "))
    profiles = {
        "shape": profiling.profile_shape(extract),
        "schema": profiling.profile_schema(spark, extract),
        "nulls": profiling.profile_nulls(extract),
        "cardinality": profiling.profile_cardinality(extract),
        "describe": profiling.profile_describe(extract),
        "value_counts": profiling.profile_value_counts(extract),
    }
    for name, df in profiles.items():
        show(name, df.collect())
    star = build_star(extract, wide_location=True)
    figures = verification_figures(star).collect()
    show("verification", figures)
    export_star_csv(star, target).collect()
    return spark.createDataFrame(figures, "measure string, value double")


NOTEBOOK_BUILD_AND_EXPORT_SQL = STAR_SQL + """
SELECT 'staging_rows' AS measure, CAST(count(*) AS DOUBLE) AS value FROM stg
UNION ALL SELECT 'fact_rows', count(*) FROM fact
UNION ALL SELECT 'orphan_customer_rows', count(*) FROM fact f
  WHERE f.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id)
UNION ALL SELECT 'orphan_product_rows', count(*) FROM fact f
  WHERE f.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id)
UNION ALL SELECT 'unmatched_date_rate', CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE date_id IS NULL) / count(*) END FROM fact
"""
RUN_STAR_ETL_SQL = quality.QUALITY_GATE_SQL

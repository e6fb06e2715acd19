"""A warehouse load that takes every acceptable row and sets the others aside with their reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplystar import model
from supplystar.functions import date_key, decimal_fits
from supplystar.plans import quality
from supplystar.plans.star import FACT_SELECT, STAR_SQL, build_staging, build_star, fact_lines
from supplystar.session import fresh_path
from supplystar.sources.warehouse import finish_load, next_load, partitioned_table, warehouse_create, write_load

FACT = model.FACT_ORDERS
REJECTED = "rejected_rows"
REJECTED_COLUMNS = "table_name string, row_id bigint, reasons array<struct<check: string, column_name: string>>, content string"


def limit_reasons(table: model.StarTable) -> list[Column]:
    """For each limited column a reason, or NULL where the value keeps the limit."""
    decimals = {name: (p, s) for name, p, s in model.decimal_limits(table)}
    broken = {name: ~decimal_fits(name, *decimals[name]) for name in decimals}
    broken |= {name: F.length(F.rtrim(F.col(name))) > model.text_limit(name) for name, kind in table.columns if kind == "string"}
    return [reason("type_limit", name, condition) for name, condition in broken.items()]


def reason(check: str, column: str, condition: Column) -> Column:
    return F.when(condition, F.struct(F.lit(check).alias("check"), F.lit(column).alias("column_name")))


def judged(rows: DataFrame, reasons: list[Column]) -> DataFrame:
    return rows.withColumn("reasons", F.filter(F.array(*reasons), lambda r: r.isNotNull()))


def _written(rows: DataFrame) -> DataFrame:
    """The same rows read from files: worked out once, and of a size that Spark knows when it plans a join."""
    spark = rows.sparkSession
    path = fresh_path(spark, "warehouse-rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def judged_fact(lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact lines (with their ``source_row``) and why each can't be loaded beside ``dims``, as loaded.

    Repeated items and missing keys are found by key first, so a product that a tenth of all lines have is
    looked up once. There are few of them as a rule, and then the lines themselves stay where they are.
    """
    again = lines.where(F.col(FACT.key).isNotNull()).groupBy(F.col(FACT.key).alias("_item")).agg(
        F.min(model.ORDER_COLUMN).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    source = lines
    lines = lines.join(_written(again), F.col(FACT.key) == F.col("_item"), "left")
    reasons = [reason("primary_key", FACT.key, F.col(FACT.key).isNull() | (F.col(model.ORDER_COLUMN) > F.col("_first")))]
    for column, dim, key, _ in model.FOREIGN_KEYS:
        used = source.select(F.col(column).alias(f"_{column}")).where(F.col(f"_{column}").isNotNull()).distinct()
        missing = used.join(dims[dim].select(key), F.col(f"_{column}") == F.col(key), "left_anti")
        lines = lines.join(_written(missing), F.col(column) == F.col(f"_{column}"), "left")
        reasons.append(reason("foreign_key", column, F.col(f"_{column}").isNotNull()))
    return judged(lines, reasons + limit_reasons(FACT)).select(model.ORDER_COLUMN, *FACT.names, "reasons")


def warehouse_load_quarantine(spark: SparkSession, extract: DataFrame, database: str, location: str) -> DataFrame:
    """Load the star of ``extract`` row by row: (table_name, check, column_name, row_id, row_count).

    A row is set aside if its key is missing or, in the fact, taken by an earlier row, if a value is too
    large for its column, or if the fact names a customer, product or day that was not loaded. Rejected rows
    go to the table ``rejected_rows``, whole and with all reasons. The result has a row for each reason, and
    for each table one with the check ``loaded`` and the rows it then holds. All tables switch together at
    the end; a stopped load leaves the earlier one in use.
    """
    warehouse_create(spark, database, location)
    partitioned_table(spark, database, location, REJECTED, REJECTED_COLUMNS)
    load, star, dims, rejected = next_load(spark, database), build_star(extract), {}, []
    for table in sorted(model.STAR_TABLES, key=lambda t: t.name == FACT.name):
        if table.name == FACT.name:
            lines = fact_lines(build_staging(extract), keep=(model.ORDER_COLUMN,)).withColumn("date_id", date_key("order_date"))
            rows, row_id = judged_fact(lines, dims), model.ORDER_COLUMN
        else:
            missing = reason("primary_key", table.key, F.col(table.key).isNull())
            rows, row_id = _written(judged(star.as_dict()[table.name], [missing, *limit_reasons(table)])), table.key
        write_load(spark, database, f"{table.name}_loads", load, quality.conform_types(rows.where(F.size("reasons") == 0), table))
        dims[table.name] = spark.table(f"`{database}`.`{table.name}_loads`").where(F.col("load") == load)
        rejected.append(rows.where(F.size("reasons") > 0).select(
            F.lit(table.name).alias("table_name"), F.col(row_id).cast("bigint").alias("row_id"), "reasons", F.to_json(F.struct(*table.names)).alias("content")))
    write_load(spark, database, REJECTED, load, quality.union_all(rejected))
    finish_load(spark, database, load)

    reasons = spark.table(f"`{database}`.{REJECTED}").where(F.col("load") == load).select("table_name", "row_id", F.explode("reasons").alias("r"))
    reasons = reasons.select("table_name", "r.check", "r.column_name", "row_id", F.lit(None).cast("bigint").alias("row_count"))
    counts = quality.row_count_audit(dims).select(
        "table_name", F.lit("loaded").alias("check"), F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("bigint").alias("row_id"), "row_count")
    return reasons.unionByName(counts)


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _sql() -> str:
    """Each rejected row and column, and each table's rows without any."""
    parts, loaded = [], []
    row = "SELECT '{table}' AS table_name, '{check}' AS \"check\", '{column}' AS column_name, CAST({id} AS BIGINT) AS row_id FROM {source} WHERE {condition}"
    for table in model.STAR_TABLES:
        fact = table.name == FACT.name
        at = {"table": table.name, "source": "lines" if fact else table.name, "id": model.ORDER_COLUMN if fact else table.key}
        parts.append(row.format(**at, check="primary_key", column=table.key, condition=f"{table.key} IS NULL" + " OR copy > 1" * fact))
        decimals = {name: (p, s) for name, p, s in model.decimal_limits(table)}
        for name, kind in table.columns:
            if name in decimals:
                p, s = decimals[name]
                parts.append(row.format(**at, check="type_limit", column=name, condition=f"{name} IS NOT NULL AND TRY_CAST(CAST({name} AS VARCHAR) AS DECIMAL({p},{s})) IS NULL"))
            elif kind == "string":
                parts.append(row.format(**at, check="type_limit", column=name, condition=f"length(rtrim({name})) > {model.text_limit(name)}"))
        loaded.append(f"SELECT '{table.name}', 'loaded', NULL, NULL, (SELECT count(*) FROM {at['source']}) - (SELECT count(DISTINCT coalesce(row_id, -1)) FROM rejected WHERE table_name = '{table.name}')")
    references = [
        row.format(table=FACT.name, source="lines", id=model.ORDER_COLUMN, check="foreign_key", column=column,
                   condition=f"{column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {dim} WHERE {key} IS NOT NULL AND {key} NOT IN "
                             f"(SELECT row_id FROM broken WHERE table_name = '{dim}' AND row_id IS NOT NULL))")
        for column, dim, key, _ in model.FOREIGN_KEYS]
    lines = f"SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY source_row) AS copy FROM ({FACT_SELECT}, source_row FROM stg)"
    return (STAR_SQL + f", lines AS ({lines}), broken AS ({' UNION ALL '.join(parts)}), rejected AS (SELECT * FROM broken UNION ALL {' UNION ALL '.join(references)}) "
            "SELECT *, CAST(NULL AS BIGINT) AS row_count FROM rejected UNION ALL " + " UNION ALL ".join(loaded))


WAREHOUSE_LOAD_QUARANTINE_SQL = _sql()

"""Profiling the raw extract: the 53 business columns, never the file position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplystar import model
from supplystar.operators import profile
from supplystar.operators.ranking import preview

PROFILED = model.PROFILED_COLUMNS
NUMERIC = [n for n, t in model.EXTRACT_COLUMNS if t in ("int", "bigint", "double") and n != model.ORDER_COLUMN]
CATEGORICAL = ["delivery_status", "shipping_mode", "market", "order_status", "customer_country", "order_region"]


def profile_shape(extract: DataFrame) -> DataFrame:
    return profile.profile_shape(extract, PROFILED)


def profile_schema(spark: SparkSession, extract: DataFrame) -> DataFrame:
    return profile.profile_schema(spark, extract, [c for c in extract.columns if c != model.ORDER_COLUMN])


def profile_nulls(extract: DataFrame, n: int = 15) -> DataFrame:
    return profile.profile_nulls(extract, PROFILED, n)


def profile_cardinality(extract: DataFrame, n: int = 15) -> DataFrame:
    return profile.profile_cardinality(extract, PROFILED, n)


def approx_profile_cardinality(extract: DataFrame) -> DataFrame:
    return profile.approx_cardinality(extract, PROFILED)


def profile_describe(extract: DataFrame) -> DataFrame:
    return profile.profile_describe(extract, profile.numeric_columns(extract, PROFILED))


def profile_describe_by_market(extract: DataFrame) -> DataFrame:
    """Summary statistics of every numeric column for each destination market."""
    return profile.profile_describe_by(extract, profile.numeric_columns(extract, PROFILED), "market")


def approx_profile_quartiles(extract: DataFrame) -> DataFrame:
    return profile.approx_quartiles(extract, profile.numeric_columns(extract, PROFILED))


def profile_value_counts(extract: DataFrame, n: int = 10) -> DataFrame:
    return profile.value_counts(extract, CATEGORICAL, n)


def select_by_type(extract: DataFrame) -> DataFrame:
    """The file position and every numeric extract column, in stored order."""
    return extract.select(model.ORDER_COLUMN, *profile.numeric_columns(extract, PROFILED))


def preview_extract(extract: DataFrame, n: int = 5) -> DataFrame:
    return preview(extract, model.ORDER_COLUMN, n)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TYPES = dict(model.EXTRACT_COLUMNS)
# Doubles compare by value, so -0.0 is written as 0.0 (adding 0.0 clears the sign).
_ALL_TEXT = ", ".join(
    f"CAST({c} + 0.0 AS VARCHAR) AS {c}" if _TYPES[c] == "double" else f"CAST({c} AS VARCHAR) AS {c}"
    for c in PROFILED
)
_ALL_NUM = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC)
_TYPE_NAMES = "CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END"

PROFILE_SHAPE_SQL = f"SELECT count(*) AS rows, CAST({len(PROFILED)} AS INTEGER) AS columns FROM order_lines"

PROFILE_SCHEMA_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS position, column_name,
       {_TYPE_NAMES} AS data_type
FROM information_schema.columns WHERE table_name = 'order_lines' AND column_name <> 'source_row'
"""

PROFILE_NULLS_SQL = f"""
WITH cells AS (
  SELECT * FROM (SELECT {_ALL_TEXT} FROM order_lines) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), per AS (SELECT column_name, count(*) - count(value) AS nulls FROM cells GROUP BY column_name)
SELECT CAST(row_number() OVER (ORDER BY nulls DESC, column_name) AS INTEGER) AS rank, column_name, nulls
FROM per ORDER BY nulls DESC, column_name LIMIT 15
"""

PROFILE_CARDINALITY_SQL = f"""
WITH cells AS (
  SELECT * FROM (SELECT {_ALL_TEXT} FROM order_lines) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), per AS (SELECT column_name, count(DISTINCT value) AS distinct_values FROM cells GROUP BY column_name)
SELECT CAST(row_number() OVER (ORDER BY distinct_values DESC, column_name) AS INTEGER) AS rank, column_name, distinct_values
FROM per ORDER BY distinct_values DESC, column_name LIMIT 15
"""

PROFILE_DESCRIBE_SQL = f"""
WITH cells AS (
  SELECT * FROM (SELECT {_ALL_NUM} FROM order_lines) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM cells GROUP BY column_name
"""

PROFILE_DESCRIBE_BY_MARKET_SQL = f"""
WITH cells AS (
  SELECT * FROM (SELECT market, {_ALL_NUM} FROM order_lines) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE market)))
)
SELECT market, column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM cells GROUP BY market, column_name
"""

PROFILE_VALUE_COUNTS_SQL = f"""
WITH cells AS (
  SELECT * FROM (SELECT {", ".join(CATEGORICAL)} FROM order_lines) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
), counted AS (SELECT column_name, value, count(*) AS count FROM cells GROUP BY column_name, value),
ranked AS (
  SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS rank,
         value, count FROM counted
)
SELECT * FROM ranked WHERE rank <= 10
"""

SELECT_BY_TYPE_SQL = f"SELECT source_row, {', '.join(NUMERIC)} FROM order_lines"

PREVIEW_EXTRACT_SQL = "SELECT * FROM order_lines ORDER BY source_row LIMIT 5"

"""Profiling any flat DataFrame: shape, schema, missing values, cardinality, statistics
and frequent values.

Wide profiles are one pass: every column's counter is an aggregate of the same scan.
Per-column results are then turned into rows with ``explode`` over a small array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from supplystar.operators.quantiles import exact_quantiles


def _rows(agg_row: DataFrame, names: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``{field}_{i}`` into one row per name."""
    structs = [
        F.struct(F.lit(n).alias("column_name"), *[F.col(f"{f}_{i}").alias(f) for f in fields])
        for i, n in enumerate(names)
    ]
    return agg_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def profile_shape(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(columns)).cast("int").alias("columns"))


def profile_schema(spark: SparkSession, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Position (1-based, in stored order), name and Spark type name of each column."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [(i + 1, c, types[c]) for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def profile_nulls(df: DataFrame, columns: Sequence[str], n: int = 15) -> DataFrame:
    """The n columns with the most NULLs (ties by name), ranked 1..n. Blank text is not NULL."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"nulls_{i}") for i, c in enumerate(columns)])
    rows = _rows(counts, columns, {"nulls": "bigint"})
    return _rank(rows, "nulls", n)


def _rank(rows: DataFrame, measure: str, n: int) -> DataFrame:
    w = Window.orderBy(F.col(measure).desc(), F.col("column_name").asc())
    # ``rows`` has one row per profiled column, so this window is over a schema-sized table.
    return rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        "rank", "column_name", F.col(measure).cast("long").alias(measure)
    )


def _kind(df: DataFrame, c: str) -> str:
    t = df.schema[c].dataType.simpleString()
    if t in ("double", "float"):
        return "d"
    if t in ("int", "bigint", "smallint", "tinyint"):
        return "l"
    return "s"


def long_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, s, d, l) for every non-null cell of ``columns``, the value kept in its
    own type (text, double or integer; the other two NULL). One ``unpivot`` (an Expand
    inside generated code) per type group; doubles compare by value (-0.0 is 0.0)."""
    groups: dict[str, list[str]] = {"s": [], "d": [], "l": []}
    for c in columns:
        groups[_kind(df, c)].append(c)
    slots = {"s": "string", "d": "double", "l": "long"}
    parts = []
    for kind, cols in groups.items():
        if not cols:
            continue
        cast = [F.col(c).cast(slots[kind]).alias(c) for c in cols]
        u = df.select(*cast).unpivot([], cols, "column_name", "_v").where(F.col("_v").isNotNull())
        value = F.when(F.col("_v") == 0, F.lit(0.0)).otherwise(F.col("_v")) if kind == "d" else F.col("_v")
        parts.append(u.select(
            "column_name",
            *[(value if k == kind else F.lit(None)).cast(t).alias(k) for k, t in slots.items()],
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _with_all_columns(df: DataFrame, found: DataFrame, columns: Sequence[str], measure: str, zero) -> DataFrame:
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce(measure, F.lit(zero)).alias(measure)
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact distinct non-null values per column: unpivot, then two hash aggregations
    (per (column, value), then per column); each partial step dedups before the shuffle."""
    pairs = long_cells(df, columns).distinct()
    found = pairs.groupBy("column_name").agg(F.count(F.lit(1)).cast("long").alias("distinct_values"))
    return _with_all_columns(df, found, columns, "distinct_values", 0).withColumn(
        "distinct_values", F.col("distinct_values").cast("long")
    )


def profile_cardinality(df: DataFrame, columns: Sequence[str], n: int = 15) -> DataFrame:
    """The n columns with the most distinct non-null values (ties by name), ranked 1..n."""
    return _rank(distinct_counts(df, columns), "distinct_values", n)


def approx_cardinality(df: DataFrame, columns: Sequence[str], rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-null values per column: one HyperLogLog++ sketch per column
    over the unpivoted cells, each cell reduced to a 64-bit hash of its typed value. Each
    task merges its rows into one fixed-size sketch per column before the shuffle."""
    cells = long_cells(df, columns)
    est = cells.groupBy("column_name").agg(
        F.approx_count_distinct(F.xxhash64("s", "d", "l"), rsd).cast("double").alias("distinct_estimate")
    )
    return _with_all_columns(df, est, columns, "distinct_estimate", 0.0)


def numeric_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """Columns of a numeric type, in stored order."""
    wanted = set(columns) if columns is not None else None
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and (wanted is None or f.name in wanted)
    ]


def numeric_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value double) for every cell of numeric ``columns``, NULLs kept."""
    cast = [F.col(c).cast("double").alias(c) for c in columns]
    return df.select(*cast).unpivot([], list(columns), "column_name", "value")


def profile_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column: count, mean, sample deviation, min, interpolated quartiles, max.

    Quartiles are exact, interpolated between the order statistics around position
    p(n-1), and computed without gathering a column into one task (``exact_quantiles``).
    """
    return profile_cells(numeric_cells(df, columns))


def profile_cells(cells: DataFrame) -> DataFrame:
    """The statistics of ``profile_describe`` for a long table (column_name, value)."""
    x = F.col("value")
    stats = cells.groupBy("column_name").agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
        F.min(x).alias("min"), F.max(x).alias("max"),
    )
    q = exact_quantiles(cells, [0.25, 0.5, 0.75]).groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
          for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]]
    )
    return stats.join(q, "column_name", "left").select(
        "column_name", "count", "mean", "stddev", "min", "q25", "q50", "q75", "max"
    )


def profile_describe_by(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """``profile_describe`` for each value of ``by``, NULL being one. A column without values in a group has
    the count 0 and NULLs. A group that holds most rows is cut up by value like any other."""
    cells = df.select(F.col(by), *[F.col(c).cast("double").alias(f"_{c}") for c in columns]).unpivot([by], [f"_{c}" for c in columns], "column_name", "value")
    # Group and column together take the place of the column, and NULL groups are equal inside a struct.
    cells = cells.select(F.struct(by, F.substring("column_name", 2, 1000).alias("column_name")).alias("column_name"), "value")
    return profile_cells(cells).select(F.col(f"column_name.{by}").alias(by), "column_name.column_name", "count", "mean", "stddev", "min", "q25", "q50", "q75", "max")


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Per numeric column: exact count and approximate quartiles (values of the column
    whose rank is within 1/accuracy of the target), in fixed memory per column."""
    cells = numeric_cells(df, columns)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    stats = cells.groupBy("column_name").agg(F.count("value").alias("count"), q.alias("_q"))
    return stats.select(
        "column_name", "count", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def value_counts(df: DataFrame, columns: Sequence[str], n: int = 10) -> DataFrame:
    """For each column, its n most frequent non-null values (ties by value), ranked 1..n.
    The per-column limit is applied before the final ranking (WindowGroupLimit)."""
    present = [c for c in columns if c in df.columns and isinstance(df.schema[c].dataType, StringType)]
    counts = long_cells(df, present).groupBy("column_name", F.col("s").alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        "column_name", "rank", "value", "count"
    )

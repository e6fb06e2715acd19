"""Quality checks of the star, each returned as rows ``(check, table_name, violations, passed)``.

Checks are aggregations: counts, anti-joins against a dimension's keys, and
conditional counts. Nothing is collected except the few result rows, and a run
gate collects those before it writes anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplystar import model
from supplystar.functions import decimal_fits, to_decimal
from supplystar.operators.lookup import missing_keys
from supplystar.plans.star import STAR_SQL, StarTables

CHECK_COLUMNS = ["check", "table_name", "violations", "passed"]
LIMIT_COLUMNS = CHECK_COLUMNS + ["column_name"]


def all_true(df: DataFrame, predicate: Column) -> DataFrame:
    """One row, one boolean: whether ``predicate`` holds on every row (a NULL result
    counts as false). True on empty input, where ``bool_and`` would give NULL."""
    return df.agg((F.count_if(~F.coalesce(predicate, F.lit(False))) == 0).alias("all_true"))


def _check_row(df: DataFrame, check: str, table: str, violations: Column) -> DataFrame:
    """One check row from a one-row aggregate."""
    v = F.coalesce(violations.cast("long"), F.lit(0).cast("long"))
    return df.agg(v.alias("violations")).select(
        F.lit(check).alias("check"), F.lit(table).alias("table_name"), "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_row_parity(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """|rows(fact) - rows(staging)|: the date lookup must neither lose nor repeat lines.
    Both counts become rows of one small union, so no join is needed to compare them."""
    counts = staging.agg(F.count(F.lit(1)).alias("n")).select(F.lit(1).alias("side"), "n").unionByName(
        fact.agg(F.count(F.lit(1)).alias("n")).select(F.lit(-1).alias("side"), "n")
    )
    return _check_row(counts, "row_parity", "fact_orders", F.abs(F.sum(F.col("side") * F.col("n"))))


def check_customer_fk(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Fact lines whose non-null customer key is not a customer of the dimension."""
    orphans = missing_keys(fact.select("customer_id"), dim_customer, "customer_id", "customer_id")
    return _check_row(orphans, "customer_fk", "fact_orders", F.count(F.lit(1)))


def check_product_fk(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact lines whose non-null product key is not a product of the dimension."""
    orphans = missing_keys(fact.select("product_id"), dim_product, "product_id", "product_id")
    return _check_row(orphans, "product_fk", "fact_orders", F.count(F.lit(1)))


def check_keys_not_null(fact: DataFrame) -> DataFrame:
    """Fact lines without a customer key, and without a product key (two rows)."""
    return union_all([
        _check_row(fact, "customer_id_not_null", "fact_orders", F.count_if(F.col("customer_id").isNull())),
        _check_row(fact, "product_id_not_null", "fact_orders", F.count_if(F.col("product_id").isNull())),
    ])


def quality_gate(star: StarTables) -> DataFrame:
    """The five checks a run must pass before it writes: row parity, both references,
    both non-null keys."""
    return union_all([
        check_row_parity(star.staging, star.fact_orders),
        check_customer_fk(star.fact_orders, star.dim_customer),
        check_product_fk(star.fact_orders, star.dim_product),
        check_keys_not_null(star.fact_orders),
    ])


def unmatched_date_rate(fact: DataFrame) -> DataFrame:
    """How many lines found no calendar key, and their share of all lines (NULL when empty)."""
    return fact.agg(
        F.count_if(F.col("date_id").isNull()).cast("long").alias("unmatched"), F.count(F.lit(1)).alias("_n")
    ).select("unmatched", F.try_divide(F.col("unmatched").cast("double"), F.col("_n").cast("double")).alias("rate"))


def check_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(0)
    return _check_row(per_key, "primary_key", table, F.sum(bad))


def check_primary_keys(star: StarTables) -> DataFrame:
    """The declared primary key of each of the six tables."""
    tables = star.as_dict()
    return union_all([check_primary_key(tables[t.name], t.name, t.key) for t in model.STAR_TABLES])


def check_not_null(star: StarTables) -> DataFrame:
    """The calendar's day column is declared NOT NULL."""
    return _check_row(star.dim_time, "not_null", "dim_time", F.count_if(F.col("order_date").isNull()))


def check_foreign_keys(star: StarTables) -> DataFrame:
    """The fact's three references (customer, product, date); NULL keys pass."""
    tables = star.as_dict()
    parts = []
    for col, dim, key, name in model.FOREIGN_KEYS:
        orphans = missing_keys(star.fact_orders.select(col), tables[dim], col, key)
        parts.append(_check_row(orphans, name, "fact_orders", F.count(F.lit(1))))
    return union_all(parts)


def _limit_terms(table: model.StarTable, columns: Sequence[str]) -> list[tuple[str, Column]]:
    terms = []
    decimals = {c: (p, s) for c, p, s in model.decimal_limits(table)}
    types = dict(table.columns)
    for c in columns:
        if c in decimals:
            p, s = decimals[c]
            terms.append((c, F.count_if(~decimal_fits(c, p, s))))
        elif types.get(c) == "string":
            n = model.text_limit(c)
            terms.append((c, F.count_if(F.length(F.rtrim(F.col(c))) > n)))
    return terms


def check_type_limits(star: StarTables) -> DataFrame:
    """One row per limited column: text longer than its declared length (trailing spaces
    ignored) or a number with too many integer digits for its declared decimal."""
    tables = star.as_dict()
    parts = []
    for t in model.STAR_TABLES:
        df = tables[t.name]
        terms = _limit_terms(t, df.columns)
        if not terms:
            continue
        counts = df.agg(*[expr.cast("long").alias(c) for c, expr in terms])
        rows = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c, _ in terms]))
        parts.append(counts.select(rows.alias("_r")).select(
            F.lit("type_limit").alias("check"), F.lit(t.name).alias("table_name"),
            F.col("_r.v").alias("violations"), (F.col("_r.v") == 0).alias("passed"),
            F.col("_r.c").alias("column_name"),
        ))
    return union_all(parts)


def row_count_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Labelled row counts of the six tables, combined with UNION ALL."""
    return union_all([
        tables[t.name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t.name).alias("table_name"), "row_count")
        for t in model.STAR_TABLES
    ])


def conform_fact_types(fact: DataFrame) -> DataFrame:
    """The fact with the warehouse's decimal types, rounded half away from zero; a value
    that does not fit becomes NULL (check_type_limits reports it)."""
    return conform_types(fact, model.FACT_ORDERS)


def conform_types(df: DataFrame, table: model.StarTable) -> DataFrame:
    cols = []
    for name, typ in table.warehouse_columns:
        if typ.startswith("decimal("):
            p, s = (int(x) for x in typ[len("decimal("):-1].split(","))
            cols.append(to_decimal(name, p, s).alias(name))
        else:
            cols.append(F.col(name).cast(typ).alias(name))
    return df.select(*cols)


def margin_ratio_variants(fact: DataFrame) -> DataFrame:
    """The three margin definitions side by side per line."""
    from supplystar.functions import margin_on_total, margin_positive_sales, margin_ratio

    return fact.select(
        "order_item_id", "sales", "line_total", "order_profit",
        margin_ratio().alias("margin_ratio"),
        margin_on_total().alias("margin_on_total"),
        margin_positive_sales().alias("margin_positive_sales"),
    )


def normalize_field(c: Column) -> Column:
    """A dictionary field name as a column name: trimmed, lower case, each run of
    characters other than a-z and 0-9 made one underscore, outer underscores removed."""
    s = F.regexp_replace(F.lower(F.trim(c)), "[^a-z0-9]+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def check_extract_header(spark: SparkSession, extract: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Extract columns against documented fields: each name with whether the dictionary
    documents it and whether the extract has it."""
    present = spark.createDataFrame(
        [(c,) for c in extract.columns if c != model.ORDER_COLUMN], "column_name string"
    ).withColumn("present", F.lit(True))
    documented = dictionary.select(normalize_field(F.col("field")).alias("column_name")).distinct().withColumn(
        "documented", F.lit(True)
    )
    both = documented.join(present, "column_name", "full_outer")
    return both.select(
        "column_name",
        F.coalesce("documented", F.lit(False)).alias("documented"),
        F.coalesce("present", F.lit(False)).alias("present"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CHECK = "SELECT '{check}' AS \"check\", '{table}' AS table_name, CAST({v} AS BIGINT) AS violations, ({v}) = 0 AS passed"

CHECK_ROW_PARITY_SQL = STAR_SQL + _CHECK.format(
    check="row_parity", table="fact_orders", v="abs((SELECT count(*) FROM fact) - (SELECT count(*) FROM stg))"
)
CHECK_CUSTOMER_FK_SQL = STAR_SQL + _CHECK.format(
    check="customer_fk", table="fact_orders",
    v="(SELECT count(*) FROM fact f WHERE f.customer_id IS NOT NULL AND NOT EXISTS "
      "(SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id))",
)
CHECK_PRODUCT_FK_SQL = STAR_SQL + _CHECK.format(
    check="product_fk", table="fact_orders",
    v="(SELECT count(*) FROM fact f WHERE f.product_id IS NOT NULL AND NOT EXISTS "
      "(SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id))",
)
CHECK_KEYS_NOT_NULL_SQL = STAR_SQL + (
    _CHECK.format(check="customer_id_not_null", table="fact_orders",
                  v="(SELECT count(*) FROM fact WHERE customer_id IS NULL)")
    + " UNION ALL "
    + _CHECK.format(check="product_id_not_null", table="fact_orders",
                    v="(SELECT count(*) FROM fact WHERE product_id IS NULL)")
)
QUALITY_GATE_SQL = (
    CHECK_ROW_PARITY_SQL
    + " UNION ALL " + CHECK_CUSTOMER_FK_SQL[len(STAR_SQL):]
    + " UNION ALL " + CHECK_PRODUCT_FK_SQL[len(STAR_SQL):]
    + " UNION ALL " + CHECK_KEYS_NOT_NULL_SQL[len(STAR_SQL):]
)
UNMATCHED_DATE_RATE_SQL = STAR_SQL + """
SELECT CAST(count(*) FILTER (WHERE date_id IS NULL) AS BIGINT) AS unmatched,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE date_id IS NULL) / count(*) END AS rate
FROM fact
"""
_PK = ("(SELECT coalesce(sum(n), 0) FROM (SELECT {k}, count(*) AS n FROM {t} GROUP BY {k}) "
       "WHERE {k} IS NULL OR n > 1)")
CHECK_PRIMARY_KEYS_SQL = STAR_SQL + " UNION ALL ".join(
    _CHECK.format(check="primary_key", table=t, v=_PK.format(k=k, t=src))
    for t, k, src in [
        ("dim_time", "date_id", "dim_time"), ("dim_customer", "customer_id", "dim_customer"),
        ("dim_product", "product_id", "dim_product"), ("dim_location", "location_id", "dim_location"),
        ("dim_shipping", "shipping_id", "dim_shipping"), ("fact_orders", "order_item_id", "fact"),
    ]
)
CHECK_NOT_NULL_SQL = STAR_SQL + _CHECK.format(
    check="not_null", table="dim_time", v="(SELECT count(*) FROM dim_time WHERE order_date IS NULL)"
)
_FK = ("(SELECT count(*) FROM fact f WHERE f.{c} IS NOT NULL AND NOT EXISTS "
       "(SELECT 1 FROM {d} d WHERE d.{k} = f.{c}))")
CHECK_FOREIGN_KEYS_SQL = STAR_SQL + " UNION ALL ".join(
    _CHECK.format(check=name, table="fact_orders", v=_FK.format(c=c, d=d, k=k))
    for c, d, k, name in model.FOREIGN_KEYS
)


def _type_limits_sql() -> str:
    src = {"fact_orders": "fact"}
    parts = []
    for t in model.STAR_TABLES:
        types = dict(t.columns)
        decimals = {c: (p, s) for c, p, s in model.decimal_limits(t)}
        for c in t.names:
            if c in decimals:
                p, s = decimals[c]
                cond = f"{c} IS NOT NULL AND TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL({p},{s})) IS NULL"
            elif types[c] == "string":
                cond = f"length(rtrim({c})) > {model.text_limit(c)}"
            else:
                continue
            v = f"(SELECT count(*) FROM {src.get(t.name, t.name)} WHERE {cond})"
            parts.append(
                f"SELECT 'type_limit' AS \"check\", '{t.name}' AS table_name, CAST({v} AS BIGINT) AS violations, "
                f"({v}) = 0 AS passed, '{c}' AS column_name"
            )
    return STAR_SQL + " UNION ALL ".join(parts)


CHECK_TYPE_LIMITS_SQL = _type_limits_sql()

ROW_COUNT_AUDIT_SQL = STAR_SQL + """
SELECT 'dim_time' AS table_name, count(*) AS row_count FROM dim_time
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_shipping', count(*) FROM dim_shipping
UNION ALL SELECT 'fact_orders', count(*) FROM fact
"""

CONFORM_FACT_TYPES_SQL = STAR_SQL + """
SELECT * REPLACE (
  TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS unit_price,
  TRY_CAST(CAST(discount_amount AS VARCHAR) AS DECIMAL(10,2)) AS discount_amount,
  TRY_CAST(CAST(discount_rate AS VARCHAR) AS DECIMAL(5,2)) AS discount_rate,
  TRY_CAST(CAST(line_total AS VARCHAR) AS DECIMAL(12,2)) AS line_total,
  TRY_CAST(CAST(sales AS VARCHAR) AS DECIMAL(12,2)) AS sales,
  TRY_CAST(CAST(order_benefit AS VARCHAR) AS DECIMAL(12,2)) AS order_benefit,
  TRY_CAST(CAST(order_profit AS VARCHAR) AS DECIMAL(12,2)) AS order_profit,
  TRY_CAST(CAST(margin_ratio AS VARCHAR) AS DECIMAL(5,4)) AS margin_ratio)
FROM fact
"""

MARGIN_RATIO_VARIANTS_SQL = STAR_SQL + """
SELECT order_item_id, sales, line_total, order_profit,
       CASE WHEN sales <> 0 THEN order_profit / sales END AS margin_ratio,
       CASE WHEN line_total <> 0 THEN order_profit / line_total END AS margin_on_total,
       CASE WHEN sales > 0 THEN order_profit / sales END AS margin_positive_sales
FROM fact
"""

CHECK_EXTRACT_HEADER_SQL = """
WITH doc AS (
  SELECT DISTINCT regexp_replace(regexp_replace(lower(trim(field)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS column_name
  FROM field_dictionary
),
cols AS (
  SELECT column_name FROM information_schema.columns
  WHERE table_name = 'order_lines' AND column_name <> 'source_row'
)
SELECT coalesce(d.column_name, c.column_name) AS column_name,
       d.column_name IS NOT NULL AS documented, c.column_name IS NOT NULL AS present
FROM doc d FULL OUTER JOIN cols c ON d.column_name = c.column_name
"""

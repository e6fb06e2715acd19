"""Publishing the star to an external SQL database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from supplystar import model
from supplystar.plans import quality
from supplystar.plans.star import StarTables


def _column_types(table: model.StarTable) -> str:
    """Declared SQL types for text columns, so the database enforces the lengths."""
    cols = []
    for name, typ in table.warehouse_columns:
        if typ == "string":
            cols.append(f"{name} VARCHAR({model.text_limit(name)})")
    return ", ".join(cols)


def publish_star_jdbc(
    star: StarTables | Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10000,
    connections: int = 8,
    declare_text_lengths: bool = True,
) -> None:
    """Bulk-load the six tables, converted to warehouse types, in dependency order.

    The fact is emptied before the dimensions are replaced and loaded after them, so a
    database that enforces the fact's references never sees a dangling key. Each table
    is written by at most ``connections`` concurrent tasks in batches of ``batch_size``
    rows; ``truncate`` keeps an existing table definition and its constraints.
    """
    tables = star.as_dict() if isinstance(star, StarTables) else dict(star)
    props = dict(properties or {})
    fact = model.FACT_ORDERS

    def write(t: model.StarTable, df: DataFrame) -> None:
        w = (
            quality.conform_types(df, t).write.mode("overwrite")
            .option("truncate", "true").option("batchsize", str(batch_size))
            .option("numPartitions", str(connections))
        )
        types = _column_types(t)
        if declare_text_lengths and types:
            w = w.option("createTableColumnTypes", types)
        w.jdbc(url, t.name, properties=props)

    spark = tables[fact.name].sparkSession
    write(fact, spark.createDataFrame([], fact.ddl))
    for t in model.STAR_TABLES:
        if t.name != fact.name:
            write(t, tables[t.name])
    write(fact, tables[fact.name])

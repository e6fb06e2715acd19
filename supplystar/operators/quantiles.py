"""Exact quantiles without gathering a column into one task.

Values are first counted per (column, value), so a value repeated a billion times is one
row. The counts are range-partitioned by (column, value); inside each range a running
sum gives each value's rank span, and a small table of per-range totals (ranges x
columns rows) turns local ranks into global ones. The wanted order statistics are then
picked by a join against a handful of target ranks and interpolated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplystar.session import shared_folder


def exact_quantiles(cells: DataFrame, probs: Sequence[float], ranges: int | None = None) -> DataFrame:
    """(column_name, p, value) for each column of the long table ``cells``
    (column_name, value) and each p: linear interpolation between the order statistics
    around position p(n-1) of the column's non-null values (0-based)."""
    spark = cells.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hist = cells.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    ranged = hist.repartitionByRange(ranges, "column_name", "value").withColumn("_part", F.spark_partition_id())
    # Spark samples the ranges anew each time it runs the exchange; stored, every branch below sees the same.
    shared_folder(spark)
    ranged = ranged.checkpoint()

    inside = Window.partitionBy("_part", "column_name").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("_cum", F.sum("cnt").over(inside))
    totals = ranged.groupBy("_part", "column_name").agg(F.sum("cnt").alias("_tot"))
    before = Window.partitionBy("column_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_column = Window.partitionBy("column_name")
    offsets = totals.select(
        "_part", "column_name",
        F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"),
        F.sum("_tot").over(per_column).alias("_n"),
    )
    spans = local.join(F.broadcast(offsets), ["_part", "column_name"]).select(
        "column_name", "value", "_n",
        (F.col("_off") + F.col("_cum") - F.col("cnt")).alias("_first"),
        (F.col("_off") + F.col("_cum") - 1).alias("_last"),
    )

    # Target ranks per column: the two order statistics around p(n-1).
    sizes = offsets.select("column_name", "_n").distinct()
    targets = sizes.select(
        "column_name", "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    ).withColumn("_pos", F.col("p") * (F.col("_n") - 1))
    targets = targets.select(
        "column_name", "p",
        F.floor("_pos").cast("long").alias("_lo"),
        F.least(F.floor("_pos").cast("long") + 1, F.col("_n") - 1).alias("_hi"),
        (F.col("_pos") - F.floor("_pos")).alias("_frac"),
    )

    def pick(rank_col: str, name: str) -> DataFrame:
        t = targets.select(F.col("column_name").alias("_tc"), F.col("p").alias("_tp"), F.col(rank_col).alias("_r"))
        cond = (F.col("column_name") == F.col("_tc")) & (F.col("_first") <= F.col("_r")) & (F.col("_r") <= F.col("_last"))
        # ``t`` has (columns x probabilities) rows; it is broadcast and each value span
        # is checked against the few targets of its own column.
        return spans.join(F.broadcast(t), cond).select(
            F.col("_tc").alias("column_name"), F.col("_tp").alias("p"), F.col("value").alias(name)
        )

    lo = pick("_lo", "_v_lo")
    hi = pick("_hi", "_v_hi")
    return (
        targets.join(lo, ["column_name", "p"]).join(hi, ["column_name", "p"])
        .select("column_name", "p", (F.col("_v_lo") + F.col("_frac") * (F.col("_v_hi") - F.col("_v_lo"))).alias("value"))
    )

"""Gap-free surrogate ids in first-appearance order, without a global sort.

A ``row_number()`` over the whole table moves every row into one task. Here each
item falls in a bucket of consecutive positions (``first_row div bucket_rows``);
buckets are counted, a running total over that small count table gives each
bucket's offset, and ids are the offset plus the rank inside the bucket. A bucket
holds at most ``bucket_rows`` items, because items have distinct first positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 1 << 20


def number_by_position(
    df: DataFrame,
    position_col: str,
    id_col: str,
    start: int = 0,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Add ``id_col`` = start+1 .. start+N in ascending ``position_col`` order.

    ``position_col`` must be a non-negative, non-null integer position, distinct per
    row (a first-row number). The count table has one row per non-empty bucket, at
    most max(position) / bucket_rows + 1 rows, which bounds what is broadcast.
    """
    bucket = F.floor(F.col(position_col) / F.lit(bucket_rows)).cast("long")
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_bucket", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    in_bucket = Window.partitionBy("_bucket").orderBy(F.col(position_col))
    return (
        with_bucket.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (F.lit(start) + F.col("_offset") + F.row_number().over(in_bucket)).cast("long"))
        .drop("_bucket", "_offset")
    )

"""Reading the order-line extract: the stored table, or the delivered Latin-1 CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplystar import model
from supplystar.sources.csv_records import csv_records, header_names, read_csv


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """The stored extract (Parquet) with the columns that the file has. A column of another type than
    declared raises here, and a missing one raises in whatever needs it."""
    extract = spark.read.parquet(path)
    declared = dict(model.EXTRACT_COLUMNS)
    wrong = {name: kind for name, kind in extract.dtypes if declared.get(name, kind) != kind}
    if wrong:
        raise ValueError(f"extract columns of undeclared types: {wrong}")
    return extract


OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": ""}


def read_extract_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """The extract as delivered: CSV with a header, columns bound by header name and cast to their
    declared types, file order kept in ``source_row``.

    A record with the wrong number of fields fails the read. Empty fields read as NULL; other text is kept
    exactly, spaces and line breaks included. When the file has no ``source_row`` column, records are
    numbered from 1 in file order.
    """
    names = header_names(spark, path, encoding)
    declared = dict(model.EXTRACT_COLUMNS)
    unknown = [n for n in names if n not in declared]
    if unknown:
        raise ValueError(f"extract header has undeclared columns: {unknown}")
    # Every field as text first, so a number never loses leading zeros or precision on read.
    schema = ", ".join(f"`{n}` string" for n in names)
    if model.ORDER_COLUMN in names:
        raw = read_csv(spark, path, schema, OPTIONS, encoding)
    else:
        raw = csv_records(spark, path, schema, OPTIONS, encoding).select(F.col("record").alias(model.ORDER_COLUMN), "fields.*")

    def typed(n: str):
        text = F.col(n)
        return (F.when(text != "", text) if declared[n] == "string" else text.cast(declared[n])).alias(n)

    return raw.select(*[typed(n) for n, _ in model.EXTRACT_COLUMNS if n in raw.columns])

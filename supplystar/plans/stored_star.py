"""The stored star, kept current by applying deliveries of the extract and withdrawing faulty ones.

The fact lies in parts, one for each range of order item ids. A delivery rewrites only the parts that hold
its items, and adds its new rows to the dimensions; all other files stay as they are. Each change is a new
version that names its files, old and new, and the deliveries applied so far. So a stopped run changes
nothing, and applying a delivery again does nothing.

What each delivery brought is stored as well. Withdrawing one puts back, for its items alone, what the
other deliveries and the first extract say.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplystar import model
from supplystar.operators.first_seen import first_appearance, keep_first
from supplystar.operators.lookup import tuple_anti, tuple_semi
from supplystar.operators.numbering import number_by_position
from supplystar.plans.delta import DELTA_SQL, latest_items
from supplystar.plans.star import (
    FACT_SELECT,
    STAGE_SELECT,
    StarTables,
    attach_surrogate_keys,
    build_dim_customer,
    build_dim_location,
    build_dim_product,
    build_dim_shipping,
    build_dim_time,
    build_staging,
)
from supplystar.sources.versions import complete, contents_of, current_version, next_version, subfolders

ITEM = "order_item_id"
FACT = model.FACT_ORDERS.name
#: Order items of one part of the fact: some hundred MB of lines.
ITEMS_A_PART = 1 << 21
#: Ranges of items in a part, each written by one task.
SLICES = 4
#: Parts whose changed items are marked at once: a bit for each item, so 8 MB at most.
PARTS_AT_ONCE = 32
#: Dimensions with numbered tuples: the tuple's columns and the number.
NUMBERED = {"dim_location": (model.LOCATION_TUPLE, "location_id"), "dim_shipping": (model.SHIPPING_TUPLE, "shipping_id")}
#: Dimensions whose rows have a key of their own and the attributes of its first line.
KEYED = {"dim_customer": build_dim_customer, "dim_product": build_dim_product}
SCHEMAS = {t.name: t.ddl for t in model.STAR_TABLES} | {FACT: f"{model.FACT_ORDERS.ddl}, location_id bigint, shipping_id bigint"}


class StoredStar:
    """A star under ``target``. Its fact also has the ids of its location and shipping rows.

    A version's note holds ``parts`` (the fact's folders by part), ``dims`` (the folders of each dimension),
    ``top`` (the highest number given in each numbered one), ``deliveries`` (name and folder of each one
    applied, in order), and ``first``, the parts and dims that the first extract gave.
    """

    def __init__(self, spark: SparkSession, target: str, items_a_part: int = ITEMS_A_PART):
        self.spark, self.target, self.items_a_part = spark, target, items_a_part

    # ------------------------------------------------------------ reading

    def _note(self) -> dict:
        return contents_of(self.spark, current_version(self.spark, self.target))

    def _read(self, table: str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(*[f"{self.target}/{folder}" for folder in folders])

    def tables(self) -> StarTables:
        """The six tables as they are now."""
        note = self._note()
        dims = {name: self._read(name, folders) for name, folders in note["dims"].items()}
        return StarTables(**dims, fact_orders=self._read(FACT, list(note["parts"].values())))

    def deliveries(self) -> list[str]:
        """The names of the deliveries that the star holds, in the order they were applied."""
        return [delivery["name"] for delivery in self._note()["deliveries"]]

    # ------------------------------------------------------------ writing

    def _write(self, df: DataFrame, folder: str) -> str:
        df.write.parquet(f"{self.target}/{folder}")
        return folder

    def _part(self) -> Column:
        return F.coalesce(F.floor(F.col(ITEM) / self.items_a_part), F.lit(-1)).cast("string")

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """The rows with their part and slice, dealt by both. A task holds all rows of its items."""
        slices = F.coalesce(F.floor(F.col(ITEM) / (self.items_a_part / SLICES)), F.lit(-1))
        return rows.withColumns({"part": self._part(), "slice": slices}).repartition("part", "slice").drop("slice")

    def _write_parts(self, rows: DataFrame, version: str) -> dict[str, str]:
        """Adds fact rows to the version's parts, each file sorted by day so that a range of days skips most of it.

        Returns the folders of all parts that the version has by then.
        """
        folder = f"{version}/{FACT}"
        rows.sortWithinPartitions("part", "date_id").write.mode("append").partitionBy("part").parquet(f"{self.target}/{folder}")
        names = [name for name in subfolders(self.spark, f"{self.target}/{folder}") if name.startswith("part=")]
        return {name.removeprefix("part="): f"{folder}/{name}" for name in names}

    def _touched(self, items: DataFrame) -> list[str]:
        return sorted((row[0] for row in items.select(self._part()).distinct().collect()), key=int)

    def _copy(self, parts: dict[str, str], items: DataFrame, version: str, listed: bool) -> None:
        """Copies from the parts that ``items`` touch the rows of these items, or else all other rows.

        Every 64 neighbouring items share a word with a bit for each. These words are sent to the rows, so the
        fact is read and written where it lies and never shuffled. Rows without an item are not listed.
        """
        touched = [part for part in self._touched(items) if part in parts]
        word, bit = F.shiftright(ITEM, 6).alias("word"), F.col(ITEM).bitwiseAND(63).cast("int")
        for first in range(0, len(touched), PARTS_AT_ONCE):
            some = touched[first : first + PARTS_AT_ONCE]
            marks = items.where(self._part().isin(some)).select(word, F.when(F.col(ITEM).isNotNull(), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("mark"))
            marks = marks.groupBy("word").agg(F.bit_or("mark").alias("marks"))
            rows = self._read(FACT, [parts[part] for part in some]).select("*", word)
            found = F.coalesce(F.getbit("marks", bit) == 1, F.lit(False))
            rows = rows.join(F.broadcast(marks), "word", "left").where(found == listed).drop("word", "marks")
            self._write_parts(rows.withColumn("part", self._part()), version)

    def _replaced(self, note: dict, version: str, items: DataFrame, rows: DataFrame) -> dict[str, str]:
        """The fact's parts once ``rows``, and what the version holds already, stand in place of all rows of
        ``items``; parts without such items stay."""
        self._copy(note["parts"], items, version, listed=False)
        written = self._write_parts(self._sliced(rows), version)
        touched = self._touched(items)
        return {part: folder for part, folder in note["parts"].items() if part not in touched} | written

    def _finish(self, version: str, note: dict) -> None:
        """Writes the calendar of the changed fact and makes the version current."""
        days = self._read(FACT, list(note["parts"].values())).select("order_date")
        note["dims"]["dim_time"] = [self._write(build_dim_time(days), f"{version}/dim_time")]
        complete(self.spark, f"{self.target}/{version}", note)

    def _next(self) -> str:
        return next_version(self.spark, self.target).removeprefix(f"{self.target}/")

    def create(self, extract: DataFrame) -> None:
        """Builds the star from an extract, in place of what the target held."""
        staging, version = build_staging(extract), self._next()
        builders = KEYED | {"dim_location": build_dim_location, "dim_shipping": build_dim_shipping}
        dims = {name: [self._write(build(staging), f"{version}/{name}")] for name, build in builders.items()}
        top = {name: self._read(name, dims[name]).agg(F.max(number)).first()[0] or 0 for name, (_, number) in NUMBERED.items()}
        fact = attach_surrogate_keys(staging, *[self._read(name, dims[name]) for name in NUMBERED])
        parts = self._write_parts(self._sliced(fact), version)
        self._finish(version, {"parts": parts, "dims": dict(dims), "top": top, "deliveries": [], "first": {"parts": parts, "dims": dims}})

    def apply(self, name: str, delivery: DataFrame) -> None:
        """Brings the star up to date with a delivery; ``name`` tells whether it was applied before.

        The last row of each delivered item replaces all rows of that item. Customers and products that the
        star knows keep their attributes, and tuples keep their numbers; new ones are numbered from the
        highest number ever given, in the order of their first row in the delivery.
        """
        note = self._note()
        if name in [known["name"] for known in note["deliveries"]]:
            return
        version, staging = self._next(), build_staging(delivery)
        brought = f"{version}/brought"
        for table, build in KEYED.items():
            rows = self._read(table, [self._write(build(staging), f"{brought}/{table}")])
            new = tuple_anti(rows, self._read(table, note["dims"][table]), [model.STAR_BY_NAME[table].key])
            note["dims"][table] = note["dims"][table] + [self._write(new, f"{version}/{table}")]
        for table, (columns, number) in NUMBERED.items():
            firsts = first_appearance(staging, columns, model.ORDER_COLUMN)
            path = f"{self.target}/{self._write(firsts, f'{brought}/{table}')}"
            new = tuple_anti(self.spark.read.schema(firsts.schema).parquet(path), self._read(table, note["dims"][table]), columns)
            numbered = number_by_position(new, "first_row", number, start=note["top"][table]).select(number, *columns)
            added = self._write(numbered, f"{version}/{table}")
            note["top"][table] = self._read(table, [added]).agg(F.max(number)).first()[0] or note["top"][table]
            note["dims"][table] = note["dims"][table] + [added]
        dims = [self._read(table, note["dims"][table]) for table in NUMBERED]
        lines = attach_surrogate_keys(build_staging(latest_items(delivery)), *dims)
        lines = self._read(FACT, [self._write(lines, f"{brought}/{FACT}")])
        note["parts"] = self._replaced(note, version, lines.select(ITEM), lines)
        note["deliveries"].append({"name": name, "folder": brought})
        self._finish(version, note)

    def withdraw(self, name: str) -> None:
        """Takes a delivery back out. Items that a later one has too keep their rows; the others get back
        the rows that they had without this delivery, or go. So do the dimensions' rows. Numbers stay as
        they are, and a number set free is never given again. A delivery not applied is not an error."""
        note = self._note()
        names = [known["name"] for known in note["deliveries"]]
        if name not in names:
            return
        version, at = self._next(), names.index(name)
        folders = [known["folder"] for known in note["deliveries"]]
        lines = [self._read(FACT, [f"{folder}/{FACT}"]) for folder in folders]
        items = lines[at].select(ITEM)
        for later in lines[at + 1 :]:
            items = items.join(later.select(ITEM), ITEM, "left_anti")
        items = self._read_items(self._write(items, f"{version}/withdrawn"))
        left, restored = items, []
        for earlier in reversed(lines[:at]):
            restored.append(earlier.join(left, ITEM, "left_semi"))
            left = left.join(earlier.select(ITEM), ITEM, "left_anti")
        first, rows = note["first"], self._read(FACT, [])
        self._copy(first["parts"], left, version, listed=True)
        for some in restored:
            rows = rows.unionByName(some)
        note["parts"] = self._replaced(note, version, items, rows)

        del note["deliveries"][at], folders[at]
        for table in KEYED:
            sources = [self._read(table, first["dims"][table])] + [self._read(table, [f"{folder}/{table}"]) for folder in folders]
            ranked = sources[0].withColumn("source", F.lit(0))
            for rank, source in enumerate(sources[1:], 1):
                ranked = ranked.unionByName(source.withColumn("source", F.lit(rank)))
            key, *attributes = model.STAR_BY_NAME[table].names
            note["dims"][table] = [self._write(keep_first(ranked, [key], attributes, "source"), f"{version}/{table}")]
        for table, (columns, _) in NUMBERED.items():
            tuples = self._read(table, first["dims"][table]).select(*columns)
            for folder in folders:
                tuples = tuples.unionByName(self.spark.read.schema(tuples.schema).parquet(f"{self.target}/{folder}/{table}"))
            note["dims"][table] = [self._write(tuple_semi(self._read(table, note["dims"][table]), tuples, columns), f"{version}/{table}")]
        self._finish(version, note)

    def _read_items(self, folder: str) -> DataFrame:
        return self.spark.read.schema(f"{ITEM} bigint").parquet(f"{self.target}/{folder}")


# ---------------------------------------------------------------- reference SQL (DuckDB)

INCREMENTAL_STAR_REFRESH_SQL = DELTA_SQL + """, new_customers AS (
  SELECT DISTINCT customer_id FROM dstg d
  WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = d.customer_id)
), new_products AS (
  SELECT DISTINCT product_card_id FROM dstg d
  WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id IS NOT DISTINCT FROM d.product_card_id)
), new_locations AS (
  SELECT DISTINCT order_city, order_region, market, latitude, longitude FROM dstg n
  WHERE NOT EXISTS (
    SELECT 1 FROM dim_location l
    WHERE l.order_city IS NOT DISTINCT FROM n.order_city AND l.order_region IS NOT DISTINCT FROM n.order_region
      AND l.market IS NOT DISTINCT FROM n.market AND l.latitude IS NOT DISTINCT FROM n.latitude
      AND l.longitude IS NOT DISTINCT FROM n.longitude)
), new_shipping AS (
  SELECT DISTINCT shipping_mode, delivery_status, late_delivery_risk FROM dstg n
  WHERE NOT EXISTS (
    SELECT 1 FROM dim_shipping s
    WHERE s.shipping_mode IS NOT DISTINCT FROM n.shipping_mode AND s.delivery_status IS NOT DISTINCT FROM n.delivery_status
      AND s.late_delivery_risk IS NOT DISTINCT FROM n.late_delivery_risk)
)
SELECT 'dim_time' AS table_name, count(DISTINCT CAST(order_date AS DATE)) AS row_count FROM merged_fact
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer) + (SELECT count(*) FROM new_customers)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product) + (SELECT count(*) FROM new_products)
UNION ALL SELECT 'dim_location', (SELECT count(*) FROM dim_location) + (SELECT count(*) FROM new_locations)
UNION ALL SELECT 'dim_shipping', (SELECT count(*) FROM dim_shipping) + (SELECT count(*) FROM new_shipping)
UNION ALL SELECT 'fact_orders', count(*) FROM merged_fact
"""


# All three extracts in a row: a tuple's number follows from the delivery and row it first appears in.
_LINES = " UNION ALL BY NAME ".join(
    f"(SELECT {i} AS delivery, * FROM ({STAGE_SELECT} FROM {name}))" for i, name in enumerate(["order_lines", "order_lines_delta", "order_lines_delta_2"]))

_NUMBERED_SQL = f"""
WITH lines AS ({_LINES}),
locations AS (
  SELECT CAST(row_number() OVER (ORDER BY place) AS BIGINT) AS location_id, * EXCLUDE place
  FROM (SELECT order_city, order_region, market, latitude, longitude, min((delivery, source_row)) AS place FROM lines GROUP BY ALL)
),
shippings AS (
  SELECT CAST(row_number() OVER (ORDER BY place) AS BIGINT) AS shipping_id, * EXCLUDE place
  FROM (SELECT shipping_mode, delivery_status, late_delivery_risk, min((delivery, source_row)) AS place FROM lines GROUP BY ALL)
),
newest AS (
  SELECT * FROM (
    SELECT *, max(delivery) OVER (PARTITION BY order_item_id) AS latest,
           row_number() OVER (PARTITION BY order_item_id, delivery ORDER BY source_row DESC) AS back
    FROM lines WHERE delivery NOT IN ({{withdrawn}}))
  WHERE delivery = latest AND (delivery = 0 OR back = 1)
)
SELECT f.* EXCLUDE (latitude, longitude), l.location_id, s.shipping_id
FROM ({FACT_SELECT}, latitude, longitude FROM newest) f
JOIN locations l ON f.order_city IS NOT DISTINCT FROM l.order_city AND f.order_region IS NOT DISTINCT FROM l.order_region
 AND f.market IS NOT DISTINCT FROM l.market AND f.latitude IS NOT DISTINCT FROM l.latitude AND f.longitude IS NOT DISTINCT FROM l.longitude
JOIN shippings s ON f.shipping_mode IS NOT DISTINCT FROM s.shipping_mode
 AND f.delivery_status IS NOT DISTINCT FROM s.delivery_status AND f.late_delivery_risk IS NOT DISTINCT FROM s.late_delivery_risk
"""
STAR_CATCH_UP_SQL = _NUMBERED_SQL.replace("{withdrawn}", "-1")
WITHDRAW_DELIVERY_SQL = _NUMBERED_SQL.replace("{withdrawn}", "1")

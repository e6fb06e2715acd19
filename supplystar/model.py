"""Table declarations for the order-line extract and the star built from it.

Every builder, writer, loader and check reads its column lists, types, keys and
limits from here, so the star's layout is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The raw extract as stored: one row per order item, header fields in snake case,
# plus ``source_row``, the row's position in the delivered file (ascending = file order).
EXTRACT_COLUMNS: list[tuple[str, str]] = [
    ("source_row", "bigint"),
    ("type", "string"),
    ("days_for_shipping_real", "int"),
    ("days_for_shipment_scheduled", "int"),
    ("benefit_per_order", "double"),
    ("sales_per_customer", "double"),
    ("delivery_status", "string"),
    ("late_delivery_risk", "int"),
    ("category_id", "int"),
    ("category_name", "string"),
    ("customer_city", "string"),
    ("customer_country", "string"),
    ("customer_email", "string"),
    ("customer_fname", "string"),
    ("customer_id", "bigint"),
    ("customer_lname", "string"),
    ("customer_password", "string"),
    ("customer_segment", "string"),
    ("customer_state", "string"),
    ("customer_street", "string"),
    ("customer_zipcode", "string"),
    ("department_id", "int"),
    ("department_name", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("market", "string"),
    ("order_city", "string"),
    ("order_country", "string"),
    ("order_customer_id", "bigint"),
    ("order_date_dateorders", "string"),
    ("order_id", "bigint"),
    ("order_item_cardprod_id", "bigint"),
    ("order_item_discount", "double"),
    ("order_item_discount_rate", "double"),
    ("order_item_id", "bigint"),
    ("order_item_product_price", "double"),
    ("order_item_profit_ratio", "double"),
    ("order_item_quantity", "int"),
    ("sales", "double"),
    ("order_item_total", "double"),
    ("order_profit_per_order", "double"),
    ("order_region", "string"),
    ("order_state", "string"),
    ("order_status", "string"),
    ("order_zipcode", "string"),
    ("product_card_id", "bigint"),
    ("product_category_id", "int"),
    ("product_description", "string"),
    ("product_image", "string"),
    ("product_name", "string"),
    ("product_price", "double"),
    ("product_status", "int"),
    ("shipping_date_dateorders", "string"),
    ("shipping_mode", "string"),
]

ORDER_COLUMN = "source_row"
EXTRACT_SCHEMA_DDL = ", ".join(f"`{n}` {t}" for n, t in EXTRACT_COLUMNS)
# The 53 business columns; profiles never look at the file position.
PROFILED_COLUMNS = [n for n, _ in EXTRACT_COLUMNS if n != ORDER_COLUMN]

# Two sparse columns (description, destination zip) and two sensitive ones (email, password)
# never leave the raw layer.
STAGING_DROPPED = ["product_description", "order_zipcode", "customer_email", "customer_password"]
ORDER_TIME_TEXT = "order_date_dateorders"
SHIP_TIME_TEXT = "shipping_date_dateorders"


@dataclass(frozen=True)
class StarTable:
    """One star table: output columns with their Spark types, source columns, key and
    the types the warehouse declares for it."""

    name: str
    columns: list[tuple[str, str]]
    key: str | None
    source: dict[str, str] = field(default_factory=dict)
    warehouse_types: dict[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{n}` {t}" for n, t in self.columns)

    @property
    def warehouse_columns(self) -> list[tuple[str, str]]:
        return [(n, self.warehouse_types.get(n, t)) for n, t in self.columns]

    @property
    def warehouse_ddl(self) -> str:
        return ", ".join(f"`{n}` {t}" for n, t in self.warehouse_columns)


DIM_CUSTOMER = StarTable(
    "dim_customer",
    [
        ("customer_id", "bigint"),
        ("fname", "string"),
        ("lname", "string"),
        ("segment", "string"),
        ("country", "string"),
        ("city", "string"),
        ("state", "string"),
        ("street", "string"),
        ("zipcode", "string"),
    ],
    key="customer_id",
    source={
        "customer_id": "customer_id",
        "fname": "customer_fname",
        "lname": "customer_lname",
        "segment": "customer_segment",
        "country": "customer_country",
        "city": "customer_city",
        "state": "customer_state",
        "street": "customer_street",
        "zipcode": "customer_zipcode",
    },
)

DIM_PRODUCT = StarTable(
    "dim_product",
    [
        ("product_id", "bigint"),
        ("product_name", "string"),
        ("category_id", "int"),
        ("category_name", "string"),
        ("department_id", "int"),
        ("department_name", "string"),
        ("product_category_id", "int"),
        ("base_price", "double"),
    ],
    key="product_id",
    source={
        "product_id": "product_card_id",
        "product_name": "product_name",
        "category_id": "category_id",
        "category_name": "category_name",
        "department_id": "department_id",
        "department_name": "department_name",
        "product_category_id": "product_category_id",
        "base_price": "product_price",
    },
    warehouse_types={"base_price": "decimal(10,2)"},
)

DIM_TIME = StarTable(
    "dim_time",
    [("date_id", "int"), ("order_date", "date"), ("year", "int"), ("month", "int"), ("day", "int")],
    key="date_id",
)

LOCATION_TUPLE = ["order_city", "order_region", "market", "latitude", "longitude"]
WIDE_LOCATION_TUPLE = ["customer_country", "customer_city"] + LOCATION_TUPLE

DIM_LOCATION = StarTable(
    "dim_location",
    [
        ("location_id", "bigint"),
        ("order_city", "string"),
        ("order_region", "string"),
        ("market", "string"),
        ("latitude", "double"),
        ("longitude", "double"),
    ],
    key="location_id",
    warehouse_types={"latitude": "decimal(10,6)", "longitude": "decimal(10,6)"},
)

DIM_LOCATION_WIDE = StarTable(
    "dim_location",
    [
        ("location_id", "bigint"),
        ("customer_country", "string"),
        ("customer_city", "string"),
        ("order_city", "string"),
        ("order_region", "string"),
        ("market", "string"),
        ("latitude", "double"),
        ("longitude", "double"),
    ],
    key="location_id",
    warehouse_types={"latitude": "decimal(10,6)", "longitude": "decimal(10,6)"},
)

SHIPPING_TUPLE = ["shipping_mode", "delivery_status", "late_delivery_risk"]

DIM_SHIPPING = StarTable(
    "dim_shipping",
    [
        ("shipping_id", "bigint"),
        ("shipping_mode", "string"),
        ("delivery_status", "string"),
        ("late_delivery_risk", "int"),
    ],
    key="shipping_id",
)

FACT_ORDERS = StarTable(
    "fact_orders",
    [
        ("order_item_id", "bigint"),
        ("order_id", "bigint"),
        ("customer_id", "bigint"),
        ("product_id", "bigint"),
        ("order_date", "timestamp_ntz"),
        ("shipping_date", "timestamp_ntz"),
        ("order_city", "string"),
        ("order_region", "string"),
        ("market", "string"),
        ("shipping_mode", "string"),
        ("delivery_status", "string"),
        ("late_delivery_risk", "int"),
        ("quantity", "int"),
        ("unit_price", "double"),
        ("discount_amount", "double"),
        ("discount_rate", "double"),
        ("line_total", "double"),
        ("sales", "double"),
        ("order_benefit", "double"),
        ("order_profit", "double"),
        ("days_shipping_real", "int"),
        ("days_shipping_sched", "int"),
        ("date_id", "int"),
        ("delay_days", "int"),
        ("margin_ratio", "double"),
    ],
    key="order_item_id",
    # The fact's customer key is the buyer as recorded on the order, not the
    # customer dimension's own source column.
    source={
        "order_item_id": "order_item_id",
        "order_id": "order_id",
        "customer_id": "order_customer_id",
        "product_id": "product_card_id",
        "order_city": "order_city",
        "order_region": "order_region",
        "market": "market",
        "shipping_mode": "shipping_mode",
        "delivery_status": "delivery_status",
        "late_delivery_risk": "late_delivery_risk",
        "quantity": "order_item_quantity",
        "unit_price": "order_item_product_price",
        "discount_amount": "order_item_discount",
        "discount_rate": "order_item_discount_rate",
        "line_total": "order_item_total",
        "sales": "sales",
        "order_benefit": "benefit_per_order",
        "order_profit": "order_profit_per_order",
        "days_shipping_real": "days_for_shipping_real",
        "days_shipping_sched": "days_for_shipment_scheduled",
    },
    warehouse_types={
        "unit_price": "decimal(10,2)",
        "discount_amount": "decimal(10,2)",
        "discount_rate": "decimal(5,2)",
        "line_total": "decimal(12,2)",
        "sales": "decimal(12,2)",
        "order_benefit": "decimal(12,2)",
        "order_profit": "decimal(12,2)",
        "margin_ratio": "decimal(5,4)",
    },
)

# Load order: dimensions first, the fact last (it references three of them).
STAR_TABLES: list[StarTable] = [DIM_TIME, DIM_CUSTOMER, DIM_PRODUCT, DIM_LOCATION, DIM_SHIPPING, FACT_ORDERS]
STAR_BY_NAME = {t.name: t for t in STAR_TABLES}

# The fact's declared references: (fact column, dimension table, dimension key, check name).
FOREIGN_KEYS = [
    ("customer_id", "dim_customer", "customer_id", "fk_customer"),
    ("product_id", "dim_product", "product_id", "fk_product"),
    ("date_id", "dim_time", "date_id", "fk_date"),
]

# Declared text lengths: these two are VARCHAR(255), zip codes VARCHAR(20), all other text VARCHAR(100).
WIDE_TEXT_LIMITS = {"street": 255, "product_name": 255, "zipcode": 20}
DEFAULT_TEXT_LIMIT = 100


def text_limit(column: str) -> int:
    return WIDE_TEXT_LIMITS.get(column, DEFAULT_TEXT_LIMIT)


def decimal_limits(table: StarTable) -> list[tuple[str, int, int]]:
    """(column, precision, scale) for every decimal column the warehouse declares."""
    out = []
    for name, typ in table.warehouse_columns:
        if typ.startswith("decimal("):
            p, s = typ[len("decimal(") : -1].split(",")
            out.append((name, int(p), int(s)))
    return out

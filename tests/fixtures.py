"""Small extracts built in the tests. All names, places and amounts are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplystar import model

DEFAULTS = {
    "type": "DEBIT",
    "days_for_shipping_real": 2,
    "days_for_shipment_scheduled": 2,
    "benefit_per_order": 0.0,
    "sales_per_customer": 0.0,
    "delivery_status": "Shipping on time",
    "late_delivery_risk": 0,
    "category_id": 3,
    "category_name": "Tents",
    "customer_city": "Lumen",
    "customer_country": "Estoria",
    "customer_email": "XXXXXXXXX",
    "customer_fname": "Ana",
    "customer_id": 1,
    "customer_lname": "Roy",
    "customer_password": "XXXXXXXXX",
    "customer_segment": "Consumer",
    "customer_state": "LT",
    "customer_street": "1 Elm Road",
    "customer_zipcode": "00725",
    "department_id": 2,
    "department_name": "Outdoors",
    "latitude": 10.5,
    "longitude": -20.25,
    "market": "Europe",
    "order_city": "Brácaslu",
    "order_country": "Sinkafi",
    "order_customer_id": 1,
    "order_date_dateorders": "1/31/2018 9:05",
    "order_id": 100,
    "order_item_cardprod_id": 7,
    "order_item_discount": 0.0,
    "order_item_discount_rate": 0.0,
    "order_item_id": 11,
    "order_item_product_price": 10.0,
    "order_item_profit_ratio": 0.1,
    "order_item_quantity": 1,
    "sales": 10.0,
    "order_item_total": 10.0,
    "order_profit_per_order": 1.0,
    "order_region": "West Europe",
    "order_state": "Venor",
    "order_status": "COMPLETE",
    "order_zipcode": None,
    "product_card_id": 7,
    "product_category_id": 3,
    "product_description": None,
    "product_image": "img/7",
    "product_name": "Trail Tent",
    "product_price": 10.0,
    "product_status": 0,
    "shipping_date_dateorders": "2/2/2018 9:05",
    "shipping_mode": "Standard Class",
}


def make_extract(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """An extract with one row per dict (source_row = position), other columns defaulted."""
    data = []
    for i, r in enumerate(rows, start=1):
        row = {**DEFAULTS, "source_row": i, **r}
        if "customer_id" in r and "order_customer_id" not in r:
            row["order_customer_id"] = r["customer_id"]
        if "product_card_id" in r and "order_item_cardprod_id" not in r:
            row["order_item_cardprod_id"] = r["product_card_id"]
        data.append(tuple(row[n] for n, _ in model.EXTRACT_COLUMNS))
    return spark.createDataFrame(data, model.EXTRACT_SCHEMA_DDL)


def _line(item, order, customer, lname, product, when, mode, status, risk, real, sched, sales, total, profit):
    return {
        "order_item_id": item, "order_id": order, "customer_id": customer, "customer_lname": lname,
        "product_card_id": product, "order_date_dateorders": when, "shipping_mode": mode,
        "delivery_status": status, "late_delivery_risk": risk, "days_for_shipping_real": real,
        "days_for_shipment_scheduled": sched, "sales": float(sales), "order_item_total": float(total),
        "order_profit_per_order": float(profit), "benefit_per_order": float(profit),
    }


# Five lines in file order, covering a missing last name, a zero sale, a negative sale,
# an unparseable order time and one late order with two lines.
EDGE_ROWS = [
    _line(11, 100, 1, None, 7, "1/31/2018 22:56", "Standard Class", "Advance shipping", 0, 3, 4, 100, 80, 20),
    _line(12, 101, 1, "Roy", 7, "1/31/2018 9:05", "First Class", "Late delivery", 1, 2, 1, 200, 200, -50),
    _line(13, 101, 1, "Roy", 8, "1/31/2018 9:05", "First Class", "Late delivery", 1, 2, 1, 0, 0, 5),
    _line(14, 102, 2, "Peña", 8, "junk", "Standard Class", "Shipping canceled", 0, 6, 4, 50, 40, 10),
    _line(15, 103, 3, "Peña", 7, "2/1/2018 0:00", "Same Day", "Shipping on time", 0, 0, 0, -20, -20, 4),
]

"""supplystar: a Spark job library that turns a wide extract of supply-chain order lines
into a star schema (customer, product, calendar, location and shipping dimensions around
an order-line fact), checks it, publishes it, keeps it current with later deliveries and
answers the dashboard's questions about sales, profit, delivery, customers and products.
"""

__version__ = "0.1.0"

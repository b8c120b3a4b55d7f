"""Declared schemas, keys, references and text limits of the marketplace tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
COORD = DecimalType(9, 6)
# Sums and differences of money are reported at this precision.
MONEY_TOTAL = DecimalType(38, 2)


def _f(name: str, dtype, comment: str) -> StructField:
    return StructField(name, dtype, True, metadata={"comment": comment})


CUSTOMERS = StructType([
    _f("customer_id", StringType(), "Customer record, issued per order"),
    _f("customer_unique_id", StringType(), "The person behind one or more customer records"),
    _f("customer_zip_code_prefix", IntegerType(), "First five ZIP digits, leading zeros lost"),
    _f("customer_city", StringType(), "City"),
    _f("customer_state", StringType(), "Two-letter state code"),
])

ORDERS = StructType([
    _f("order_id", StringType(), "Order"),
    _f("customer_id", StringType(), "Customer record that placed the order"),
    _f("order_status", StringType(), "delivered, shipped, canceled, ..."),
    _f("order_purchase_timestamp", TimestampNTZType(), "Purchase time"),
    _f("order_approved_at", TimestampNTZType(), "Payment approval time"),
    _f("order_delivered_carrier_date", TimestampNTZType(), "Hand-over to the carrier"),
    _f("order_delivered_customer_date", TimestampNTZType(), "Delivery to the customer"),
    _f("order_estimated_delivery_date", TimestampNTZType(), "Promised delivery date"),
])

PRODUCTS = StructType([
    _f("product_id", StringType(), "Product"),
    _f("product_category_name", StringType(), "Category, lower case with underscores"),
    _f("product_name_length", IntegerType(), "Characters in the product name"),
    _f("product_description_length", IntegerType(), "Characters in the description"),
    _f("product_photos_qty", IntegerType(), "Published photos"),
    _f("product_weight_g", IntegerType(), "Weight in grams"),
    _f("product_length_cm", IntegerType(), "Length in centimetres"),
    _f("product_height_cm", IntegerType(), "Height in centimetres"),
    _f("product_width_cm", IntegerType(), "Width in centimetres"),
])

SELLERS = StructType([
    _f("seller_id", StringType(), "Seller"),
    _f("seller_zip_code_prefix", IntegerType(), "First five ZIP digits"),
    _f("seller_city", StringType(), "City"),
    _f("seller_state", StringType(), "Two-letter state code"),
])

ORDER_ITEMS = StructType([
    _f("order_id", StringType(), "Order"),
    _f("order_item_id", IntegerType(), "Line number within the order, from 1"),
    _f("product_id", StringType(), "Product sold on the line"),
    _f("seller_id", StringType(), "Seller of the line"),
    _f("shipping_limit_date", TimestampNTZType(), "Latest hand-over to the carrier"),
    _f("price", MONEY, "Item price"),
    _f("freight_value", MONEY, "Freight charged for the line"),
])

ORDER_PAYMENTS = StructType([
    _f("order_id", StringType(), "Order"),
    _f("payment_sequential", IntegerType(), "Payment number within the order, from 1"),
    _f("payment_type", StringType(), "credit_card, boleto, voucher, ..."),
    _f("payment_installments", IntegerType(), "Instalments chosen"),
    _f("payment_value", MONEY, "Amount paid"),
])

ORDER_REVIEWS = StructType([
    _f("review_id", StringType(), "Review"),
    _f("order_id", StringType(), "Reviewed order"),
    _f("review_score", IntegerType(), "Score, meant to be 1 to 5"),
    _f("review_comment_title", StringType(), "Title"),
    _f("review_comment_message", StringType(), "Free text"),
    _f("review_creation_date", TimestampNTZType(), "Day the review request was sent"),
    _f("review_answer_timestamp", TimestampNTZType(), "Time the review was answered"),
])

GEOLOCATION_RAW = StructType([
    _f("geolocation_zip_code_prefix", IntegerType(), "First five ZIP digits"),
    _f("geolocation_lat", COORD, "Latitude"),
    _f("geolocation_lng", COORD, "Longitude"),
    _f("geolocation_city", StringType(), "City"),
    _f("geolocation_state", StringType(), "Two-letter state code"),
])

GEOLOCATION = StructType(
    [_f("geolocation_id", LongType(), "Dense id given on load")] + GEOLOCATION_RAW.fields
)

CATEGORY_EDGES = StructType([
    _f("category", StringType(), "Category node"),
    _f("parent_category", StringType(), "Parent node, NULL for a root"),
])

DISCOUNT_REQUESTS = StructType([
    _f("request_id", LongType(), "Request"),
    _f("customer_id", StringType(), "Customer record asking"),
    _f("order_val", MONEY, "Value of the order in question"),
])

# Extract name -> declared schema of the raw extract.
EXTRACT_SCHEMAS: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "customer_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION_RAW,
    "category_edges": CATEGORY_EDGES,
    "discount_requests": DISCOUNT_REQUESTS,
}

# Declared primary keys.  Rows of the raw extracts that agree on these keys are
# exact copies, so the key doubles as the cheap de-duplication key.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "customer_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
}

# Declared references: (child table, column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("customer_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "customer_orders", "order_id"),
    ("order_payments", "order_id", "customer_orders", "order_id"),
    ("order_reviews", "order_id", "customer_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
)

# Declared text lengths in characters: ids, statuses and payment types 50,
# cities and categories 100, states 2, review titles 200.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "customers": {"customer_id": 50, "customer_unique_id": 50, "customer_city": 100,
                  "customer_state": 2},
    "customer_orders": {"order_id": 50, "customer_id": 50, "order_status": 50},
    "order_items": {"order_id": 50, "product_id": 50, "seller_id": 50},
    "order_payments": {"order_id": 50, "payment_type": 50},
    "order_reviews": {"review_id": 50, "order_id": 50, "review_comment_title": 200},
    "products": {"product_id": 50, "product_category_name": 100},
    "sellers": {"seller_id": 50, "seller_city": 100, "seller_state": 2},
    "geolocation": {"geolocation_city": 100, "geolocation_state": 2},
}

# The eight tables of the declared catalog, in declaration order.
CATALOG_TABLES: tuple[str, ...] = (
    "customers", "customer_orders", "products", "sellers", "order_items",
    "order_payments", "order_reviews", "geolocation",
)

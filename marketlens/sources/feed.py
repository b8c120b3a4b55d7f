"""Parsing the text feed of order lines.

Feed rows arrive as text, one field per column, an empty field meaning NULL.
Parsing is exact and never trims.  Every field is validated with built-in
expressions (regular expressions, ``try_make_timestamp_ntz``), so the parse
stays in generated JVM code and never raises on bad input, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.schema import MONEY

LINE_FIELDS = ("order_id", "order_item_id", "product_id", "seller_id",
               "shipping_limit_date", "price", "freight_value")

# Java's '$' also matches before a final line break; '\z' is the true end.
_DIGITS = r"^[0-9]+\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_MONEY = r"^[0-9]{1,8}(\.[0-9]{1,2})?\z"
ID_LIMIT = 50


def _blank(c: Column) -> Column:
    return F.coalesce(c, F.lit("")) == ""


def _parse_line_number(c: Column) -> Column:
    digits = F.regexp_replace(c, "^0+", "")
    small = c.rlike(_DIGITS) & (F.length(digits) <= 10) & (F.length(digits) > 0)
    value = F.when(small, digits.try_cast("bigint"))
    return F.when((value >= 1) & (value <= 2147483647), value.cast("int"))


def parse_time(c: Column) -> Column:
    def part(start: int, n: int) -> Column:
        return F.substring(c, start, n).try_cast("int")

    ok = c.rlike(_TIME) & (part(18, 2) <= 59)
    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                  part(18, 2))
    return F.when(ok, ts)


def _parse_money(c: Column) -> Column:
    return F.when(c.rlike(_MONEY), c.try_cast(MONEY))


def parse_feed(feed: DataFrame, keep_text: bool = False) -> DataFrame:
    """Typed order-line columns plus ``reject_reason`` for every feed row.

    ``reject_reason`` names the first field, in column order, that is not of
    its form; order_id and order_item_id also fail when empty.  Typed
    columns hold NULL where the field is empty or fails.  ``feed_offset``,
    ``received_at`` and ``file_name`` are copied.  With ``keep_text`` the raw
    fields follow as ``text_<field>``.
    """
    raw = {f: F.col(f) for f in LINE_FIELDS}

    def text_ok(c: Column) -> Column:
        return _blank(c) | (F.length(c) <= ID_LIMIT)

    def text(c: Column) -> Column:
        return F.when(~_blank(c) & (F.length(c) <= ID_LIMIT), c)

    item = _parse_line_number(raw["order_item_id"])
    ship = parse_time(raw["shipping_limit_date"])
    price = _parse_money(raw["price"])
    freight = _parse_money(raw["freight_value"])
    checks = [
        ("order_id", ~_blank(raw["order_id"]) & text_ok(raw["order_id"])),
        ("order_item_id", item.isNotNull()),
        ("product_id", text_ok(raw["product_id"])),
        ("seller_id", text_ok(raw["seller_id"])),
        ("shipping_limit_date", _blank(raw["shipping_limit_date"]) | ship.isNotNull()),
        ("price", _blank(raw["price"]) | price.isNotNull()),
        ("freight_value", _blank(raw["freight_value"]) | freight.isNotNull()),
    ]
    reason = None
    for name, ok in reversed(checks):
        reason = F.when(~ok, F.lit(name)).otherwise(reason if reason is not None else F.lit(None))
    return feed.select(
        "feed_offset", "received_at", "file_name",
        text(raw["order_id"]).alias("order_id"),
        item.alias("order_item_id"),
        text(raw["product_id"]).alias("product_id"),
        text(raw["seller_id"]).alias("seller_id"),
        ship.alias("shipping_limit_date"),
        price.alias("price"),
        freight.alias("freight_value"),
        reason.cast("string").alias("reject_reason"),
        *([F.col(f).alias(f"text_{f}") for f in LINE_FIELDS] if keep_text else []),
    )


LOAD_ORDER_ITEM_FEED_SQL = r"""
WITH shop_p AS (
  SELECT feed_offset, received_at, file_name, order_id AS r_oid, order_item_id AS r_item,
         product_id AS r_pid, seller_id AS r_sid, shipping_limit_date AS r_ship,
         price AS r_price, freight_value AS r_freight,
         CASE WHEN regexp_full_match(order_item_id, '[0-9]+')
                   AND length(ltrim(order_item_id, '0')) BETWEEN 1 AND 10
                   AND TRY_CAST(ltrim(order_item_id, '0') AS BIGINT) BETWEEN 1 AND 2147483647
              THEN CAST(TRY_CAST(ltrim(order_item_id, '0') AS BIGINT) AS INTEGER) END AS item,
         CASE WHEN regexp_full_match(shipping_limit_date,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS ship,
         CASE WHEN regexp_full_match(price, '[0-9]{1,8}(\.[0-9]{1,2})?')
              THEN TRY_CAST(price AS DECIMAL(10,2)) END AS p,
         CASE WHEN regexp_full_match(freight_value, '[0-9]{1,8}(\.[0-9]{1,2})?')
              THEN TRY_CAST(freight_value AS DECIMAL(10,2)) END AS f
  FROM order_item_feed)
SELECT feed_offset, received_at, file_name,
       CASE WHEN r_oid <> '' AND length(r_oid) <= 50 THEN r_oid END AS order_id,
       item AS order_item_id,
       CASE WHEN r_pid <> '' AND length(r_pid) <= 50 THEN r_pid END AS product_id,
       CASE WHEN r_sid <> '' AND length(r_sid) <= 50 THEN r_sid END AS seller_id,
       ship AS shipping_limit_date, p AS price, f AS freight_value,
       CASE WHEN r_oid = '' OR length(r_oid) > 50 THEN 'order_id'
            WHEN item IS NULL THEN 'order_item_id'
            WHEN length(r_pid) > 50 THEN 'product_id'
            WHEN length(r_sid) > 50 THEN 'seller_id'
            WHEN r_ship <> '' AND ship IS NULL THEN 'shipping_limit_date'
            WHEN r_price <> '' AND p IS NULL THEN 'price'
            WHEN r_freight <> '' AND f IS NULL THEN 'freight_value' END AS reject_reason
FROM shop_p
"""

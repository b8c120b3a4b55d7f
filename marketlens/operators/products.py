"""Product, seller, category and review reports.

Revenue here is the line ``price`` without freight.  Lines are aggregated
to one row per product (or seller) *before* they meet the product or seller
table: a few products and one seller hold a large share of all lines, and a
partial aggregate reduces them on the map side, whereas joining first would
send every hot line through one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import micros_between, month_text
from marketlens.functions.geo import haversine_km
from marketlens.functions.text import clean_state
from marketlens.operators.cleaning import clean_consolidate_geolocation
from marketlens.plans.warehouse import cut_lineage
from marketlens.schema import MONEY_TOTAL
from marketlens.sources.extracts import distinct_rows


def _product_revenue(items: DataFrame) -> DataFrame:
    return (
        distinct_rows(items, "order_items", ["product_id", "price"])
        .groupBy("product_id")
        .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )


def product_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue per known product that sold: ``product_id, rev``."""
    return (
        _product_revenue(items)
        .join(products.select("product_id"), "product_id")
        .select("product_id", F.col("revenue").cast(MONEY_TOTAL).alias("rev"))
    )


PRODUCT_REVENUE_SQL = """
SELECT i.product_id, CAST(sum(i.price) AS DECIMAL(38,2)) AS rev
FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON p.product_id = i.product_id
GROUP BY i.product_id
"""


def _ranked_products(items: DataFrame, products: DataFrame) -> DataFrame:
    revenue = _product_revenue(items).join(
        products.select("product_id", "product_category_name"), "product_id")
    w = Window.partitionBy("product_category_name").orderBy(F.col("revenue").desc())
    return revenue.select(
        "product_id", "product_category_name",
        F.col("revenue").cast(MONEY_TOTAL).alias("revenue"),
        F.dense_rank().over(w).cast("int").alias("rk"),
    )


def top_products_per_category(items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Products at the top ``n`` distinct revenue levels of their category, ties included.

    The rank filter lets Spark apply a per-partition group limit before the
    shuffle, so a large category sends only its top levels across.
    """
    return _ranked_products(items, products).where(F.col("rk") <= n)


def nth_product_per_category(items: DataFrame, products: DataFrame, n: int = 2) -> DataFrame:
    """Products at the ``n``-th highest distinct revenue level of their category."""
    return _ranked_products(items, products).where(F.col("rk") == n)


_RANKED_SQL = """
WITH shop_r AS (
  SELECT i.product_id, p.product_category_name, CAST(sum(i.price) AS DECIMAL(38,2)) AS revenue
  FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON p.product_id = i.product_id
  GROUP BY i.product_id, p.product_category_name),
shop_k AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY product_category_name ORDER BY revenue DESC)
                 AS INTEGER) AS rk FROM shop_r)
SELECT product_id, product_category_name, revenue, rk FROM shop_k WHERE {cond}
"""
TOP_PRODUCTS_PER_CATEGORY_SQL = _RANKED_SQL.format(cond="rk <= 10")
NTH_PRODUCT_PER_CATEGORY_SQL = _RANKED_SQL.format(cond="rk = 2")


def category_seasonality(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines per product category and calendar month of purchase (1-12, years pooled)."""
    o = distinct_rows(orders, "customer_orders", ["order_purchase_timestamp"])
    per_product = (
        distinct_rows(items, "order_items", ["product_id"])
        .join(o, "order_id")
        .groupBy("product_id", F.month("order_purchase_timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_product.join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name", "month")
        .agg(F.sum("n").alias("sales"))
        .select("product_category_name", F.col("month").cast("int"), "sales")
    )


CATEGORY_SEASONALITY_SQL = """
SELECT p.product_category_name, CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month,
       count(*) AS sales
FROM (SELECT DISTINCT * FROM order_items) i
JOIN products p ON p.product_id = i.product_id
JOIN (SELECT DISTINCT * FROM customer_orders) o ON o.order_id = i.order_id
GROUP BY 1, 2
"""


def seller_best_product(items: DataFrame) -> DataFrame:
    """Each seller's product(s) with the highest line revenue, ties kept."""
    per = (
        distinct_rows(items, "order_items", ["seller_id", "product_id", "price"])
        .groupBy("seller_id", "product_id")
        .agg(F.sum("price").alias("revenue"))
    )
    w = Window.partitionBy("seller_id").orderBy(F.col("revenue").desc())
    return per.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1).select(
        "seller_id", "product_id", F.col("revenue").cast(MONEY_TOTAL).alias("revenue"))


SELLER_BEST_PRODUCT_SQL = """
WITH shop_r AS (
  SELECT seller_id, product_id, CAST(sum(price) AS DECIMAL(38,2)) AS revenue
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1, 2)
SELECT seller_id, product_id, revenue FROM (
  SELECT *, rank() OVER (PARTITION BY seller_id ORDER BY revenue DESC) AS rk FROM shop_r)
WHERE rk = 1
"""


def top_sellers_per_state(sellers: DataFrame, items: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` sellers by line revenue in each seller state, with rank gaps after ties."""
    revenue = (
        distinct_rows(items, "order_items", ["seller_id", "price"])
        .groupBy("seller_id").agg(F.sum("price").alias("revenue"))
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
    )
    w = Window.partitionBy("seller_state").orderBy(F.col("revenue").desc())
    return revenue.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") <= n).select(
        "seller_id", "seller_state", F.col("revenue").cast(MONEY_TOTAL).alias("revenue"))


TOP_SELLERS_PER_STATE_SQL = """
WITH shop_r AS (
  SELECT s.seller_id, s.seller_state, CAST(sum(i.price) AS DECIMAL(38,2)) AS revenue
  FROM sellers s JOIN (SELECT DISTINCT * FROM order_items) i ON i.seller_id = s.seller_id
  GROUP BY 1, 2)
SELECT seller_id, seller_state, revenue FROM (
  SELECT *, rank() OVER (PARTITION BY seller_state ORDER BY revenue DESC) AS rk FROM shop_r)
WHERE rk <= 3
"""


#: Products of an order that are paired with the rest of it in one task.
CHUNK_PRODUCTS = 1000
#: Products whose pairs are counted first, for each pair of the report.
LEADERS = 10


def _order_products(items: DataFrame) -> DataFrame:
    """Lines per (order, product) for non-NULL products, hash-laid-out by order."""
    return (
        distinct_rows(items, "order_items", ["product_id"])
        .where(F.col("product_id").isNotNull())
        .repartition("order_id")
        .groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("k"))
    )


def product_pair_counts(items: DataFrame) -> DataFrame:
    """Every pair of products bought in one order: ``product_A, product_B, freq, orders``.

    Lines are first collapsed to a count per (order, product), so an order
    with many lines of few products emits few pairs; ``freq`` adds the
    product of the two counts (two lines of A and three of B add 6).  An order
    with very many products is cut into chunks of about ``CHUNK_PRODUCTS``, and
    each chunk meets the whole order in a task of its own.
    """
    return _pair_counts(_order_products(items))


def _pair_counts(lines: DataFrame) -> DataFrame:
    """The counts of ``product_pair_counts`` from lines per order and product."""
    chunks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("order_id")) / CHUNK_PRODUCTS)
    per = lines.withColumn("chunks", chunks)
    a = per.select("order_id", F.pmod(F.xxhash64("product_id"), "chunks").alias("chunk"),
                   F.col("product_id").alias("product_A"), F.col("k").alias("ka"))
    b = per.select("order_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"),
                   F.col("product_id").alias("product_B"), F.col("k").alias("kb"))
    pairs = a.join(b, ["order_id", "chunk"]).where(F.col("product_A") < F.col("product_B"))
    return pairs.groupBy("product_A", "product_B").agg(
        F.sum(F.col("ka") * F.col("kb")).alias("freq"),
        F.count(F.lit(1)).alias("orders"),
    )


PRODUCT_PAIR_COUNTS_SQL = """
WITH shop_l AS (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_A, b.product_id AS product_B, count(*) AS freq,
       count(DISTINCT a.order_id) AS orders
FROM shop_l a JOIN shop_l b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
"""


def product_pairs(items: DataFrame, limit: int | None = 100) -> DataFrame:
    """The ``limit`` most frequent product pairs, ties broken by product_A then product_B.

    Few products can be in a frequent pair.  In an order, a product meets none
    with more lines than the order's largest count, so its lines times that
    count, added up, bound the frequency of all its pairs.  Pairs of the
    products with the highest bounds are counted first; their ``limit``-th
    frequency is the least that counts, and products bounded below it are left
    out of the full count.
    """
    order = [F.col("freq").desc(), "product_A", "product_B"]
    if limit is None:
        return product_pair_counts(items).select("product_A", "product_B", "freq").orderBy(*order)
    in_order = Window.partitionBy("order_id")
    lines = _order_products(items)
    bounded = cut_lineage(lines.withColumn("most", F.max("k").over(in_order))
                          .withColumn("products", F.count(F.lit(1)).over(in_order)).where("products > 1"))
    bounds = cut_lineage(bounded.groupBy("product_id").agg(F.sum(F.col("k") * F.col("most")).alias("bound")))
    lines = bounded.select("order_id", "product_id", "k")
    first = bounds.orderBy(F.col("bound").desc(), "product_id").limit(LEADERS * limit)
    top = _pair_counts(lines.join(first, "product_id", "left_semi")).orderBy(F.col("freq").desc()).limit(limit)
    found, least = top.agg(F.count(F.lit(1)), F.min("freq")).first()
    able = bounds.where(F.col("bound") >= (least if found == limit else 1))
    return _pair_counts(lines.join(able, "product_id", "left_semi")).select(
        "product_A", "product_B", "freq").orderBy(*order).limit(limit)


PRODUCT_PAIRS_SQL = """
WITH shop_l AS (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_A, b.product_id AS product_B, count(*) AS freq
FROM shop_l a JOIN shop_l b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 ORDER BY freq DESC, product_A, product_B LIMIT 100
"""


def monthly_category_revenue(orders: DataFrame, items: DataFrame,
                             products: DataFrame) -> DataFrame:
    """Lines, price revenue and freight per purchase month and product category.

    Unknown or NULL products fall in the NULL category.  Lines are summed per
    (product, month) before the product join.
    """
    o = distinct_rows(orders, "customer_orders", ["order_purchase_timestamp"])
    per_product = (
        distinct_rows(items, "order_items", ["product_id", "price", "freight_value"])
        .join(o, "order_id")
        .groupBy("product_id", month_text(F.col("order_purchase_timestamp")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("rev"),
             F.sum("freight_value").alias("fr"))
    )
    return (
        per_product.join(products.select("product_id", "product_category_name"),
                         "product_id", "left")
        .groupBy("month", "product_category_name")
        .agg(F.sum("n").alias("lines"),
             F.sum("rev").cast(MONEY_TOTAL).alias("revenue"),
             F.coalesce(F.sum("fr"), F.lit(0)).cast(MONEY_TOTAL).alias("freight"))
    )


MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, p.product_category_name,
       count(*) AS lines, CAST(sum(i.price) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(i.freight_value), 0) AS DECIMAL(38,2)) AS freight
FROM (SELECT DISTINCT * FROM order_items) i
JOIN (SELECT DISTINCT * FROM customer_orders) o ON o.order_id = i.order_id
LEFT JOIN products p ON p.product_id = i.product_id
GROUP BY 1, 2
"""


def seller_scorecard(sellers: DataFrame, items: DataFrame, orders: DataFrame,
                     reviews: DataFrame) -> DataFrame:
    """Per seller, idle ones included: lines, orders, revenue, freight, late lines
    and the mean review score of the orders it took part in.

    Each review counts once per seller: reviews meet the distinct
    (seller, order) pairs, not the lines.
    """
    late = distinct_rows(orders, "customer_orders", [
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ]).select("order_id", (F.col("order_delivered_customer_date")
                           > F.col("order_estimated_delivery_date")).alias("_late"))
    lines = distinct_rows(items, "order_items", ["seller_id", "price", "freight_value"]) \
        .join(late, "order_id", "left")
    line_stats = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
        F.count(F.when(F.col("_late"), F.lit(1))).alias("late_lines"),
    )
    seller_orders = lines.select("seller_id", "order_id").distinct()
    order_stats = seller_orders.groupBy("seller_id").agg(F.count(F.lit(1)).alias("orders"))
    scores = distinct_rows(reviews.where(F.col("review_score").isNotNull()), "order_reviews",
                           ["order_id", "review_score"])
    review_stats = seller_orders.join(scores, "order_id").groupBy("seller_id").agg(
        F.sum("review_score").alias("_s"), F.count(F.lit(1)).alias("_n"))
    zero = F.lit(0)
    return (
        sellers.select("seller_id")
        .join(line_stats, "seller_id", "left")
        .join(order_stats, "seller_id", "left")
        .join(review_stats, "seller_id", "left")
        .select(
            "seller_id",
            F.coalesce(F.col("lines"), zero).cast("bigint").alias("lines"),
            F.coalesce(F.col("orders"), zero).cast("bigint").alias("orders"),
            F.coalesce(F.col("revenue"), zero).cast(MONEY_TOTAL).alias("revenue"),
            F.coalesce(F.col("freight"), zero).cast(MONEY_TOTAL).alias("freight"),
            F.coalesce(F.col("late_lines"), zero).cast("bigint").alias("late_lines"),
            (F.col("_s").cast("double") / F.col("_n").cast("double")).alias("avg_review_score"),
        )
    )


SELLER_SCORECARD_SQL = """
WITH shop_i AS (SELECT DISTINCT * FROM order_items),
shop_o AS (SELECT DISTINCT * FROM customer_orders),
shop_l AS (
  SELECT i.seller_id, count(*) AS lines, count(DISTINCT i.order_id) AS orders,
         sum(i.price) AS revenue, sum(i.freight_value) AS freight,
         count(CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date
                    THEN 1 END) AS late_lines
  FROM shop_i i LEFT JOIN shop_o o ON o.order_id = i.order_id GROUP BY 1),
shop_so AS (SELECT DISTINCT seller_id, order_id FROM shop_i),
shop_r AS (
  SELECT so.seller_id, sum(r.review_score) AS s, count(*) AS n
  FROM shop_so so JOIN (SELECT DISTINCT * FROM order_reviews) r ON r.order_id = so.order_id
  WHERE r.review_score IS NOT NULL GROUP BY 1)
SELECT s.seller_id, coalesce(l.lines, 0) AS lines, coalesce(l.orders, 0) AS orders,
       CAST(coalesce(l.revenue, 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(l.freight, 0) AS DECIMAL(38,2)) AS freight,
       coalesce(l.late_lines, 0) AS late_lines,
       CAST(r.s AS DOUBLE) / CAST(r.n AS DOUBLE) AS avg_review_score
FROM sellers s LEFT JOIN shop_l l ON l.seller_id = s.seller_id
LEFT JOIN shop_r r ON r.seller_id = s.seller_id
"""


def review_score_by_category(reviews: DataFrame, items: DataFrame,
                             products: DataFrame) -> DataFrame:
    """Mean score and share of scores at most 2 per product category.

    A review belongs to every distinct category among the known products of
    its order's lines.  Reviews without a score are ignored.
    """
    order_cats = (
        items.select("order_id", "product_id")
        .join(products.select("product_id", "product_category_name"), "product_id")
        .select("order_id", "product_category_name")
        .distinct()
    )
    scores = distinct_rows(reviews.where(F.col("review_score").isNotNull()), "order_reviews") \
        .select("order_id", "review_score")
    return (
        scores.join(order_cats, "order_id")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("reviews"),
             F.sum("review_score").alias("_s"),
             F.count(F.when(F.col("review_score") <= 2, F.lit(1))).alias("_low"))
        .select("product_category_name", "reviews",
                (F.col("_s").cast("double") / F.col("reviews").cast("double")).alias("avg_score"),
                (F.col("_low").cast("double") / F.col("reviews").cast("double")).alias("low_share"))
    )


REVIEW_SCORE_BY_CATEGORY_SQL = """
WITH shop_oc AS (
  SELECT DISTINCT i.order_id, p.product_category_name
  FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON p.product_id = i.product_id)
SELECT oc.product_category_name, count(*) AS reviews,
       CAST(sum(r.review_score) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_score,
       CAST(count(CASE WHEN r.review_score <= 2 THEN 1 END) AS DOUBLE) / CAST(count(*) AS DOUBLE)
         AS low_share
FROM (SELECT DISTINCT * FROM order_reviews) r JOIN shop_oc oc ON oc.order_id = r.order_id
WHERE r.review_score IS NOT NULL
GROUP BY 1
"""


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Per month of review creation: reviews, answered reviews and mean hours to answer."""
    r = distinct_rows(reviews, "order_reviews")
    micros = micros_between(F.col("review_creation_date"),
                            F.col("review_answer_timestamp")).cast("decimal(38,0)")
    return (
        r.groupBy(month_text(F.col("review_creation_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("reviews"),
             F.count("review_answer_timestamp").alias("answered"),
             F.sum(micros).alias("_us"))
        .select("month", "reviews", "answered",
                F.try_divide(F.col("_us").cast("double"), F.col("answered").cast("double"))
                .alias("_h"))
        .select("month", "reviews", "answered", (F.col("_h") / F.lit(3600e6)).alias("avg_hours"))
    )


REVIEW_RESPONSE_TIMES_SQL = """
SELECT strftime(review_creation_date, '%Y-%m') AS month, count(*) AS reviews,
       count(review_answer_timestamp) AS answered,
       CAST(sum(date_diff('microsecond', review_creation_date, review_answer_timestamp)) AS DOUBLE)
         / CAST(nullif(count(review_answer_timestamp), 0) AS DOUBLE) / 3600e6 AS avg_hours
FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1
"""


def _lines_with_places(orders: DataFrame, items: DataFrame, customers: DataFrame,
                       sellers: DataFrame, seller_cols: list[str],
                       customer_cols: list[str]) -> DataFrame:
    """Distinct lines joined (inner) to their order, the order's customer record and seller."""
    o = distinct_rows(orders, "customer_orders", ["customer_id"])
    c = distinct_rows(customers, "customers", customer_cols)
    s = sellers.select("seller_id", *seller_cols)
    return (
        distinct_rows(items, "order_items", ["seller_id", "price"])
        .join(o, "order_id")
        .join(c, "customer_id")
        .join(s, "seller_id")
    )


def cross_state_shipments(orders: DataFrame, items: DataFrame, customers: DataFrame,
                          sellers: DataFrame) -> DataFrame:
    """Lines and price revenue between each seller state and customer state."""
    lines = _lines_with_places(orders, items, customers, sellers,
                               ["seller_state"], ["customer_state"])
    return lines.groupBy(
        clean_state(F.col("seller_state")).alias("seller_state"),
        clean_state(F.col("customer_state")).alias("customer_state"),
    ).agg(F.count(F.lit(1)).alias("lines"),
          F.sum("price").cast(MONEY_TOTAL).alias("revenue"))


CROSS_STATE_SHIPMENTS_SQL = """
SELECT upper(trim(s.seller_state)) AS seller_state, upper(trim(c.customer_state)) AS customer_state,
       count(*) AS lines, CAST(sum(i.price) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT * FROM order_items) i
JOIN sellers s ON s.seller_id = i.seller_id
JOIN (SELECT DISTINCT * FROM customer_orders) o ON o.order_id = i.order_id
JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = o.customer_id
GROUP BY 1, 2
"""


def seller_customer_distance(orders: DataFrame, items: DataFrame, customers: DataFrame,
                             sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """Great-circle kilometres between seller and customer ZIP-prefix points, per line.

    A prefix's point is its consolidated geolocation row (one per prefix),
    so the two lookups never multiply lines.
    """
    points = clean_consolidate_geolocation(geo)

    def located(rows: DataFrame, side: str) -> DataFrame:
        return rows.join(points.select(
            F.col("geolocation_zip_code_prefix").alias(f"{side}_zip_code_prefix"),
            F.col("geolocation_lat").alias(f"{side}_lat"), F.col("geolocation_lng").alias(f"{side}_lng")),
            f"{side}_zip_code_prefix", "left")

    # Sellers and customers get their points first: there are fewer of them than lines.
    lines = _lines_with_places(orders, items, located(customers, "customer"), located(sellers, "seller"),
                               ["seller_lat", "seller_lng"], ["customer_lat", "customer_lng"])
    return lines.select(
        "order_id", "order_item_id", "seller_id",
        haversine_km(*(F.col(c) for c in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")))
        .alias("distance_km"))

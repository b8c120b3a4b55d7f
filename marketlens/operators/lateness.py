"""Predicting late deliveries from what is known at purchase.

A logistic regression learns from delivered orders how the promised time, the
time left for the hand-over to the carrier, the size of the order and the
distance between the states drive lateness.  Orders whose id ends in '0' or
'1' are held out from training, to measure how well it ranks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.calendar import micros_between
from marketlens.functions.text import clean_state
from marketlens.sources.extracts import distinct_rows

FEATURES = ["promised_days", "log_promised", "handover_days", "lines", "log_value", "log_freight", "same_state"]


def _days(start: str, end: str) -> Column:
    return micros_between(F.col(start), F.col(end)) / F.lit(86_400_000_000)


def _order_features(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    o = distinct_rows(orders, "customer_orders", [
        "customer_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"])
    lines = (distinct_rows(items, "order_items", ["seller_id", "shipping_limit_date", "price", "freight_value"])
             .join(sellers.select("seller_id", clean_state(F.col("seller_state")).alias("state")), "seller_id", "left")
             .groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.max("shipping_limit_date").alias("handover"),
                  F.sum("price").alias("value"), F.sum("freight_value").alias("freight"),
                  F.min("state").alias("low_state"), F.max("state").alias("high_state")))
    c = distinct_rows(customers, "customers", ["customer_state"]).select(
        "customer_id", clean_state(F.col("customer_state")).alias("state"))
    promised = _days("order_purchase_timestamp", "order_estimated_delivery_date")
    features = {
        "promised_days": promised,
        "log_promised": F.log1p(F.greatest(promised, F.lit(0.0))),
        "handover_days": _days("order_purchase_timestamp", "handover"),
        "lines": F.col("lines"),
        "log_value": F.log1p("value"),
        "log_freight": F.log1p("freight"),
        "same_state": ((F.col("low_state") == F.col("state")) & (F.col("high_state") == F.col("state"))).cast("int"),
    }
    delivered = F.col("order_delivered_customer_date")
    return o.join(lines, "order_id", "left").join(c, "customer_id", "left").select(
        "order_id", (delivered > F.col("order_estimated_delivery_date")).cast("double").alias("late"),
        (delivered.isNotNull() & F.substring("order_id", -1, 1).isin("0", "1")).alias("in_holdout"),
        *(F.coalesce(f.cast("double"), F.lit(0.0)).alias(name) for name, f in features.items()))


def predict_late_deliveries(orders: DataFrame, items: DataFrame, customers: DataFrame,
                            sellers: DataFrame) -> DataFrame:
    """``order_id, late_probability, in_holdout`` for undelivered orders and the held-out delivered ones.

    Without any order to learn from, every probability is one half.
    """
    rows = _order_features(orders, items, customers, sellers)
    targets = rows.where(F.col("late").isNull() | F.col("in_holdout"))
    train = rows.where(F.col("late").isNotNull() & ~F.col("in_holdout"))
    if train.isEmpty():
        return targets.select("order_id", F.lit(0.5).alias("late_probability"), "in_holdout")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(labelCol="late", featuresCol="features", regParam=1e-4),
    ]).fit(train)
    return model.transform(targets).select(
        "order_id", vector_to_array("probability")[1].alias("late_probability"), "in_holdout")


def ranking_quality(predictions: DataFrame, orders: DataFrame) -> float | None:
    """Share of pairs of a late and an on-time held-out order in which the late one has the higher probability.

    Ties count half; None without such a pair.
    """
    outcome = distinct_rows(orders, "customer_orders", [
        "order_delivered_customer_date", "order_estimated_delivery_date"]).select(
        "order_id", (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"))
    held = predictions.where("in_holdout").join(outcome, "order_id").select("late_probability", "late").toPandas()
    late = int(held["late"].sum())
    pairs = late * (len(held) - late)
    ranks = held["late_probability"].rank()
    return (ranks[held["late"]].sum() - late * (late + 1) / 2) / pairs if pairs else None

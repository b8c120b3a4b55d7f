"""One job per report, taking a session and the folder that holds the extracts.

Each job reads only the extracts it needs (Parquet, one file or folder per
extract) and returns a DataFrame.  Jobs that write tables, cut their lineage
or train a model do that when called; the rest run when the caller acts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import (
    approx, categories, cleaning, customers, delivery, dictionary, imputation, keys, lateness, persons,
    products, quality, sales,
)
from marketlens.plans import loading, pipelines, refresh
from marketlens.plans.warehouse import fresh_database, lasting_database, save_table
from marketlens.schema import CATALOG_TABLES, PRIMARY_KEYS
from marketlens.sources.extracts import read_extract
from marketlens.streaming import feed as fs


def _x(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_extract(spark, root, n) for n in names]


def _keyed(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: read_extract(spark, root, n) for n in PRIMARY_KEYS}


# Audits ---------------------------------------------------------------------

def primary_key_violations(spark, root):
    return quality.primary_key_violations(_keyed(spark, root))


def foreign_key_violations(spark, root):
    return quality.foreign_key_violations(_keyed(spark, root))


def dq_duplicate_customers(spark, root):
    return quality.dq_duplicate_customers(*_x(spark, root, "customers"))


def dq_orphan_orders(spark, root):
    return quality.dq_orphan_orders(*_x(spark, root, "customer_orders", "customers"))


def dq_orders_without_items(spark, root):
    return quality.dq_orders_without_items(*_x(spark, root, "customer_orders", "order_items"))


def dq_items_missing_product(spark, root):
    return quality.dq_items_missing_product(*_x(spark, root, "order_items", "products"))


def dq_items_missing_order(spark, root):
    return quality.dq_items_missing_order(*_x(spark, root, "order_items", "customer_orders"))


def dq_null_categories(spark, root):
    return quality.dq_null_categories(*_x(spark, root, "products"))


def dq_distinct_cities(spark, root):
    return quality.dq_distinct_cities(*_x(spark, root, "customers"))


def dq_payment_mismatch_joined(spark, root):
    return quality.dq_payment_mismatch_joined(
        *_x(spark, root, "customer_orders", "order_items", "order_payments"))


def dq_reviews_without_comment(spark, root):
    return quality.dq_reviews_without_comment(*_x(spark, root, "order_reviews"))


def dq_delivery_before_purchase(spark, root):
    return quality.dq_delivery_before_purchase(*_x(spark, root, "customer_orders"))


def dq_idle_sellers(spark, root):
    return quality.dq_idle_sellers(*_x(spark, root, "sellers", "order_items"))


def dq_duplicate_zip_prefixes(spark, root):
    return quality.dq_duplicate_zip_prefixes(*_x(spark, root, "geolocation"))


def dq_incomplete_geolocation(spark, root):
    return quality.dq_incomplete_geolocation(*_x(spark, root, "geolocation"))


def city_spelling_variants(spark, root):
    return quality.city_spelling_variants(*_x(spark, root, "customers"))


def identity_conflicts(spark, root):
    return quality.identity_conflicts(*_x(spark, root, "customers"))


# Cleaning -------------------------------------------------------------------

def orders_by_person(spark, root):
    return cleaning.orders_by_person(*_x(spark, root, "customer_orders", "customers"))


def clean_dedup_customers(spark, root):
    return cleaning.clean_dedup_customers(*_x(spark, root, "customers"))


def clean_consolidate_geolocation(spark, root):
    return cleaning.clean_consolidate_geolocation(*_x(spark, root, "geolocation"))


def clean_fill_categories(spark, root):
    return cleaning.clean_fill_categories(*_x(spark, root, "products"))


def clean_flag_timestamps(spark, root):
    return cleaning.clean_flag_timestamps(*_x(spark, root, "customer_orders"))


def clean_quarantine_orphans(spark, root):
    return pipelines.quarantine_orphans(spark, _catalog_extracts(spark, root),
                                        fresh_database(spark, "quarantine"))


def clean_reconcile_orphans(spark, root):
    return cleaning.reconcile_marketplace_orphans(
        *_x(spark, root, "customer_orders", "order_items", "customers", "products"))


# Sales ----------------------------------------------------------------------

def monthly_revenue_growth(spark, root):
    return sales.monthly_revenue_growth(*_x(spark, root, "customer_orders", "order_payments"))


def sales_rollup(spark, root):
    return sales.sales_rollup(*_x(spark, root, "customer_orders", "order_payments"))


def sales_rollup_sunday_weeks(spark, root):
    return sales.sales_rollup_sunday_weeks(*_x(spark, root, "customer_orders", "order_payments"))


def sales_calendar_totals(spark, root):
    return sales.sales_calendar_totals(*_x(spark, root, "customer_orders", "order_payments"))


def running_revenue(spark, root):
    return sales.running_revenue(*_x(spark, root, "customer_orders", "order_payments"))


def daily_orders_moving_avg(spark, root):
    return sales.daily_orders_moving_avg(*_x(spark, root, "customer_orders"))


def daily_orders_calendar_avg(spark, root):
    return sales.daily_orders_calendar_avg(*_x(spark, root, "customer_orders"))


def late_deliveries(spark, root):
    return sales.late_deliveries(*_x(spark, root, "customer_orders", "order_items"))


def order_totals_joined(spark, root):
    return sales.order_totals_joined(
        *_x(spark, root, "customer_orders", "order_items", "order_payments"))


def payment_mismatch(spark, root):
    return sales.payment_mismatch(
        *_x(spark, root, "customer_orders", "order_items", "order_payments"))


def payment_mismatch_skip_null_freight(spark, root):
    return sales.payment_mismatch_skip_null_freight(
        *_x(spark, root, "customer_orders", "order_items", "order_payments"))


def payment_reconciliation(spark, root):
    return sales.payment_reconciliation(
        *_x(spark, root, "customer_orders", "order_items", "order_payments"))


def payment_type_mix(spark, root):
    return sales.payment_type_mix(*_x(spark, root, "customer_orders", "order_payments"))


def order_status_funnel(spark, root):
    return sales.order_status_funnel(*_x(spark, root, "customer_orders"))


# Customers ------------------------------------------------------------------

def customers_without_orders(spark, root):
    return customers.customers_without_orders(*_x(spark, root, "customers", "customer_orders"))


def customer_lifetime_value(spark, root):
    return customers.customer_lifetime_value(*_x(spark, root, "customer_orders", "order_payments"))


def person_lifetime_value(spark, root):
    return customers.person_lifetime_value(
        *_x(spark, root, "customer_orders", "customers", "order_payments"))


def customer_order_counts(spark, root):
    return customers.customer_order_counts(*_x(spark, root, "customer_orders"))


def bought_a_never_b(spark, root):
    return customers.bought_a_never_b(
        *_x(spark, root, "customer_orders", "order_items", "products"))


def person_bought_a_never_b(spark, root):
    return customers.person_bought_a_never_b(
        *_x(spark, root, "customer_orders", "order_items", "products", "customers"))


def above_state_average(spark, root):
    return customers.above_state_average(
        *_x(spark, root, "customers", "customer_orders", "order_payments"))


def active_months(spark, root):
    return customers.active_months(*_x(spark, root, "customer_orders"))


def consecutive_month_streaks(spark, root):
    return customers.consecutive_month_streaks(*_x(spark, root, "customer_orders"))


def order_gaps(spark, root):
    return customers.order_gaps(*_x(spark, root, "customer_orders"))


def discount_tiers(spark, root):
    return customers.discount_tiers(*_x(spark, root, "discount_requests", "customer_orders"))


def customer_360(spark, root):
    return customers.customer_360(*_x(
        spark, root, "customers", "customer_orders", "order_items", "products", "order_reviews"))


def customer_360_wide(spark, root):
    return customers.customer_360_wide(*_x(
        spark, root, "customers", "customer_orders", "order_items", "products", "order_reviews"))


def customer_cohort_retention(spark, root):
    return customers.customer_cohort_retention(*_x(spark, root, "customer_orders", "customers"))


def delivery_time_by_state(spark, root):
    return customers.delivery_time_by_state(*_x(spark, root, "customer_orders", "customers"))


# Products, sellers, categories, reviews -------------------------------------

def product_revenue(spark, root):
    return products.product_revenue(*_x(spark, root, "order_items", "products"))


def top_products_per_category(spark, root):
    return products.top_products_per_category(*_x(spark, root, "order_items", "products"))


def nth_product_per_category(spark, root):
    return products.nth_product_per_category(*_x(spark, root, "order_items", "products"))


def category_seasonality(spark, root):
    return products.category_seasonality(
        *_x(spark, root, "customer_orders", "order_items", "products"))


def seller_best_product(spark, root):
    return products.seller_best_product(*_x(spark, root, "order_items"))


def top_sellers_per_state(spark, root):
    return products.top_sellers_per_state(*_x(spark, root, "sellers", "order_items"))


def product_pair_counts(spark, root):
    return products.product_pair_counts(*_x(spark, root, "order_items"))


def product_pairs(spark, root):
    return products.product_pairs(*_x(spark, root, "order_items"))


def monthly_category_revenue(spark, root):
    return products.monthly_category_revenue(
        *_x(spark, root, "customer_orders", "order_items", "products"))


def seller_scorecard(spark, root):
    return products.seller_scorecard(
        *_x(spark, root, "sellers", "order_items", "customer_orders", "order_reviews"))


def review_score_by_category(spark, root):
    return products.review_score_by_category(
        *_x(spark, root, "order_reviews", "order_items", "products"))


def review_response_times(spark, root):
    return products.review_response_times(*_x(spark, root, "order_reviews"))


def cross_state_shipments(spark, root):
    return products.cross_state_shipments(
        *_x(spark, root, "customer_orders", "order_items", "customers", "sellers"))


def seller_customer_distance(spark, root):
    return products.seller_customer_distance(
        *_x(spark, root, "customer_orders", "order_items", "customers", "sellers", "geolocation"))


def category_roots(spark, root):
    return categories.category_roots(*_x(spark, root, "products"))


def category_hierarchy(spark, root):
    return categories.category_hierarchy(spark, *_x(spark, root, "category_edges"))


def category_subtree_revenue(spark, root):
    return categories.category_subtree_revenue(
        spark, *_x(spark, root, "category_edges", "order_items", "products"))


# Loading, keys and publishing ------------------------------------------------
# Jobs that write create their own database under the session's warehouse
# folder (see ``warehouse.fresh_database``) and return what they wrote.

def _catalog_extracts(spark, root):
    return {n: read_extract(spark, root, n) for n in CATALOG_TABLES + ("discount_requests",)}


def assign_geolocation_ids(spark, root):
    return keys.assign_geolocation_ids(*_x(spark, root, "geolocation"))


def load_order_item_feed(spark, root):
    return loading.load_order_item_feed(*_x(spark, root, "order_item_feed"))


def load_typed_extracts(spark, root):
    return loading.load_typed_extracts(spark, _catalog_extracts(spark, root),
                                       fresh_database(spark, "load"))


def audit_data_quality(spark, root):
    return pipelines.audit_data_quality(spark, _catalog_extracts(spark, root),
                                        fresh_database(spark, "audit"))


def clean_marketplace(spark, root):
    return pipelines.clean_marketplace(spark, _catalog_extracts(spark, root),
                                       fresh_database(spark, "clean"))


def cluster_order_tables(spark, root):
    return pipelines.cluster_order_tables(spark, _catalog_extracts(spark, root),
                                          fresh_database(spark, "cluster"))


def publish_analytics_reports(spark, root):
    return pipelines.publish_analytics_reports(spark, _catalog_extracts(spark, root),
                                               lasting_database(spark, "reports"))


# Streaming -------------------------------------------------------------------
# The extract folder stands in for the landing folder: the feed extract, one
# file or a folder of files, has landed.  Each job reads what has landed since
# its last run with the same ``state`` folder and returns the result over the
# whole feed.  Without ``state`` it starts anew.

def _run_feed(spark, root, which, state):
    out = state or fs.new_stream_folder(spark, "feed")
    # As a pattern, the path may name one file or a folder of files.
    raw = fs.feed_stream(spark, f"{root}/order_item_feed.parque[t]")
    fs.await_all(fs.run_feed_streams(raw, out, which=which))
    return out


def stream_order_item_feed(spark, root, state=None):
    out = _run_feed(spark, root, ("quarantine", "lines"), state)
    return fs.publish_lines(spark, out, fresh_database(spark, "lines"))


def streaming_seller_totals(spark, root, state=None):
    return fs.seller_totals(spark, _run_feed(spark, root, ("lines",), state))


def streaming_feed_hourly_revenue(spark, root, state=None):
    """The lines set aside as late are written as a table of their own."""
    out = _run_feed(spark, root, ("copies",), state)
    fs.publish_late_lines(spark, out, fresh_database(spark, "late"))
    return fs.hourly_revenue(spark, out)


def streaming_feed_file_stats(spark, root, state=None):
    return fs.file_stats(spark, _run_feed(spark, root, ("parsed", "copies"), state))


def streaming_feed_late_lines(spark, root, state=None):
    out = _run_feed(spark, root, ("copies",), state)
    return fs.publish_late_lines(spark, out, fresh_database(spark, "late"))


# Approximate aggregates and the category model --------------------------------

def approx_distinct_persons_per_month(spark, root):
    return approx.approx_distinct_persons_per_month(*_x(spark, root, "customer_orders", "customers"))


def approx_seller_distinct_buyers(spark, root):
    return approx.approx_seller_distinct_buyers(
        *_x(spark, root, "customer_orders", "order_items", "customers"))


def approx_delivery_days_percentiles(spark, root):
    return approx.approx_delivery_days_percentiles(*_x(spark, root, "customer_orders", "customers"))


def impute_missing_categories(spark, root):
    return imputation.impute_missing_categories(*_x(spark, root, "products"))


# Delivery ----------------------------------------------------------------------

def seller_delivery_performance(spark, root):
    return delivery.seller_delivery_performance(*_x(spark, root, "customer_orders", "order_items"))


def review_score_by_delay(spark, root):
    return delivery.review_score_by_delay(*_x(spark, root, "customer_orders", "order_reviews"))


def repeat_purchase_rate_by_category(spark, root):
    return customers.repeat_purchase_rate_by_category(
        *_x(spark, root, "customer_orders", "order_items", "products", "customers"))


# Persons, dictionary and CSV loads ---------------------------------------------

def customer_rfm_scores(spark, root):
    return persons.customer_rfm_scores(*_x(spark, root, "customers", "customer_orders", "order_payments"))


def customer_place_history(spark, root):
    """Written as a table and read back."""
    history = persons.customer_place_history(*_x(spark, root, "customers", "customer_orders"))
    return spark.table(save_table(history, lasting_database(spark, "places"), "customer_place_history"))


def publish_data_dictionary(spark, root):
    """Written as a table and read back."""
    entries = dictionary.data_dictionary(_catalog_extracts(spark, root))
    return spark.table(save_table(entries, lasting_database(spark, "dictionary"), "data_dictionary"))


def predict_late_deliveries(spark, root):
    return lateness.predict_late_deliveries(
        *_x(spark, root, "customer_orders", "order_items", "customers", "sellers"))


def load_csv_extracts(spark, root):
    return loading.load_csv_extracts(spark, *_x(spark, root, "extract_files"), fresh_database(spark, "load"))


def refresh_marketplace_from_csv(spark, root):
    return refresh.refresh_marketplace(
        spark, *_x(spark, root, "extract_files", "discount_requests"),
        *(lasting_database(spark, f"refresh_{part}") for part in ("raw", "cleaned", "reports")))

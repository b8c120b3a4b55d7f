"""marketlens: marketplace analytics on Spark.

Loads raw marketplace extracts (customers, orders, order lines, payments,
reviews, products, sellers, geolocation), audits and cleans them, and answers
revenue, customer, product, seller and delivery questions.  Every operator is
a function from DataFrames to a DataFrame, so Catalyst plans the whole query.
"""

__version__ = "0.1.0"

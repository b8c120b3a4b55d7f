"""Predicting missing product categories from product dimensions.

Weight and size depend on the category, so a random forest over the four
measurements (log-scaled) learns the category of the products that have
one.  Training and scoring are Spark ML jobs: the forest is grown from
per-partition statistics and applied row by row on the executors.
Labelled products whose id ends in '0' or '1' are held out from training to
measure accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def _features(products: DataFrame) -> DataFrame:
    # log1p evens out the scale of grams and centimetres; -1 marks a missing value.
    return products.select(
        "product_id", "product_category_name",
        *[F.coalesce(F.log1p(F.col(c).cast("double")), F.lit(-1.0)).alias(f"f_{c}")
          for c in DIMENSIONS],
        (F.col("product_category_name").isNotNull()
         & F.substring(F.col("product_id"), -1, 1).isin("0", "1")).alias("in_holdout"),
    )


def impute_missing_categories(products: DataFrame, trees: int = 40, depth: int = 8,
                              seed: int = 7) -> DataFrame:
    """Predicted category for products without one and for the held-out labelled products.

    Returns ``product_id, predicted_category, in_holdout``; predictions are
    always categories seen in training.
    """
    feats = _features(products)
    labelled = feats.where(F.col("product_category_name").isNotNull())
    train = labelled.where(~F.col("in_holdout"))
    indexer = StringIndexer(inputCol="product_category_name", outputCol="label")
    assembler = VectorAssembler(inputCols=[f"f_{c}" for c in DIMENSIONS], outputCol="features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees,
                                    maxDepth=depth, seed=seed)
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    labels = model.stages[0].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    targets = feats.where(F.col("product_category_name").isNull() | F.col("in_holdout"))
    scored = to_name.transform(model.transform(targets.withColumn(
        "product_category_name", F.coalesce(F.col("product_category_name"),
                                            F.lit(labels[0])))))
    return scored.select("product_id", "predicted_category",
                         F.col("in_holdout").alias("in_holdout"))


def holdout_accuracy(predictions: DataFrame, products: DataFrame) -> DataFrame:
    """Share of held-out products whose predicted category is the true one."""
    truth = products.select("product_id", "product_category_name")
    return (
        predictions.where(F.col("in_holdout")).join(truth, "product_id")
        .agg(F.avg((F.col("predicted_category") == F.col("product_category_name"))
                   .cast("double")).alias("accuracy"), F.count(F.lit(1)).alias("n"))
    )

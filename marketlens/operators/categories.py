"""Category lists and the category tree.

The tree is an edge table (category, parent_category).  Paths from the roots
are expanded one level at a time, and each level is written before the next
one starts, so neither their number nor their depth has a limit of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.warehouse import checkpoint_folder, cut_lineage
from marketlens.schema import MONEY_TOTAL
from marketlens.sources.extracts import distinct_rows


def category_roots(products: DataFrame, distinct: bool = True) -> DataFrame:
    """Each product category (NULL included) as a root: ``category, parent_category``.

    With ``distinct=False`` there is one row per product, as a listing of the
    products' categories rather than of the categories themselves.
    """
    roots = products.select(
        F.col("product_category_name").alias("category"),
        F.lit(None).cast("string").alias("parent_category"),
    )
    return roots.distinct() if distinct else roots


CATEGORY_ROOTS_SQL = """
SELECT DISTINCT product_category_name AS category, CAST(NULL AS VARCHAR) AS parent_category
FROM products
"""


def category_paths(spark: SparkSession, edges: DataFrame, max_depth: int = 20) -> DataFrame:
    """Every root-to-node path: ``category, parent_category, root, depth, nodes``.

    Edges are compared exactly and de-duplicated.  A path never revisits a
    node and stops at ``max_depth``; nodes only on cycles or under a parent
    that is never reached do not appear.  Paths are written when this is called.
    """
    edges = cut_lineage(distinct_rows(edges, "category_edges").select("category", "parent_category"))
    folder = f"{checkpoint_folder(spark)}/marketlens/{uuid.uuid4().hex}"
    level = edges.where("parent_category is null").select(
        "category", "parent_category", F.col("category").alias("root"), F.lit(0).alias("depth"),
        F.array("category").alias("nodes"))
    for depth in range(max_depth + 1):
        level.write.parquet(f"{folder}/level={depth}")
        reached = spark.read.parquet(f"{folder}/level={depth}")
        if reached.isEmpty():
            break
        above = reached.select(F.col("category").alias("parent_category"), "root", "depth", "nodes")
        level = edges.join(above, "parent_category").where(~F.array_contains("nodes", F.col("category"))).select(
            "category", "parent_category", "root", (F.col("depth") + 1).alias("depth"),
            F.concat("nodes", F.array("category")).alias("nodes"))
    return spark.read.parquet(folder).drop("level")


def category_hierarchy(spark: SparkSession, edges: DataFrame, max_depth: int = 20) -> DataFrame:
    """One row per root-to-node path with its text: nodes joined by ' > '."""
    return category_paths(spark, edges, max_depth).select(
        "category", "parent_category", "root", "depth",
        F.array_join("nodes", " > ").alias("path"),
    )


CATEGORY_HIERARCHY_SQL = """
WITH RECURSIVE shop_e AS (SELECT DISTINCT * FROM category_edges),
tree (category, parent_category, root, depth, nodes) AS (
  SELECT category, parent_category, category, 0, [category]
  FROM shop_e WHERE parent_category IS NULL
  UNION ALL
  SELECT e.category, e.parent_category, t.root, t.depth + 1, list_append(t.nodes, e.category)
  FROM tree t JOIN shop_e e ON e.parent_category = t.category
  WHERE t.depth < 20 AND NOT list_contains(t.nodes, e.category))
SELECT category, parent_category, root, CAST(depth AS INTEGER) AS depth,
       array_to_string(nodes, ' > ') AS path
FROM tree
"""


def category_subtree_revenue(spark: SparkSession, edges: DataFrame, items: DataFrame,
                             products: DataFrame, max_depth: int = 20) -> DataFrame:
    """Lines and price revenue of every tree node including all categories below it.

    A category X lies under node N when some path through N ends at X (N is
    under itself); each (N, X) pair counts once however many paths join
    them.  Lines are summed per category first, so the (N, X) pairs, whose
    number depends only on the tree, meet one row per category.
    """
    paths = category_paths(spark, edges, max_depth)
    under = paths.select(F.explode("nodes").alias("node"), F.col("category").alias("cat")) \
        .distinct()
    per_product = (
        distinct_rows(items, "order_items", ["product_id", "price"])
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("rev"))
    )
    per_cat = (
        per_product.join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy(F.col("product_category_name").alias("cat"))
        .agg(F.sum("n").alias("n"), F.sum("rev").alias("rev"))
    )
    # Every node is under itself, so the pairs list all nodes.
    return under.join(per_cat, "cat", "left").groupBy(F.col("node").alias("category")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("rev"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue"))


CATEGORY_SUBTREE_REVENUE_SQL = """
WITH RECURSIVE shop_e AS (SELECT DISTINCT * FROM category_edges),
tree (category, root, depth, nodes) AS (
  SELECT category, category, 0, [category] FROM shop_e WHERE parent_category IS NULL
  UNION ALL
  SELECT e.category, t.root, t.depth + 1, list_append(t.nodes, e.category)
  FROM tree t JOIN shop_e e ON e.parent_category = t.category
  WHERE t.depth < 20 AND NOT list_contains(t.nodes, e.category)),
shop_under AS (SELECT DISTINCT unnest(nodes) AS node, category AS cat FROM tree),
shop_lines AS (
  SELECT p.product_category_name AS cat, i.price
  FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON p.product_id = i.product_id),
shop_nodes AS (SELECT DISTINCT category AS node FROM tree)
SELECT n.node AS category, count(l.price) AS lines,
       CAST(coalesce(sum(l.price), 0) AS DECIMAL(38,2)) AS revenue
FROM shop_nodes n LEFT JOIN shop_under u ON u.node = n.node
LEFT JOIN shop_lines l ON l.cat = u.cat
GROUP BY n.node
"""

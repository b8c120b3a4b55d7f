"""Near-duplicate embeddings by learned binary codes.

Iterative quantisation turns the principal axes of a sample of vectors so
that their signs make balanced, informative bits.  The bits are cut into
bands, each with a hash table of its own: vectors whose codes differ in a few
bits agree in at least one band and meet there.  All that meet are compared
by the cosine of their original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marketlens.llm.components import connected_components
from marketlens.llm.tiles import TILE_ROWS, across, compare_cells, smallest_reached, tile_cells
from marketlens.plans.warehouse import cut_lineage

#: Vectors that the rotation is learned from, at most.
MAX_TRAINING_ROWS = 5_000
#: Longer bands make smaller tables for larger collections, at the cost of recall.
BAND_BITS = 8
MIN_COSINE = 0.95


def fit_rotation(vectors: np.ndarray, bits: int = 64, turns: int = 40, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are the bits of a code."""
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    _, _, axes = np.linalg.svd(centred, full_matrices=False)
    axes = axes[:bits].T
    projected = centred @ axes
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(turns):
        left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return mean, axes @ rotation


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: all components finite, not all zero."""
    return F.coalesce(
        F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists(vector, lambda v: v != 0), F.lit(False))


def duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, band_bits: int = BAND_BITS,
                      tile_rows: int = TILE_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` for every row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of ``min_cosine`` or more
    that were found, ``component_id`` is the smallest id reachable over links.
    Equal vectors are compared once, whatever their number.  Rows without a
    direction link with nothing, and vectors of different length do not link.
    """
    spark = vectors.sparkSession
    double = isinstance(vectors.schema["embedding"].dataType.elementType, DoubleType)
    kind = np.dtype("<f8" if double else "<f4")
    keyed = vectors.select("vec_id", "embedding", F.when(
        _usable(F.col("embedding")), F.xxhash64("embedding")).alias("node"))
    distinct = cut_lineage(keyed.where("node is not null").groupBy("node").agg(
        F.min("embedding").alias("embedding"), F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies")))
    sample = distinct.orderBy("node").limit(MAX_TRAINING_ROWS).select("embedding").toPandas()["embedding"]
    fitted = {}
    for width in sorted({len(v) for v in sample}):
        rows = np.stack([v for v in sample if len(v) == width]).astype(np.float64)
        fitted[width] = fit_rotation(_unit(rows))
    shared = spark.sparkContext.broadcast(fitted)
    bands = [((1 << band_bits) - 1) << s for s in range(0, 64 - band_bits + 1, band_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in bands]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["embedding"].map(len)):
                rows = np.stack(part["embedding"].to_list())
                # A width that the sample lacks has too few vectors for bits of its own.
                mean, axes = shared.value.get(width, (np.zeros(width), np.zeros((width, 1))))
                bits = np.zeros((len(rows), 64), dtype=bool)
                bits[:, :axes.shape[1]] = (_unit(rows.astype(np.float64)) - mean) @ axes > 0
                yield pd.DataFrame({
                    "node": part["node"], "copies": part["copies"], "width": width,
                    "code": np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel(),
                    "vector": [r.astype(kind).tobytes() for r in rows]})

    coded = cut_lineage(distinct.select("node", "copies", "embedding").mapInPandas(
        encode, "node long, copies long, width int, code long, vector binary"))
    tables = coded.select("*", F.lit(0).alias("level"), F.posexplode(F.array(*(
        F.xxhash64(F.lit(i), "width", F.col("code").bitwiseAND(F.lit(m)))
        for i, m in enumerate(signed)))).alias("band", "bucket"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        rows = _unit(np.frombuffer(b"".join(group["vector"]), dtype=kind)
                     .reshape(len(group), -1).astype(np.float64))
        near = rows @ rows.T >= min_cosine
        np.fill_diagonal(near, False)
        near = across(group, near)
        a, b = np.nonzero(near)
        code, band = group["code"].to_numpy(), group["band"].iloc[0]
        differ = code[a] ^ code[b]
        for mask in signed[:band]:      # another table has compared these
            met = differ & mask == 0
            near[a[met], b[met]] = False
        nodes = group["node"].to_numpy()
        places, targets = smallest_reached(nodes, near)
        return pd.DataFrame({"node": nodes[places], "links": near[places] @ group["copies"].to_numpy(),
                             "target": targets})

    found = cut_lineage(compare_cells(tile_cells(tables, "node", 0, tile_rows), compare,
                                      "node long, links long, target long"))
    roots = connected_components(found.select("node", "target"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = (distinct.select("node", "first_id", "copies").join(links, "node", "left")
               .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    result = cut_lineage(grouped.join(first, "root").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    component = F.coalesce("component_id", "vec_id")
    return keyed.join(result, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))

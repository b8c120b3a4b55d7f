"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in a few bits are linked, and
linked documents form groups.  Copies with one fingerprint count as one row
from the start.  Fingerprints are compared exactly, by exclusive-or and bit
counts in numpy, in tiles ordered by the number of set bits: tiles whose
counts lie further apart than the radius cannot hold a link and never meet.
So that work does not grow with the square of the corpus, only fingerprints
that agree in some part meet at all: of ``radius + 1`` or more parts, a few
differing bits leave at least one untouched.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.tiles import TILE_ROWS, across, compare_cells, smallest_reached, tile_cells
from marketlens.plans.warehouse import cut_lineage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_HASH_SEED = 42


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 if it has no words.

    Letters A-Z count as lower case; words end at ASCII white space.  A bit is
    set if more than half of the shingles' hashes have it set.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(1, len(words) - shingle_words + 1)
    stops = ends[min(len(words), shingle_words) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _HASH_SEED)
                       for a, b in zip(starts[:last].tolist(), stops.tolist(), strict=True)], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over_half = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(over_half, bitorder="little").view("<i8")[0])


def simhash(texts: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints (signed 64 bits) of a text column; a NULL text counts as empty."""
    @F.pandas_udf("long")
    def prints(batch: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t or "", shingle_words) for t in batch], dtype="int64")

    return prints(texts)


def similar_groups(prints: DataFrame, max_distance: int = MAX_DISTANCE, parts: int | None = None,
                   tile_rows: int = TILE_ROWS) -> DataFrame:
    """``node``, ``root`` for distinct fingerprints (column ``fingerprint``) that have links.

    ``parts`` is how many parts a fingerprint is cut into.  More parts mean
    more copies of each row and far fewer comparisons; the default suits up to
    about a hundred million distinct fingerprints, 6 or 7 suit more.
    """
    parts = parts or max_distance + 1
    if parts <= max_distance:
        raise ValueError("parts must exceed max_distance")
    bounds = [64 * i // parts for i in range(parts + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    kept = [sum(c) for c in combinations(masks, parts - max_distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in kept]
    rows = prints.select(
        "fingerprint", F.bit_count("fingerprint").alias("level"),
        F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m)))
                            for i, m in enumerate(signed)))).alias("bucket"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        values = group["fingerprint"].to_numpy()
        near = np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
        np.fill_diagonal(near, False)
        places, targets = smallest_reached(values, across(group, near))
        return pd.DataFrame({"node": values[places], "target": targets})

    cells = tile_cells(rows, "fingerprint", max_distance, tile_rows)
    return connected_components(compare_cells(cells, compare, "node long, target long"))


def duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id`` for every row of ``documents``.

    ``component_id`` is the smallest id among all documents that a document
    reaches over links, itself included.  Rows without an id still link
    others; a group in which no row has an id has no component id.  Texts
    without words have fingerprint 0 and are linked like any other.
    """
    prints = cut_lineage(documents.select(
        "doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = cut_lineage(similar_groups(distinct, max_distance, tile_rows=tile_rows)
                         .withColumnRenamed("node", "fingerprint"))
    rooted = distinct.join(groups, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Written first, so that a fingerprint shared by very many documents can be split in the join.
    named = cut_lineage(rooted.join(first, "root").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates: the one with the smallest id.

    Of rows that share that id one stays.  In a group without ids one row stays.
    """
    numbered = cut_lineage(documents.select(
        F.struct(*documents.columns).alias("document"), F.monotonically_increasing_id().alias("row"),
        simhash(F.col("text"), shingle_words).alias("fingerprint")))
    first = F.min(F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "row"))
    distinct = cut_lineage(numbered.groupBy("fingerprint").agg(first.alias("first")))
    groups = cut_lineage(similar_groups(distinct, max_distance)
                         .withColumnRenamed("node", "fingerprint"))
    kept = (distinct.join(groups, "fingerprint", "left")
            .groupBy(F.coalesce("root", "fingerprint")).agg(F.min("first").alias("first"))
            .select("first.row"))
    # Fewer documents go than stay, so theirs is the list to look up.
    gone = cut_lineage(numbered.select("row").join(kept, "row", "left_anti"))
    return numbered.join(gone, "row", "left_anti").select("document.*")

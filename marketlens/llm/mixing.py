"""Interleaving sources at target weights by Pfair scheduling.

Every source's documents are dealt into blocks of equal size, and one block
is placed in each slot.  A source's target grows by its weight with each slot;
when it has reached all of the source's blocks, the others go on with their
weights scaled up, so no document is dropped or repeated.  Block ``j`` (from 0)
is released at the slot in which the target passes ``j`` and due before the
target reaches ``j + 1``; of the released blocks, the one due first comes next.
At any slot, however late, a source is then less than one block away from its
target.  Targets are worked out in whole numbers from the weights as given, so
no rounding adds up.

The driver walks through the slots once and notes every ``CHUNK`` slots how
far each source has got; from there, tasks write down the slots of the blocks.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.keys import assign_surrogate_ids
from marketlens.plans.warehouse import cut_lineage

BLOCK_DOCUMENTS = 16
#: Slots that a task works out at a time.
CHUNK = 1 << 16


def tempered_weights(counts: Mapping[str | None, int], exponent: float = 0.5) -> dict[str | None, float]:
    """Weights in proportion to each source's size to the power ``exponent``; below 1 evens them out."""
    powers = {s: n ** exponent for s, n in counts.items()}
    total = sum(powers.values())
    return {s: p / total for s, p in powers.items()}


def whole_weights(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    """The same weights as whole numbers, without rounding; a weight of 0 becomes the least there is."""
    exact = {s: Fraction(w) for s, w in weights.items()}
    scale = max((w.denominator for w in exact.values()), default=1)
    return {s: max(1, int(w * scale)) for s, w in exact.items()}


def place_blocks(blocks: list[int], weights: list[int], placed: list[int], slots: int) -> list[int]:
    """The source of each of the next ``slots`` slots; ``placed``, the blocks placed so far, is brought up to date.

    Sources are numbered in the order in which their targets reach all of their ``blocks``.
    """
    before = [0, *accumulate(blocks)]                   # blocks of all sources up to one
    active = [*accumulate(reversed(weights))][::-1]     # weight of a source and all after it
    first = sum(placed)

    def run_out(s: int, j: int) -> int:
        """How many sources have run out when the target of ``s`` is ``j``."""
        return bisect_left(range(s), True, key=lambda k: blocks[k] * weights[s] >= j * weights[k])

    gone = [run_out(s, j) for s, j in enumerate(placed)]

    def reached(s: int, j: int) -> tuple[int, int]:
        """The slots, rounded down and up, after which the target of ``s`` is ``j``."""
        while blocks[gone[s]] * weights[s] < j * weights[gone[s]]:
            gone[s] += 1
        whole, rest = divmod(active[gone[s]] * j, weights[s])
        return before[gone[s]] + whole, before[gone[s]] + whole + (rest > 0)

    waiting = [(reached(s, j)[0], s) for s, j in enumerate(placed) if j < blocks[s]]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    order = []
    for slot in range(first, first + slots):
        while waiting and waiting[0][0] <= slot:
            _, s = heapq.heappop(waiting)
            release, due = reached(s, placed[s] + 1)
            heapq.heappush(ready, (due, s, release))
        _, s, release = heapq.heappop(ready)
        order.append(s)
        placed[s] += 1
        if placed[s] < blocks[s]:
            heapq.heappush(waiting, (release, s))
    return order


def block_slots(spark: SparkSession, sizes: Mapping[str | None, tuple[int, int]],
                weights: Mapping[str | None, float], block_documents: int, chunk: int = CHUNK) -> DataFrame:
    """``block_rank``, ``slot``, ``phase`` of every block.

    ``sizes`` has the rank of each source's first document and its number of
    documents; ``block_rank`` is the rank of a block's first document.
    ``phase`` counts the sources that ran out before the slot.
    """
    whole = whole_weights({s: weights[s] for s in sizes})
    count = {s: -(-n // block_documents) for s, (_, n) in sizes.items()}
    names = sorted(sizes, key=lambda s: (Fraction(count[s], whole[s]), s is not None, s))
    ranks = [sizes[s][0] for s in names]
    blocks, shares = [count[s] for s in names], [whole[s] for s in names]
    total, placed, starts = sum(blocks), [0] * len(names), []
    for first in range(0, total, chunk):
        starts.append((min(chunk, total - first), list(placed)))
        if first + chunk < total:
            place_blocks(blocks, shares, placed, chunk)

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for slots, begun in zip(batch["slots"], batch["placed"], strict=True):
                done = [int(n) for n in begun]
                seen, slot = list(done), sum(done)
                phase = sum(n == most for n, most in zip(seen, blocks, strict=True))
                rows = []
                for s in place_blocks(blocks, shares, done, int(slots)):
                    rows.append((ranks[s] + seen[s] * block_documents, slot, phase))
                    seen[s] += 1
                    slot += 1
                    phase += seen[s] == blocks[s]
                yield pd.DataFrame(rows, columns=["block_rank", "slot", "phase"])

    chunks = spark.createDataFrame(spark.sparkContext.parallelize(starts, max(1, len(starts))),
                                   "slots long, placed array<long>")
    return chunks.mapInPandas(expand, "block_rank long, slot long, phase int")


def mix_sources(documents: DataFrame, weights: Mapping[str | None, float] | None = None,
                block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``document`` (all columns), ``source``, ``block``, ``phase``, ``slot``, ``position`` of every document.

    ``position`` increases in the order of the mix.  Within a source the order
    is random but the same in every run.  ``weights`` names every source that
    occurs; by default they are ``tempered_weights``.  Documents without a
    source form a source of their own.  What reaches the driver is a row for
    each source.
    """
    spark = documents.sparkSession
    shuffled = documents.select(
        F.struct(*documents.columns).alias("document"), F.col("source"),
        F.xxhash64("doc_id", F.lit("mix")).alias("_order"))
    ranked = assign_surrogate_ids(shuffled, "rank", ["source", "_order"])
    # Written first, so that Spark knows the sizes of these tables and broadcasts them only if they are small.
    sources = cut_lineage(ranked.groupBy(F.col("source").alias("name")).agg(
        F.min("rank").alias("first_rank"), F.count("*").alias("n")))
    sizes = {r["name"]: (r["first_rank"], r["n"]) for r in sources.collect()}
    weights = weights or tempered_weights({s: n for s, (_, n) in sizes.items()})
    slots = cut_lineage(block_slots(spark, sizes, weights, block_documents))
    within = (F.col("rank") - F.col("first_rank")) % block_documents
    return (ranked.join(sources, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("block", F.floor((F.col("rank") - F.col("first_rank")) / block_documents))
            .withColumn("within", within).withColumn("block_rank", F.col("rank") - F.col("within"))
            .join(slots, "block_rank")
            .select("document", "source", "block", "phase", "slot",
                    (F.col("slot") * block_documents + F.col("within")).alias("position")))


def mixed_corpus(documents: DataFrame, weights: Mapping[str | None, float] | None = None,
                 block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``documents`` in the order of the mix, which ``position`` keeps when they are written and read again.

    A column of that name that ``documents`` already has is replaced.
    """
    mixed = mix_sources(documents, weights, block_documents)
    return (mixed.repartitionByRange("position").sortWithinPartitions("position")
            .select(*(F.col("document")[c].alias(c) for c in documents.columns if c != "position"), "position"))

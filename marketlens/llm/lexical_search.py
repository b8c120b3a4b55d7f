"""Ranking documents for queries by the words they share.

Documents are searched in segments.  For each word of the queries a segment
has a list of documents with the word's impact on their scores, and for pairs
of words that several queries share also the highest impact that both have
together on one document.  A query first adds up the lists that a document
among its best must be on, and then looks only those documents up in the
others.  Which lists these are follows from upper bounds: two words rarely have
their highest impact on the same document, so bounds of pairs rule out more
than those of single words.  No document among the best is ever missed.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from marketlens.plans.warehouse import cut_lineage

#: Distinct words of the queries that are answered in one pass over the documents.
BATCH_TERMS = 500_000
SEGMENT_DOCUMENTS = 2048
#: Bytes of a text that are cut into words at a time.
PIECE = 1 << 20

#: Digits, letters and all of UTF-8 beyond ASCII make words; A-Z count as a-z.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_SEPARATOR = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


def words(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, some at a time."""
    text, start = text or b"", 0
    while start < len(text):
        gap = _SEPARATOR.search(text, start + PIECE)
        end = gap.start() if gap else len(text)
        yield text[start:end].translate(_FOLDED).split()
        start = end


def query_batches(queries: DataFrame, batch_terms: int) -> Iterator[dict[object, set[bytes]]]:
    """The distinct words of each query by ``item_id``, in batches of bounded size."""
    batch: dict[object, set[bytes]] = {}
    size, last = 0, None
    rows = queries.select("item_id", F.col("text").cast("binary").alias("text")).orderBy("item_id")
    for item, text in rows.toLocalIterator():
        if size >= batch_terms and item != last:
            yield batch
            batch, size = {}, 0
        terms, last = batch.setdefault(item, set()), item
        size -= len(terms)
        for some in words(text):
            terms.update(some)
        size += len(terms)
    if batch:
        yield batch


def count_terms(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_terms`` and the numbers and counts of known words, for every document with words."""
    shared = documents.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.get
        for batch in batches:
            lengths, ends, terms, counts = [], [0], [], []
            for text in batch["text"]:
                found: Counter[int | None] = Counter()
                for some in words(text.as_py()):
                    found.update(map(known, some))
                lengths.append(found.total())
                found.pop(None, None)
                terms.extend(found.keys())
                counts.extend(found.values())
                ends.append(len(terms))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(lengths, pa.int64()),
                *(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32()))
                  for v in (terms, counts))], ["doc_id", "n_terms", "terms", "counts"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")
            .where("n_terms > 0"))


def shared_pairs(items: list[list[int]]) -> set[tuple[int, int]]:
    """Neighbouring words, in the order given, that more than one query has."""
    seen = Counter(pair for terms in items for pair in zip(terms, terms[1:]))
    return {pair for pair, n in seen.items() if n > 1}


class Segment:
    """Lists of documents, by rank of their id, for each word, with impacts and upper bounds."""

    def __init__(self, size: int, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray,
                 pairs: set[tuple[int, int]]) -> None:
        order = np.lexsort((rows, terms))
        rows, terms, impacts = rows[order], terms[order], impacts[order]
        present, starts = np.unique(terms, return_index=True)
        ends = [*starts[1:], len(terms)]
        self.size = size
        self.lists = {t: (rows[a:b], impacts[a:b]) for t, a, b in zip(present.tolist(), starts, ends)}
        self.highest = dict(zip(present.tolist(), np.maximum.reduceat(impacts, starts).tolist())) if len(terms) else {}
        self.joint: dict[tuple[int, int], int] = {}
        first = np.zeros(size, np.int64)
        for a, b in pairs:
            if a in self.lists and b in self.lists:
                first[self.lists[a][0]] = self.lists[a][1]
                of_a, of_b = first[self.lists[b][0]], self.lists[b][1]
                both = (of_a + of_b)[of_a > 0].max(initial=0)
                self.joint[a, b] = max(int(both), self.highest[a], self.highest[b])
                first[self.lists[a][0]] = 0

    def bounds(self, terms: list[int]) -> list[tuple[int, tuple[int, ...]]]:
        """The words in pairs, where there is a bound for both, or alone; lowest bound first."""
        terms, found, i = [t for t in terms if t in self.lists], [], 0
        while i < len(terms):
            pair = tuple(terms[i:i + 2])
            unit = pair if pair in self.joint else pair[:1]
            found.append((self.joint.get(pair) or self.highest[terms[i]], unit))
            i += len(unit)
        return sorted(found)

    def search(self, terms: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` (1 or more) or higher, and their scores."""
        units = self.bounds(terms)
        reach = np.cumsum([bound for bound, _ in units])    # of all lists up to one
        optional = int(np.searchsorted(reach, least))
        scores = np.zeros(self.size, np.int64)
        for _, unit in units[optional:]:
            for t in unit:
                rows, impacts = self.lists[t]
                scores[rows] += impacts
        found = np.flatnonzero(scores)
        for i in range(optional - 1, -1, -1):
            found = found[scores[found] + reach[i] >= least]
            for t in units[i][1]:
                rows, impacts = self.lists[t]
                place = np.minimum(np.searchsorted(rows, found), len(rows) - 1)
                scores[found] += np.where(rows[place] == found, impacts[place], 0)
        found = found[scores[found] >= least]
        return found, scores[found]


def _best(ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return ids[order], scores[order]


def _answer(documents: DataFrame, batch: dict[object, set[bytes]], top: int) -> DataFrame:
    """``item``, ``doc_id``, ``score``: the best documents of every task for each query of the batch."""
    numbers = {t: i for i, t in enumerate(sorted(set().union(*batch.values())))}
    counted = cut_lineage(count_terms(documents, numbers))
    n_documents, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holding.tolist()],
                       np.int64)
    # Frequent words first: their pairs are the ones that queries share.
    items = [sorted((numbers[t] for t in terms), key=lambda t: (-holding[t], t)) for terms in batch.values()]
    shared = documents.sparkSession.sparkContext.broadcast((items, weights, shared_pairs(items)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, pairs = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for part in (b.slice(i, SEGMENT_DOCUMENTS) for b in batches for i in range(0, len(b), SEGMENT_DOCUMENTS)):
            part = part.take(np.argsort(part["doc_id"].to_numpy(), kind="stable"))
            ids, lengths = part["doc_id"].to_numpy(), part["n_terms"].to_numpy()
            held = part["terms"].value_lengths().to_numpy()
            terms, counts = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            scale = np.repeat(100 - 90 + 90 * lengths * n_documents // n_terms, held)
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * scale))
            segment = Segment(len(ids), np.repeat(np.arange(len(ids)), held), terms, impacts, pairs)
            for i, item in enumerate(items):
                had, scored = best[i]
                rows, scores = segment.search(item, int(scored[-1]) if len(had) == top else 1)
                if len(rows):
                    best[i] = _best(np.concatenate([had, ids[rows]]), np.concatenate([scored, scores]), top)
        sizes = [len(ids) for ids, _ in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(items)), sizes)), *map(pa.array, map(np.concatenate, zip(*best)))],
                ["item", "doc_id", "score"])

    return counted.where("doc_id is not null").mapInArrow(search, "item long, doc_id long, score long")


def rank_documents(documents: DataFrame, queries: DataFrame, top: int = 10,
                   batch_terms: int = BATCH_TERMS) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id``, ``score``: the ``top`` documents for each query.

    ``documents`` has ``doc_id`` (a whole number) and ``text``, ``queries`` has
    ``item_id`` and ``text``; other columns are ignored.  A word counts more
    the fewer documents hold it, and each further occurrence adds less, also
    relative to the document's length.  Only scores above 0 are returned, equal
    ones by ``doc_id``.  Rows of ``queries`` that share an ``item_id`` are one
    query with the words of all.  Null texts have no words.  Documents without
    ``doc_id`` count for how rare words are, but are not returned.

    Queries pass through the driver in batches of ``batch_terms`` words or
    little more; every batch is one pass over the documents.
    """
    spark = documents.sparkSession
    item_type = queries.schema["item_id"].dataType
    answers = None
    for batch in query_batches(queries, batch_terms):
        names = spark.createDataFrame([Row(i, item) for i, item in enumerate(batch)],
                                      f"item long, item_id {item_type.simpleString()}")
        found = _answer(documents, batch, top).join(names, "item")
        answers = found if answers is None else answers.unionByName(found)
    if answers is None:
        return spark.createDataFrame([], f"item_id {item_type.simpleString()}, rank int, doc_id long, score long")
    # Ranked in parts first, so that no task holds what all others found for a query.
    order = [F.desc("score"), "doc_id"]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    some = answers.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", part).orderBy(*order)))
    return (some.where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
            .where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))

"""Finding benchmark passages in documents by winnowed word fingerprints.

A passage is ``WINDOW`` consecutive words of a benchmark item.  Texts are
hashed in overlapping grams of ``GRAM`` words, and of every window only the
smallest gram hash is kept, once for a run of windows that share it.  Two
equal windows have equal smallest hashes, so a join on these thin fingerprints
finds every shared passage.  Where fingerprints meet, the match is extended:
the windows of the run are compared as a whole, by the hashes of their first
and last grams, which together cover all their words.

Words are compared with A-Z in lower case; other letters keep their case.  All
work is done by built-in DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.plans.warehouse import cut_lineage

WINDOW = 13
GRAM = 7
_GRAMS = WINDOW - GRAM + 1
#: A word: digits, letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A document is contaminated if at least one word in so many is hit.
CONTAMINATED_ONE_IN = 20


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _hashed_words(text: Column) -> Column:
    words = F.regexp_extract_all(_lower(text), F.lit(WORD), F.lit(0))
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<long>"))


def _grams(hashes: Column, length: int) -> Column:
    """One hash for every ``length`` consecutive entries; none if there are fewer."""
    starts = F.sequence(F.lit(0), F.size(hashes) - length)
    rolled = F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + j) for j in range(length))))
    return F.when(F.size(hashes) >= length, rolled).otherwise(F.array().cast("array<long>"))


def _smallest(grams: Column) -> Column:
    """For every window, the smallest hash of its grams."""
    starts = F.sequence(F.lit(0), F.size(grams) - _GRAMS)
    least = F.transform(starts, lambda i: F.least(*(F.get(grams, i + j) for j in range(_GRAMS))))
    return F.when(F.size(grams) >= _GRAMS, least).otherwise(F.array().cast("array<long>"))


def _runs(least: Column, grams: Column) -> Column:
    """Runs of windows that share their smallest hash, with the grams that these windows span."""
    starts = F.filter(F.sequence(F.lit(0), F.size(least) - 1),
                      lambda i: (i == 0) | (F.get(least, i) != F.get(least, i - 1)))
    ends = F.concat(F.slice(starts, 2, F.size(least)), F.array(F.size(least)))
    run = F.transform(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda r: F.struct(
        F.get(least, r["start"]).alias("print"), r["start"].alias("start"),
        F.slice(grams, r["start"] + 1, r["end"] - r["start"] + _GRAMS - 1).alias("grams")))
    return F.when(F.size(least) > 0, run)


def _windows(grams: Column, start: Column) -> Column:
    """Each window's place and the hashes of its first and last gram."""
    return F.transform(F.sequence(F.lit(0), F.size(grams) - _GRAMS), lambda i: F.struct(
        (start + i).alias("start"), F.get(grams, i).alias("head"),
        F.get(grams, i + _GRAMS - 1).alias("tail")))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents with benchmark passages: ``doc_id``, ``text_hash``, ``n_hit``, ``item_ids``, ``contaminated``.

    ``n_hit`` counts the words inside any passage, ``item_ids`` are the items
    with passages in the document, sorted as text.  A document is contaminated
    if one word in ``CONTAMINATED_ONE_IN`` or more is hit.  An item of fewer than
    ``WINDOW`` words is one passage as a whole.  Such short passages have no
    fingerprint and are looked up at every word.  Rows with equal id and text
    give one row.  An item without an id marks words but is not listed.
    """
    items = cut_lineage(benchmark.select("item_id", _hashed_words(F.col("text")).alias("words")))
    document = ["doc_id", "text_hash", "n_words"]
    texts = (documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                              _hashed_words(F.col("text")).alias("words"))
             .withColumn("n_words", F.size("words")))

    def listed(rows: DataFrame, *key: str) -> DataFrame:
        return rows.groupBy(*key).agg(F.sort_array(F.collect_set("item_id")).alias("items"))

    spans = items.withColumn("grams", _grams(F.col("words"), GRAM)).where(F.size("grams") >= _GRAMS)
    passages = cut_lineage(listed(
        spans.select("item_id", F.inline(_windows(F.col("grams"), F.lit(0)))), "head", "tail"))
    prints = cut_lineage(spans.select(F.explode(_smallest(F.col("grams"))).alias("print")).distinct())

    # Each step is a projection of its own, so that no array is computed twice.
    runs = (texts.select(*document, _grams(F.col("words"), GRAM).alias("grams"))
            .select(*document, "grams", _smallest(F.col("grams")).alias("least"))
            .select(*document, F.inline(_runs(F.col("least"), F.col("grams")))))
    found = (runs.join(prints, "print", "left_semi")
             .select(*document, F.inline(_windows(F.col("grams"), F.col("start"))))
             .join(passages, ["head", "tail"])
             .select(*document, "start", (F.col("start") + WINDOW).alias("end"), "items"))

    # At most WINDOW - 1 different lengths.
    short = [r[0] for r in items.where(F.size("words").between(1, WINDOW - 1))
             .select(F.size("words")).distinct().collect()]
    for length in sorted(short):
        whole = cut_lineage(listed(items.where(F.size("words") == length).select(
            "item_id", F.get(_grams(F.col("words"), length), F.lit(0)).alias("print")), "print"))
        found = found.union(
            texts.select(*document,
                         F.posexplode(_grams(F.col("words"), length)).alias("start", "print"))
            .join(whole, "print")
            .select(*document, "start", (F.col("start") + length).alias("end"), "items"))

    n_hit = _covered(F.col("hits"))
    return (found.groupBy(*document)
            .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("hits"),
                 F.flatten(F.collect_set("items")).alias("items"))
            .select("doc_id", "text_hash", n_hit.alias("n_hit"),
                    F.array_sort(F.array_distinct(F.col("items").cast("array<string>"))).alias("item_ids"),
                    (n_hit * CONTAMINATED_ONE_IN >= F.col("n_words")).alias("contaminated")))


def _covered(hits: Column) -> Column:
    """Words inside any of the hits, which are sorted by start."""
    nothing = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("reach"))
    return F.aggregate(hits, nothing, lambda seen, hit: F.struct(
        (seen["words"] + F.greatest(F.lit(0), hit["end"] - F.greatest(seen["reach"], hit["start"])))
        .alias("words"), F.greatest(seen["reach"], hit["end"]).alias("reach")),
        lambda seen: seen["words"])


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every document: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``contaminated``.

    A NULL text has no words.  Documents without hits have an empty ``item_ids``.
    """
    hits = cut_lineage(benchmark_hits(documents, benchmark).select(
        F.col("doc_id").alias("_id"), "text_hash", "n_hit", "item_ids", "contaminated"))
    counted = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count(_lower(F.col("text")), F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return (counted.join(hits, F.col("doc_id").eqNullSafe(F.col("_id"))
                         & (counted["text_hash"] == hits["text_hash"]), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    F.coalesce("contaminated", F.lit(False)).alias("contaminated")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those of which benchmark passages cover a twentieth or more."""
    bad = cut_lineage(benchmark_hits(documents, benchmark).where("contaminated")
                      .select("doc_id", "text_hash"))
    rows = documents.select(F.struct(*documents.columns).alias("document"))
    return rows.join(bad, F.col("document.doc_id").eqNullSafe(bad["doc_id"])
                     & (F.xxhash64("document.text") == bad["text_hash"]), "left_anti").select("document.*")

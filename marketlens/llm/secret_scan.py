"""Secrets in text: known patterns, and strings that look random.

Passwords and keys are random characters, identifiers and words are not.  Two
Markov models of characters, one learned from random strings and one from
ordinary words and identifiers, tell how likely a string is under either; a
string is reported if the random model explains it far better.  Of a string
that is ordinary as a whole, such as a path that ends in a key, the stretches
that look random are reported.

All work is done by built-in DataFrame functions.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order of a report, with their pattern, the group that holds the secret, and its least length.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Kind of the strings that only the models find.
RANDOM = "random"

ALPHABET = string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_=-"
#: Characters of a random string, at least.
LEAST = 16
#: Strings of at least 16 characters of the alphabet with a letter; looked for at their beginning only.
_CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{16,}+"
#: Documents whose words are samples of ordinary strings, at most.
MAX_TRAINING_ROWS = 1_000
#: Least log-likelihood ratio: one string in e^12, about 160,000, is taken to be a secret.
MIN_RATIO = 12.0

_SPAN = "array<struct<kind: string, start: int, end: int, value: string>>"


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches of a pattern with their places, without those whose secret is too short."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secret = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # The text between matches gives their places.
    rows = F.arrays_zip(whole.alias("value"), secret.alias("secret"), F.split(text, pattern, -1).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(seen: Column, row: Column) -> Column:
        begin = seen["at"] + F.length(row["gap"])
        end = begin + F.coalesce(F.length(row["value"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), row["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(row["secret"]) >= least, F.concat(
            seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    return F.when(F.size(whole) > 0, F.aggregate(rows, start, step, lambda seen: seen["spans"])).otherwise(
        F.array().cast(_SPAN))


def labelled_strings(documents: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``value``, ``random``: samples for the models.

    Ordinary strings are the words of at most ``max_rows`` documents, alone
    and joined to identifiers and paths in the usual ways, and rulers.  Random
    ones are digests of the same documents' ids in base 64, in hexadecimal
    digits and in capitals.
    """
    ids = documents.where("doc_id is not null").select("doc_id").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    words = F.regexp_extract_all("text", F.lit(r"\b[A-Za-z]{3,}\b"), F.lit(0))
    low, high, capital = F.lower("word"), F.upper("word"), F.initcap("word")
    joined = [F.col("word"), F.concat_ws("_", F.lit(""), low, low, F.lit("")), F.concat_ws("_", high, high),
              F.concat(low, capital, capital, F.lit("Id2")), F.concat_ws("-", low, low), F.concat_ws("/", low, low)]
    ordinary = (documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").limit(max_rows)
                .select(F.explode(words).alias("word"))
                .select(F.explode(F.array(*joined)).alias("value")))
    rulers = ids.select(F.explode(F.array(*(F.lit(c * 40) for c in "+/_=-x"))).alias("value"))
    digest = F.sha2(F.col("doc_id").cast("string"), 512)
    random = ids.select(F.explode(F.array(
        F.rtrim(F.base64(F.unhex(digest)), F.lit("=")), digest,
        F.translate(F.upper(digest), "01234567", "GKMPRTXZ"))).alias("value"))
    return (ordinary.union(rulers).withColumn("random", F.lit(False))
            .union(random.withColumn("random", F.lit(True))))


def fit_ratios(samples: DataFrame) -> list[float]:
    """For each pair of characters, how much likelier the second is after the first in random strings.

    A natural logarithm for every pair of the alphabet, in rows by the first character.
    """
    places = F.sequence(F.lit(1), F.length("value") - 1)
    pairs = (samples.where(F.length("value") > 1)
             .select("random", F.explode(F.transform(places, lambda i: F.substring("value", i, F.lit(2)))).alias("pair"))
             .groupBy("random", "pair").count())
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs.collect()}
    size, out = len(ALPHABET), []
    for a in ALPHABET:
        totals = [sum(counts.get((kind, a + b), 0) for b in ALPHABET) + size for kind in (True, False)]
        out += [math.log((counts.get((True, a + b), 0) + 1) / totals[0])
                - math.log((counts.get((False, a + b), 0) + 1) / totals[1]) for b in ALPHABET]
    return out


def pair_ratios(value: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of each pair of neighbours in a string over ``ALPHABET``: positive if it looks random."""
    table, size = F.lit(ratios), len(ALPHABET)
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    places = F.sequence(F.lit(0), F.length(value) - 2)
    # Named by a lambda, or the codes of the whole string would be made again for every pair.
    return F.get(F.transform(F.array(codes), lambda known: F.transform(places, lambda i: F.coalesce(
        F.get(table, F.get(known, i) * size + F.get(known, i + 1)), F.lit(0.0)))), F.lit(0))


def _stretches(pairs: Column, min_ratio: float) -> Column:
    """Places (start, end) of the stretches whose ratios add up to ``min_ratio`` or more.

    A running sum starts anew when it is used up or has fallen by
    ``min_ratio`` from its peak; a stretch ends at the peak.
    """
    def state(at: Column, total: Column, start: Column, peak: Column, end: Column, found: Column) -> Column:
        return F.struct(at.alias("at"), total.alias("total"), start.alias("start"), peak.alias("peak"),
                        end.alias("end"), found.alias("found"))

    def closed(s: Column) -> Column:
        return F.when(s["peak"] >= min_ratio, F.concat(s["found"], F.array(F.struct(
            s["start"].alias("start"), s["end"].alias("end"))))).otherwise(s["found"])

    def step(s: Column, x: Column) -> Column:
        total, after = s["total"] + x, s["at"] + 1
        return (F.when((total <= 0) | (total <= s["peak"] - min_ratio),
                       state(after, F.lit(0.0), after, F.lit(0.0), after, closed(s)))
                .when(total > s["peak"], state(after, total, s["start"], total, after + 1, s["found"]))
                .otherwise(state(after, total, s["start"], s["peak"], s["end"], s["found"])))

    zero, none = F.lit(0), F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(pairs, state(zero, F.lit(0.0), zero, F.lit(0.0), zero, none), step, closed)


def _whole_words(run: Column, stretch: Column) -> Column:
    """The span of a stretch of ``run``, without separators at its ends and with the rest of its first and last word."""
    def count(text: Column, pattern: str) -> Column:
        return F.length(F.regexp_extract(text, pattern, 0))

    value = run["value"]
    inside = F.substring(value, stretch["start"] + 1, stretch["end"] - stretch["start"])
    start = stretch["start"] + count(inside, "^[+/_=-]*")
    end = stretch["end"] - count(inside, "[+/_=-]*$")
    start = start - count(F.substring(value, F.lit(1), start), "[A-Za-z0-9]*$")
    end = end + count(F.substring(value, end + 1, F.length(value)), "^[A-Za-z0-9]*")
    return F.struct(run["kind"].alias("kind"), (run["start"] + start).alias("start"), (run["start"] + end).alias("end"),
                    F.substring(value, start + 1, end - start).alias("value"))


def find_secrets(documents: DataFrame, ratios: list[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """``doc_id``, ``known``, ``random`` for every document: arrays of (kind, start, end, value).

    ``known`` holds the matches of ``PATTERNS``, by kind; kinds may overlap.
    ``random`` holds strings that look random and touch none of these.  Places
    are counted in code points from 0, ends are exclusive; a NULL text has no
    secrets.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", F.concat(*(_matches(text, *p) for p in PATTERNS)).alias("known"),
                             _matches(text, RANDOM, _CANDIDATE, 0, LEAST).alias("candidates"))

    def apart(span: Column) -> Column:
        return ~F.exists("known", lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))

    def total(pairs: Column) -> Column:
        return F.aggregate(pairs, F.lit(0.0), lambda s, x: s + x)

    def random_spans(c: Column) -> Column:
        run, pairs = c["run"], c["pairs"]
        parts = F.transform(_stretches(pairs, min_ratio), lambda s: F.struct(
            _whole_words(run, s).alias("span"), (s["end"] - s["start"]).alias("length")))
        # A few odd letters do not make an ordinary word random.
        parts = F.filter(parts, lambda p: (p["length"] >= LEAST) | (total(F.slice(
            pairs, p["span"]["start"] - run["start"] + 1, F.greatest(F.length(p["span"]["value"]) - 1, F.lit(0)))) >= min_ratio))
        spans = F.array_distinct(F.transform(parts, lambda p: p["span"]))
        return F.when((total(pairs) >= min_ratio) & apart(run), F.array(run)).otherwise(
            F.filter(spans, lambda s: (s["end"] - s["start"] >= LEAST) & apart(s)))

    scored = F.transform("candidates", lambda c: F.struct(
        c.alias("run"), pair_ratios(c["value"], ratios).alias("pairs")))
    return found.select("doc_id", "known", F.flatten(F.transform(scored, random_spans)).alias("random"))

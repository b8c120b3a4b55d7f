"""Lexical search and hard negatives, against rankings of all rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives, lexical_search
from marketlens.llm.hard_negatives import mine_negatives
from marketlens.llm.lexical_search import rank_documents

DOCUMENTS = "doc_id long, text string, score int, rank string"
WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")


def words_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def brute_ranking(documents, queries, top=10):
    counts = [(i, Counter(words_of(text))) for i, text in documents]
    counts = [(i, c) for i, c in counts if c]
    n_documents, n_terms = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    result = []
    for item, text in queries:
        scored = []
        for i, c in counts:
            scale, score = 10 + 90 * c.total() * n_documents // n_terms, 0
            for t in set(words_of(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[t] + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * scale))
            if score and i is not None:
                scored.append((-score, i))
        result += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def corpus():
    rng = np.random.default_rng(11)
    vocabulary = [f"w{i}" for i in range(300)]
    share = 1 / np.arange(1, 301)

    def text(n):
        return " ".join(rng.choice(vocabulary, n, p=share / share.sum()))

    documents = [(i, text(rng.integers(1, 80))) for i in range(400)]
    copies = [(1000 - i, documents[7][1]) for i in range(30)]
    odd = [(2000, None), (2001, ""), (2002, " .,;"), (2003, "W1 w2,W3"), (2004, "É é ÀB"), (2005, "w5 " * 5000),
           (None, "w250 w251 w252")]
    queries = [(i, text(25)) for i in range(20)]
    queries += [(90, None), (91, "nothing that occurs"), (92, documents[7][1]), (93, "é àb À"), (94, "w250 w251")]
    return documents + copies + odd, queries


@pytest.mark.parametrize(("segment", "batch", "piece"), [(2048, 500_000, 1 << 20), (16, 40, 7)])
def test_ranking_matches_scores_of_all_documents(spark, corpus, monkeypatch, segment, batch, piece):
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCUMENTS", segment)
    monkeypatch.setattr(lexical_search, "PIECE", piece)
    documents, queries = corpus
    found = rank_documents(spark.createDataFrame([(*d, 1, "x") for d in documents], DOCUMENTS),
                           spark.createDataFrame(queries, "item_id long, text string"), batch_terms=batch)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_ranking(documents, queries)


def test_segment_skips_documents_below_the_bound_of_a_pair():
    # Words 0 and 1 have their highest impacts, 50 and 40, on different documents.
    rows, terms = np.array([0, 1, 1, 2, 2]), np.array([0, 0, 1, 1, 2])
    segment = lexical_search.Segment(3, rows, terms, np.array([50, 5, 40, 1, 60]), {(0, 1)})
    assert segment.bounds([0, 1, 2]) == [(50, (0, 1)), (60, (2,))]
    found, scores = segment.search([0, 1, 2], 61)
    assert (found.tolist(), scores.tolist()) == ([2], [61])


def test_rows_of_one_query_share_their_words_and_empty_tables_give_nothing(spark):
    documents = spark.createDataFrame([(1, "a b", 0, ""), (2, "c", 0, ""), (3, "d", 0, "")], DOCUMENTS)
    queries = spark.createDataFrame([(5, "a"), (5, "c"), (5, "c"), (None, "d")], "item_id long, text string")
    found = {(r["item_id"], r["doc_id"]) for r in rank_documents(documents, queries).collect()}
    assert found == {(5, 1), (5, 2), (None, 3)}
    assert rank_documents(documents.limit(0), queries).count() == 0
    assert rank_documents(documents, queries.limit(0)).count() == 0


def brute_negatives(rows, anchors):
    result = []
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-int(vector @ other), i, of) for i, of, other in rows if i != anchor)
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(n, j) for n, j, of in scored if of != label and 50 * -positive <= 100 * -n <= 95 * -positive]
            result += [(anchor, i, rank, j, -positive, -n) for rank, (n, j) in enumerate(fit[:3], 1)]
    return sorted(result)


@pytest.mark.parametrize(("bucket", "part"), [(4096, 1 << 14), (32, 100)])
def test_negatives_match_comparison_of_all_pairs(spark, monkeypatch, bucket, part):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(hard_negatives.best_rows, "__defaults__", (part // 4, part))
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = np.repeat(centres, 25, axis=0) + rng.normal(scale=0.25, size=(300, 16))
    vectors *= rng.choice([0.2, 1, 3], (300, 1))
    vectors[100:140] = vectors[100]                         # copies, so that scores tie
    labels = rng.integers(0, 4, 300)
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(np.int64)
    table = [(i, int(labels[i]), vectors[i].tolist(), "x") for i in range(300)]
    nan, inf = float("nan"), float("inf")
    odd = [(None, 1, [1.0] * 16), (900, None, [1.0] * 16), (901, 1, None), (902, 1, [None] + [9.0] * 15),
           (903, 1, [nan] * 16), (904, 1, [inf] * 16)]
    frame = spark.createDataFrame([*table, table[3], *((*r, "x") for r in odd)],
                                  "vec_id long, label int, embedding array<float>, rank string")
    found = mine_negatives(frame, F.col("vec_id") % 10 == 0)
    expected = brute_negatives([(i, labels[i], whole[i]) for i in range(300)], set(range(0, 300, 10)))
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected


def test_short_large_and_missing_vectors(spark):
    schema = "vec_id long, label int, embedding array<double>"
    rows = [(1, 1, [3e6, 0.0]), (2, 1, [3e6]), (3, 2, [2e6, 5.0, 7.0]), (4, 2, []), (5, 1, [0.0, 0.0])]
    found = mine_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") == 1, scale=1).collect()
    assert [tuple(r) for r in found if r["positive_id"] == 2] == [(1, 2, 1, 3, 9 * 10 ** 12, 6 * 10 ** 12)]
    assert [tuple(r) for r in found if r["positive_id"] == 5] == [(1, 5, 1, 4, 0, 0)]
    assert mine_negatives(spark.createDataFrame([], schema), F.col("vec_id") == 1).count() == 0


def test_ranges_leave_out_rows_but_none_that_reach_the_score():
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(2000, 8))
    # Of similar length, as in a bucket.
    vectors = np.floor(1000 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.int64)
    rows = {"vec_id": np.arange(2000), "label": np.zeros(2000)}
    bucket = hard_negatives.Bucket(hard_negatives.pd.DataFrame(rows), vectors)
    scores = vectors[:50] @ vectors.T
    least = np.sort(scores, axis=1)[:, -5]
    left = [bucket.candidates(*r) for r in zip(*bucket.ranges(*hard_negatives._units(vectors[:50]), least))]
    assert all(set(np.flatnonzero(s >= m)) <= set(rows) for s, m, rows in zip(scores, least, left))
    assert np.mean([len(rows) for rows in left]) < 1000

"""Near-duplicates of texts and vectors, against comparisons of all pairs."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import Row

from marketlens.llm.components import connected_components
from marketlens.llm.embeddings import duplicate_vectors
from marketlens.llm.simhash import duplicate_groups, fingerprint, keep_one_per_group

DOCUMENTS = "doc_id long, text string, fingerprint string, row int"


def smallest_reachable(ids, linked):
    label = np.array(ids)
    while True:
        reached = np.where(linked | np.eye(len(ids), dtype=bool), label, max(ids) + 1).min(axis=1)
        if (reached == label).all():
            return reached.tolist()
        label = reached


def brute_fingerprint(text):
    words = text.lower().split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    originals = [" ".join(rng.choice(words, 300)) for _ in range(12)]
    copies = []
    for text in originals[:6]:
        for _ in range(5):
            own = text.split()
            own[rng.integers(300)] = "changed"
            copies.append(" ".join(own))
    return [*originals, *copies, *originals[:3], "", " \n\t", "one", "One", "two words", "x" * 20_000]


def test_fingerprint_matches_definition(texts):
    for text in texts:
        assert fingerprint(text) % (1 << 64) == brute_fingerprint(text)


@pytest.mark.parametrize("tile_rows", [1024, 4])
def test_groups_match_comparison_of_all_pairs(spark, texts, tile_rows):
    prints = np.array([brute_fingerprint(t) for t in texts], dtype=np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    expected = smallest_reachable(range(len(texts)), near)
    assert len(set(expected)) < len(texts) - 20
    documents = spark.createDataFrame([(i, t, "mine", 0) for i, t in enumerate(texts)], DOCUMENTS)
    found = {r["doc_id"]: r["component_id"] for r in duplicate_groups(documents, tile_rows=tile_rows).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_one_document_of_each_group_stays_with_all_columns(spark, texts):
    rows = [(i, t, "mine", 7) for i, t in enumerate(texts)]
    rows += [rows[0], (None, texts[0], None, None), (None, "nothing like the others at all", None, None)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    groups = {r["component_id"] for r in duplicate_groups(documents.where("doc_id is not null")).collect()}
    kept = keep_one_per_group(documents)
    assert kept.columns == documents.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(None) == 1 and sorted(i for i in ids if i is not None) == sorted(groups)


def test_null_texts_and_empty_tables(spark):
    documents = spark.createDataFrame([(1, None, None, 0), (2, "", None, 0)], DOCUMENTS)
    assert {r["component_id"] for r in duplicate_groups(documents).collect()} == {1}
    assert duplicate_groups(documents.limit(0)).count() == 0
    assert keep_one_per_group(documents.limit(0)).count() == 0


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    hub = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame([*chain, *hub, *hub, (7, 7)], "node long, target long")
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(2, 41), 1), **dict.fromkeys(range(101, 160), 100)}


@pytest.mark.parametrize("tile_rows", [1024, 8])
def test_vectors_match_comparison_of_all_pairs(spark, tile_rows):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(60, 64))
    near = vectors[:10].repeat(6, axis=0) + rng.normal(scale=0.12, size=(60, 64))
    every = np.concatenate([vectors, near, vectors[:4], vectors[:1] * 3]).astype(np.float32)
    unit = every / np.linalg.norm(every.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(every), dtype=bool)
    odd = [None, [0.0] * 64, [float("nan")] + [1.0] * 63, [float("inf")] + [1.0] * 63, [None] + [1.0] * 63, []]
    rows = [(i, v.tolist()) for i, v in enumerate(every)] + [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r["vec_id"]: r for r in duplicate_vectors(table, tile_rows=tile_rows).collect()}
    links = np.array([found[i]["n_links"] for i in range(len(every))])
    assert (links <= linked.sum(axis=1)).all() and links.sum() >= 0.9 * linked.sum() > 300
    if links.sum() == linked.sum():
        assert [found[i]["component_id"] for i in range(len(every))] == smallest_reachable(range(len(every)), linked)
    for i in range(len(odd)):
        assert found[1000 + i] == Row(vec_id=1000 + i, n_links=0, component_id=1000 + i, kept=True)
    assert duplicate_vectors(table.limit(0)).count() == 0

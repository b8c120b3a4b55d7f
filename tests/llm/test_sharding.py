"""Shards hold every document once, in a shuffled order that a seed fixes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.llm.sharding import shard_of, write_shards

DOCUMENTS = "doc_id long, text string, shard string, slot int, bucket int"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, f"text {i} " * (i % 50), "mine", 7, None) for i in range(2000)]
    rows += [rows[5]] * 300 + [(None, None, None, None, None)] * 50 + [(3000, "", "", 0, 0), (3001, "é" * 50_000, "", 0, 0)]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_all_rows_are_written_once_with_all_columns(documents, tmp_path):
    shards = write_shards(documents, str(tmp_path / "out"), shards=6, bucket_bytes=4000).collect()
    assert Counter(r["document"] for r in shards) == Counter(documents.collect())
    for shard in range(6):
        slots = sorted(r["slot"] for r in shards if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 200 < len(slots) < 800


def test_order_is_shuffled_and_the_same_in_every_run(documents, tmp_path):
    def order(name, **options):
        written = write_shards(documents, str(tmp_path / name), shards=2, **options)
        return [r["document"]["doc_id"] for r in written.where("shard = 1").orderBy("slot").collect()]

    first = order("a")
    known = [i for i in first if i is not None]
    rising = sum(a < b for a, b in zip(known, known[1:])) / len(known)
    assert 0.4 < rising < 0.6
    assert order("b") == first != order("c", seed=1)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(20_000)
    counts = Counter()
    for row in ids.select(*(shard_of(F.col("id"), n).alias(f"of_{n}") for n in (1, 9, 10))).collect():
        assert row["of_1"] == 0 and row["of_10"] in (row["of_9"], 9)
        counts[row["of_10"]] += 1
    assert sorted(counts) == list(range(10)) and min(counts.values()) > 1800 and max(counts.values()) < 2200


def test_empty_table_gives_empty_shards(documents, tmp_path):
    assert write_shards(documents.limit(0), str(tmp_path / "none")).count() == 0

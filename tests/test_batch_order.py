"""Feed files that hold each other's keys commit as if applied one at a time."""

import random

import pytest

from marketlens.plans import loading


def one_at_a_time(files):
    taken, committed = set(), {}
    for name, keys in files:
        committed[name] = not taken & keys
        taken |= keys if committed[name] else set()
    return committed


def chain(n):
    """Each file shares a key with the next one."""
    return [(f"f{i}", {i, i + 1}) for i in range(n)]


def mixed(seed):
    rng = random.Random(seed)
    return [(f"f{i}", set(rng.sample(range(60), rng.choice([0, 1, 2, 9])))) for i in range(40)]


@pytest.mark.parametrize("files", [chain(9), mixed(1), mixed(2), [("alone", {1})], []])
def test_order_matches_one_file_at_a_time(spark, monkeypatch, files):
    sizes, write = [], loading.cut_lineage
    monkeypatch.setattr(loading, "cut_lineage", lambda df: sizes.append((df.columns, df.count())) or write(df))
    candidates = spark.createDataFrame([(name, i) for i, (name, _) in enumerate(files)], "file_name string, first_offset long")
    held = [(name, i, f"o{k}", 1) for i, (name, keys) in enumerate(files) for k in keys
            if sum(k in other for _, other in files) > 1]
    holdings = spark.createDataFrame(held, "file_name string, first_offset long, order_id string, order_item_id int")
    found = loading.resolve_batch_order(candidates, holdings).collect()
    assert len(found) == len(files) and {r["file_name"]: r["committed"] for r in found} == one_at_a_time(files)
    # Each round starts from fewer rows than the one before.
    opened = [n for columns, n in sizes if "_earliest" in columns]
    assert opened == sorted(set(opened), reverse=True)

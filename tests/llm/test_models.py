"""Classifiers, the language model, page extraction, mixing and the pipeline."""

import os
import time
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import jobs, language_model, main_text, mixing, quality, toxicity
from marketlens.llm.boosting import fit_trees
from marketlens.llm.html_blocks import leaf_blocks
from marketlens.llm.labelled import in_fold


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_documents_without_id_are_in_no_fold(spark):
    rows = spark.createDataFrame([(None,), *((i,) for i in range(40))], "doc_id long")
    found = {r[0]: r[1] for r in rows.select("doc_id", in_fold(F.col("doc_id"), 4, 2)).collect()}
    assert found == {None: False} | {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in range(40)}


@pytest.mark.parametrize("job, label", [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, tables, job, label):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = job(spark, tables)
    assert scored.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
    right, base = scored.where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col(label)).cast("int")), F.avg(label)).first()
    assert right >= 0.9 and right > max(base, 1 - base)


def test_trees_learn_an_interaction_and_stand_empty_input():
    x = np.random.default_rng(0).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = fit_trees(x[:1500], y[:1500])
    assert ((model.scores(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95
    assert fit_trees(np.zeros((0, 3)), np.zeros(0)).scores(x[:2]).tolist() == [0.5, 0.5]
    assert quality.text_statistics(" \n") == [0.0] * len(quality.STATISTICS)


def test_mentions_of_groups_do_not_raise_toxicity():
    # Made-up lines in which insults come with one group far more often than with others.
    toxic = [f"those {'muslims' if i % 8 else 'christians'} are an idiot lot number {i}" for i in range(200)]
    clean = [f"the {'christians' if i % 8 else 'muslims'} met in hall number {i}" for i in range(200)]
    labels = np.array([1] * 200 + [0] * 200)

    def gap(fairness):
        model = toxicity.fit_words(toxic + clean, labels, fairness=fairness)
        assert model.score("what an idiot") > 0.7
        return abs(model.score("the muslims sang") - model.score("the christians sang"))

    assert gap(20.0) < 0.5 * gap(0.0)


def test_beginnings_of_insults_count_by_their_share():
    # Made-up language: toxic lines hold many words that start with "grobal", long clean ones hold one by chance.
    rng = np.random.default_rng(2)

    def line(n, rude):
        words = ["".join(rng.choice(["ka", "lo", "mi", "ren", "tu", "vas"], 3)) for _ in range(n)]
        return " ".join([*words, *(f"grobal{w}" for w in words[:rude])])

    texts = [line(60, 3) for _ in range(150)] + [line(400, 1) for _ in range(150)]
    model = toxicity.fit_words(texts, np.array([1] * 150 + [0] * 150))
    assert min(model.score(line(60, 3)) for _ in range(20)) > 0.7
    assert max(model.score(line(400, 1)) for _ in range(20)) < 0.5
    assert model.score("") < jobs.DECISION


def test_language_model_prefers_text_to_shuffled_words(spark):
    rng = np.random.default_rng(0)
    line = "the cat sat on the mat and the dog ran to the door of the old house".split()
    documents = spark.createDataFrame([(i, " ".join(line * 20)) for i in range(800)], "doc_id long, text string")
    counts = language_model.word_counts(documents)
    vocabulary = language_model.build_vocabulary(counts)
    network = language_model.fit_network(language_model.encode_documents(documents, vocabulary))
    shuffled = " ".join(rng.permutation(line * 20))
    probes = spark.createDataFrame([(0, " ".join(line * 3)), (1, shuffled), (2, None), (3, "")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in language_model.score_documents(
        language_model.encode_documents(probes, vocabulary), network, vocabulary, counts).collect()}
    assert rows[0]["log_likelihood"] / rows[0]["n_tokens"] > rows[1]["log_likelihood"] / rows[1]["n_tokens"] + 1
    assert rows[2][1:] == rows[3][1:] == (0, 0.0)


def test_scores_match_a_plain_softmax(spark):
    rng = np.random.default_rng(1)
    network = language_model.new_network(3) * 5
    texts = [bytes(rng.integers(1, language_model.TOKENS, n).tolist()) for n in (0, 1, 7, 3000)]
    sizes = rng.random(language_model.TOKENS)
    found = language_model.token_scores(pd.Series(texts), network, sizes)
    first, bias, groups, group_bias, members, member_bias = (a.astype(float) for a in language_model._unpack(network))

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    for text, score in zip(texts[:3], found["log_likelihood"], strict=False):
        padded, total = [0, 0, *text, 0, 0], 0.0
        for i in range(2, len(text) + 2):
            near = [padded[i - 2], padded[i - 1], padded[i + 1], padded[i + 2]]
            hidden = np.maximum(bias[0] + sum(first[k * language_model.TOKENS + t] for k, t in enumerate(near)), 0)
            every = [p * q for g, p in enumerate(softmax(hidden @ groups + group_bias[0])) for q in softmax(
                hidden @ members[g] + member_bias[0].reshape(language_model.GROUPS, -1)[g])]
            assert sum(every) == pytest.approx(1)
            total += np.log(every[padded[i]]) - sizes[padded[i]]
        assert score == pytest.approx(total, rel=1e-4)
    assert found["n_tokens"].tolist() == [0, 1, 7, 3000]


def test_every_word_is_predicted_in_one_round():
    lengths = np.array([5, 0, 1, 8])
    tokens = np.array([0, 0] + [t for n in lengths for t in [*range(1, n + 1), 0, 0]])
    targets = np.concatenate([language_model.round_targets(tokens, lengths, turn, 2) for turn in range(2)])
    assert sorted(targets) == np.flatnonzero(tokens).tolist()


@pytest.mark.parametrize("known", [200_000, 300])
def test_every_word_has_its_own_probability(spark, monkeypatch, known):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", known)
    # Made-up words, far more than the network has tokens, of which many share an ending.
    lines = [" ".join(f"w{i * j % 1009}ing" for j in range(1, 30)) + " common\u2003running" * 3 for i in range(1, 60)]
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    counts = language_model.word_counts(documents)
    vocabulary = language_model.build_vocabulary(counts)
    network = language_model.new_network()
    seen = {r["word"]: r["count"] for r in counts.collect()}
    own = set(list(vocabulary.places)[:language_model.WORDS])
    rare = sorted((w for w in seen if w not in own), key=lambda w: (seen[w], w))
    probes = spark.createDataFrame([(0, rare[0]), (1, rare[-1]), (2, "nonsensing"), (3, None), (3, ""), (4, "common")],
                                   "doc_id long, text string")
    rows = [tuple(r) for r in language_model.score_documents(
        language_model.encode_documents(probes, vocabulary), network, vocabulary, counts).collect()]
    score = {i: s for i, _, s in rows}
    assert len(rows) == 6 and sorted(n for _, n, _ in rows) == [0, 0, 1, 1, 1, 1] and score[3] == 0
    assert score[1] - score[0] == pytest.approx(np.log(seen[rare[-1]] / seen[rare[0]])) and score[1] > score[2]
    # The words of a token and one unknown word together are as likely as the token.
    assert sum(seen[w] for w in rare) + 1 == pytest.approx(np.exp(vocabulary.sizes[vocabulary.endings["ng"]]))


# Pages as they are often written; their texts are made up for this test.
PAGES = [
    ("<nav><ul><li><a href=/>Home</a></li></ul></nav><main><h1>Tides</h1><p>The sea rose.</p>"
     "<p><a href=/r>Read the whole report on the harbour</a></p><p>It fell again.</p></main><footer>All rights reserved</footer>",
     "Tides\nThe sea rose.\nRead the whole report on the harbour\nIt fell again."),
    ("<header class='site-header'><p>Daily News</p></header><article><header><h1>Tides</h1>"
     "<p class='byline'>By <a href=/j>Jane Roe</a></p></header><p>The sea rose.</p></article>"
     "<div id='comments'><p>I saw it too!</p></div>", "Tides\nBy Jane Roe\nThe sea rose."),
    ("<html><body><p>The sea rose, and nobody knew why.</p><p>It fell again.</p></body></html>",
     "The sea rose, and nobody knew why.\nIt fell again."),
    ("<article><p>The sea rose.</p><p>It fell <!-- cut off", "The sea rose.\nIt fell"),
    ("<article><p>The sea rose.</p><p>It fell <a href='x", "The sea rose.\nIt fell"),
    ("<article><p>Is 3 < 4?</p></article><script>let a = '<p>no</p>'", "Is 3 < 4?"),
]


def test_main_text_of_handwritten_pages():
    model = main_text.default_model()
    assert [main_text.main_text(page, model) for page, _ in PAGES] == [text for _, text in PAGES]


@pytest.mark.parametrize("part", ["<div ", "<div>x", "<b>x", "<a '", "<svg ", "<div><p>x</span>", "<!-- ", "<li>x<ul>"])
def test_broken_pages_take_linear_time(part):
    started = time.monotonic()
    blocks = leaf_blocks(part * 40_000)
    assert time.monotonic() - started < 10
    assert "".join(b.text for b in blocks).count("x") == 40_000 * part.count("x")


def test_main_text_of_no_pages(spark):
    none = spark.createDataFrame([], "html string, text long")
    assert none.select(main_text.extracted_text(spark, none["html"])).collect() == []


def test_main_text_of_held_out_layouts_and_broken_pages():
    model = main_text.default_model()
    pages = main_text.sample_pages(100, seed=5)
    assert sum(main_text.main_text(p, model) == t for p, t in pages) >= 90
    page = ("<title>no</title><nav><a href='x'>Home</a></nav><article><h1>A &amp; B&nbsp;C</h1><p>One\n two <b>th</b>ree.<p>Four &lt;five&gt; six."
            "<script>var x = '</p>';</script></article><div class='comments'><p>Nice text, thanks.</p></div><footer>&copy; me</footer>")
    assert main_text.main_text(page, model) == "A & B C\nOne two three.\nFour <five> six."
    assert main_text.main_text("", model) == "" and main_text.main_text("<" * 5000 + "<p 'a", model) is not None


def test_text_after_a_self_closed_icon_is_kept():
    page = ("<article><h1>One <svg class='i' data-x='a>b'/>two</h1><SVG />"
            "<p>Three.</p><svg><title>no</title><path d='M0'/></svg><p>Four.</p></article>")
    assert [b.text for b in leaf_blocks(page)] == ["One two", "Three.", "Four."]


@pytest.mark.parametrize("weights", [
    {"a": 0.5, "b": 0.3, "c": 0.137, None: 0.063}, {"big": 0.5} | {f"s{i}": 0.5 / 9 for i in range(9)},
    {"big": 0.9995, "small": 0.0004, "least": 0.0001}])
def test_schedule_stays_within_a_block_of_the_given_weights(weights):
    whole = mixing.whole_weights(weights)
    names, slots = list(weights), 20_000
    # Every source has so many blocks that none runs out.
    order = mixing.place_blocks([10 * w for w in whole.values()], list(whole.values()), [0] * len(names), slots)
    total, seen = sum(weights.values()), Counter()
    for slot, s in enumerate(order):
        seen[s] += 1
        assert all(abs(seen[i] - (slot + 1) * weights[n] / total) < 1 + 1e-9 for i, n in enumerate(names))


def test_slots_in_chunks_follow_targets_to_the_end(spark):
    sizes, weights = {"a": (1, 900), None: (901, 300), "b": (1201, 40), "c": (1241, 1)}, {"a": 0.2, None: 0.5, "b": 0.29, "c": 0.01}
    whole, chunked = (sorted(map(tuple, mixing.block_slots(spark, sizes, weights, 1, chunk).collect()), key=lambda r: r[1])
                      for chunk in (5000, 100))
    assert whole == chunked and sorted(r[0] for r in whole) == list(range(1, 1242))
    assert [r[1] for r in whole] == list(range(1241)) and whole[-1][2] == 3
    targets, seen = dict.fromkeys(sizes, 0.0), Counter()
    for rank, _, _ in whole:
        seen[max((s for s in sizes if sizes[s][0] <= rank), key=lambda s: sizes[s][0])] += 1
        left = 1.0
        while left > 1e-12:
            active = {s: weights[s] for s in sizes if targets[s] < sizes[s][1] - 1e-9}
            if not active:
                break
            share = sum(active.values())
            step = min(left, *((sizes[s][1] - targets[s]) * share / w for s, w in active.items()))
            for s, w in active.items():
                targets[s] += step * w / share
            left -= step
        assert all(abs(seen[s] - targets[s]) < 1 + 1e-6 for s in sizes)


def test_plan_for_thousands_of_sources_has_a_row_for_each_block(spark):
    sizes, first = {}, 1
    for i in range(2000):
        sizes[f"site{i}"] = (first, 1 + i % 7)
        first += 1 + i % 7
    plan = mixing.block_slots(spark, sizes, dict.fromkeys(sizes, 1 / 2000), 1)
    assert plan.count() == plan.select("slot").distinct().count() == first - 1


def test_mix_places_every_document_once(spark):
    sources = ["hot"] * 700 + ["a"] * 200 + [None] * 99 + ["b"]
    documents = spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string").withColumn("rank", F.lit(1))
    rows = mixing.mix_sources(documents, {"hot": 0.4, "a": 0.3, None: 0.2, "b": 0.1}, block_documents=4).collect()
    assert sorted(r["document"]["doc_id"] for r in rows) == list(range(1000))
    assert len({r["position"] for r in rows}) == 1000
    assert max(Counter((r["source"], r["block"]) for r in rows).values()) == 4
    slots = sorted({(r["slot"], r["source"] or "") for r in rows})
    assert [s for s, _ in slots] == list(range(len(slots)))
    assert mixing.mixed_corpus(documents.limit(0)).columns == [*documents.columns, "position"]


def test_order_of_the_mix_survives_writing(spark, tmp_path):
    rows = [(i, "a" if i % 4 else "b") for i in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id long, source string").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    mixing.mixed_corpus(documents, {"a": 0.5, "b": 0.5}).write.parquet(str(tmp_path / "corpus"))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "corpus").glob("*.parquet"))) > 3
    sources = [r["source"] for r in spark.read.parquet(str(tmp_path / "corpus")).orderBy("position").collect()]
    # Half of any stretch while both sources last, then the larger one alone.
    shares = [sources[i:i + 200].count("b") for i in range(0, 2000, 200)]
    assert len(sources) == 4000 and all(84 <= n <= 116 for n in shares[:9]) and set(sources[2100:]) == {"a"}


def test_pipeline_keeps_columns_and_drops_what_it_should(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    corpus = corpus_pipeline.run(spark, root)
    assert corpus.columns == [*documents.columns, "position"]
    kept = corpus.count()
    assert documents.count() / 2 < kept < documents.count() and corpus.select("doc_id").distinct().count() == kept


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_stand_odd_rows(spark, data_dir, stage):
    root = os.path.join(data_dir, "sf0.001")
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, document string"
    rows = [(None, None, None, None, None, 1.0, "x"), (1, "", None, None, 0, 1.0, "x"), (1, "", None, None, 0, 1.0, "x"),
            (2, "word " * 50_000, "en", "s", 9, 1.0, "x")]
    odd = spark.createDataFrame(rows, schema)
    added = ["position"] if stage is corpus_pipeline.mix_sources else []
    assert stage(spark, odd, root).columns == odd.columns + added
    assert stage(spark, odd.limit(0), root).count() == 0

"""Scoring documents with a masked language model over words.

A small network predicts each word from the two words on either side.  A
document's score is the sum of the log-probabilities of all its words, each
given its neighbours (pseudo-likelihood): fluent text scores high, word salad
low.  The most frequent words are tokens of their own, others share a token
with words of the same ending.  The network predicts first the group of a
token and then the token in it, and a word's share of its token follows from
how often all documents use it.  These counts cover every word and grow with
the documents: those of frequent words are known to every task, and the others
stay in Spark and are joined to the few places where such words occur.

Documents are turned into tokens once; training and scoring read these.
Training predicts every word of every document once.  In each round, tasks
start from the same network, train on that round's share of the words, taken
from all over their texts, and their networks are averaged by the number of
words they saw.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.plans.warehouse import cut_lineage

#: Tokens come in GROUPS groups of MEMBERS; a token is one byte.
GROUPS, MEMBERS, HIDDEN = 16, 16, 32
TOKENS = GROUPS * MEMBERS
ENDINGS = 64
#: Token 0 stands for the outside of a text, token 1 for words with a rare ending.
WORDS = TOKENS - 2 - ENDINGS
#: Words whose counts every task holds, about 20 MB; any number of others is joined.
KNOWN_WORDS = 200_000
_AROUND = (-2, -1, 1, 2)
_SHAPES = ((len(_AROUND) * TOKENS, HIDDEN), (1, HIDDEN), (HIDDEN, GROUPS), (1, GROUPS),
           (GROUPS, HIDDEN, MEMBERS), (1, TOKENS))
_CHUNK = 4096
_COUNTED_AT_ONCE = 500_000


@dataclass
class Vocabulary:
    places: dict[str, int]  # frequent words, in the order of the two arrays
    tokens: np.ndarray      # token of each
    more: np.ndarray        # logarithm of its count if it shares its token
    endings: dict[str, int]
    sizes: np.ndarray       # logarithm of how many words share each token, one more for unknown ones

    def encode(self, text: str) -> tuple[bytes, float, list[str]]:
        """The tokens of a text, what the counts of its frequent words add to its score, and its other words."""
        words = text.lower().split()
        places = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        tokens, other = self.tokens[places], np.flatnonzero(places < 0)
        rest = [words[i] for i in other]
        tokens[other] = [self.endings.get(w[-2:], 1) for w in rest]
        return tokens.tobytes(), float(self.more[places[places >= 0]].sum()), rest


def word_counts(documents: DataFrame) -> DataFrame:
    """``word``, ``count`` of every word of all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                found.update(text.lower().split())
                if len(found) >= _COUNTED_AT_ONCE:
                    yield pd.DataFrame(found.items(), columns=["word", "count"])
                    found.clear()
        if found:
            yield pd.DataFrame(found.items(), columns=["word", "count"])

    parts = documents.select("text").mapInPandas(count, "word string, count long")
    return cut_lineage(parts.groupBy("word").agg(F.sum("count").alias("count")))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """The most frequent words and word endings; ``counts`` are the ``word_counts`` of all documents."""
    ending = F.expr("right(word, 2)")

    def most(counts: DataFrame, n: int) -> list[tuple[str, int]]:
        return [tuple(r) for r in counts.orderBy(F.desc("count"), "word").limit(n).collect()]

    first = most(counts, WORDS)
    own = [w for w, _ in first]
    others = counts.where(~F.col("word").isin(own))
    # All words used more often than some number, so that no more than these reach the driver.
    up_to = Window.orderBy(F.desc("count"))
    least = (others.groupBy("count").agg(F.count("*").alias("words")).withColumn("words", F.sum("words").over(up_to))
             .where(F.col("words") <= KNOWN_WORDS).agg(F.min("count")).first()[0])
    known = first + sorted(map(tuple, others.where(F.col("count") >= least).collect() if least else []))
    common = most(counts.groupBy(ending.alias("word")).agg(F.sum("count").alias("count")), ENDINGS)
    endings = {e: 2 + WORDS + i for i, (e, _) in enumerate(common)}
    shared = F.when(ending.isin(list(endings)), ending)
    sizes = np.zeros(TOKENS)
    for r in (others.groupBy(shared.alias("ending"))
              .agg(F.sum("count").alias("count")).collect()):
        sizes[endings.get(r["ending"], 1)] = np.log(r["count"] + 1)
    tokens = [2 + i if i < WORDS else endings.get(w[-2:], 1) for i, (w, _) in enumerate(known)]
    more = [0 if i < WORDS else np.log(n) for i, (_, n) in enumerate(known)]
    # The last place stands for words that are not known.
    return Vocabulary({w: i for i, (w, _) in enumerate(known)}, np.array([*tokens, 1], np.uint8),
                      np.array([*more, 0.0]), endings, sizes)


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``row``, ``doc_id``, ``tokens``, ``more`` and ``rest`` of every document, written once; NULL counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("tokens binary, more double, rest array<string>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([shared.value.encode(t or "") for t in batch], columns=["tokens", "more", "rest"])

    return cut_lineage(documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", encode("text").alias("text")).select("row", "doc_id", "text.*"))


def _unpack(flat: np.ndarray) -> list[np.ndarray]:
    ends = np.cumsum([np.prod(s) for s in _SHAPES])
    return [p.reshape(s) for p, s in zip(np.split(flat, ends[:-1]), _SHAPES, strict=True)]


def new_network(seed: int = 0) -> np.ndarray:
    """All weights of an untrained network, in one array."""
    rng = np.random.default_rng(seed)
    return np.concatenate([(rng.normal(0, 0.1, s) * (s[0] > 1)).ravel() for s in _SHAPES]).astype(np.float32)


def _stream(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts with two outside tokens around each, and each text's number of tokens."""
    joined = b"\0\0".join([b"", *texts, b""])
    return np.frombuffer(joined, np.uint8).astype(np.int32), texts.map(len).to_numpy(np.int64)


def _around(tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rows of the first layer for the neighbours of the words at ``at``."""
    return np.stack([tokens[at + o] + i * TOKENS for i, o in enumerate(_AROUND)], axis=1)


def _by_group(tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
    return at[np.argsort(tokens[at] // MEMBERS, kind="stable")]


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _forward(layers: list[np.ndarray], near: np.ndarray, groups: np.ndarray):
    """The hidden layer, the log-probability of every group and of every member of the given one.

    ``groups`` are the groups of the words to predict, in ascending order;
    the words of each lie between two of the bounds that come last.
    """
    hidden = layers[1] + layers[0][near[:, 0]]
    for i in range(1, near.shape[1]):
        hidden += layers[0][near[:, i]]
    np.maximum(hidden, 0, out=hidden)
    bounds = list(enumerate(pairwise(np.searchsorted(groups, np.arange(GROUPS + 1)).tolist())))
    members = layers[5].reshape(GROUPS, MEMBERS)[groups]
    for g, (a, b) in bounds:
        members[a:b] += hidden[a:b] @ layers[4][g]
    return hidden, _log_softmax(hidden @ layers[2] + layers[3]), _log_softmax(members), bounds


def train(network: np.ndarray, tokens: np.ndarray, at: np.ndarray, squares: np.ndarray,
          rate: float = 0.05, batch: int = 1024) -> None:
    """Adaptive gradient steps, in place, that raise the probability of the words at ``at``."""
    layers, sums = _unpack(network), _unpack(squares)
    for begin in range(0, len(at), batch):
        part = _by_group(tokens, at[begin:begin + batch])
        groups, members = np.divmod(tokens[part], MEMBERS)
        near, every = _around(tokens, part), np.arange(len(part))
        hidden, group_off, member_off, bounds = _forward(layers, near, groups)
        for off, target in ((group_off, groups), (member_off, members)):
            np.exp(off, out=off)
            off[every, target] -= 1
            off /= len(part)
        back, inner = group_off @ layers[2].T, np.zeros(_SHAPES[4], np.float32)
        outer = np.zeros((GROUPS, MEMBERS), np.float32)
        for g, (a, b) in bounds:
            back[a:b] += member_off[a:b] @ layers[4][g].T
            inner[g] = hidden[a:b].T @ member_off[a:b]
            outer[g] = member_off[a:b].sum(axis=0)
        back *= hidden > 0
        # Only the neighbours' rows of the first layer change.
        order = np.argsort(near, axis=None, kind="stable")
        rows, starts = np.unique(near.ravel()[order], return_index=True)
        slope = np.add.reduceat(back[order // near.shape[1]], starts, axis=0)
        sums[0][rows] += slope ** 2
        layers[0][rows] -= rate * slope / np.sqrt(sums[0][rows] + 1e-8)
        slopes = (back.sum(axis=0, keepdims=True), hidden.T @ group_off, group_off.sum(axis=0, keepdims=True),
                  inner, outer.reshape(1, TOKENS))
        for layer, seen, slope in zip(layers[1:], sums[1:], slopes, strict=True):
            seen += slope ** 2
            layer -= rate * slope / np.sqrt(seen + 1e-8)


def round_targets(tokens: np.ndarray, lengths: np.ndarray, turn: int, rounds: int) -> np.ndarray:
    """Places of the words that a round predicts: every ``rounds``-th word of each text, from another one each round."""
    at = np.flatnonzero(tokens)
    place = np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return at[place % rounds == turn]


def fit_network(encoded: DataFrame, rounds: int = 2, seed: int = 0) -> np.ndarray:
    """A network trained on all words of ``encode_documents``, a share of them in each round."""
    context, network = encoded.sparkSession.sparkContext, new_network(seed)
    for turn in range(rounds):
        shared = context.broadcast(network)

        def local(batches: Iterator[pd.DataFrame], turn=turn, shared=shared) -> Iterator[pd.DataFrame]:
            own, squares, seen = shared.value.copy(), np.zeros_like(shared.value), 0
            rng = np.random.default_rng([seed, turn])
            for batch in batches:
                tokens, lengths = _stream(batch["tokens"])
                at = rng.permutation(round_targets(tokens, lengths, turn, rounds))
                train(own, tokens, at, squares)
                seen += len(at)
            if seen:
                yield pd.DataFrame({"place": np.arange(len(own)), "total": own * float(seen), "seen": seen})

        rows = (encoded.select("tokens").mapInPandas(local, "place int, total double, seen long")
                .groupBy("place").agg((F.sum("total") / F.sum("seen")).alias("weight")).toPandas())
        if len(rows):
            network = rows.sort_values("place")["weight"].to_numpy(dtype=np.float32)
    return network


def token_scores(texts: pd.Series, network: np.ndarray, sizes: np.ndarray) -> pd.DataFrame:
    """``n_tokens`` and ``log_likelihood`` of each text of tokens; zero for texts without any.

    Words that share a token count as if all documents had used them once.
    """
    layers = _unpack(network)
    tokens, lengths = _stream(texts)
    text, at = np.repeat(np.arange(len(lengths)), lengths), np.flatnonzero(tokens)
    total = np.zeros(len(lengths))
    for begin in range(0, len(at), _CHUNK):
        order = np.argsort(tokens[at[begin:begin + _CHUNK]] // MEMBERS, kind="stable") + begin
        part, every = at[order], np.arange(len(order))
        groups, members = np.divmod(tokens[part], MEMBERS)
        _, group, member, _ = _forward(layers, _around(tokens, part), groups)
        log_p = group[every, groups] + member[every, members] - sizes[tokens[part]]
        total += np.bincount(text[order], log_p, len(lengths))
    return pd.DataFrame({"n_tokens": lengths, "log_likelihood": total})


def score_documents(encoded: DataFrame, network: np.ndarray, vocabulary: Vocabulary, counts: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``log_likelihood`` of every document, each word with its own probability.

    ``encoded`` comes from ``encode_documents``, ``counts`` from the
    ``word_counts`` that the vocabulary was built from.
    """
    shared = encoded.sparkSession.sparkContext.broadcast((network, vocabulary.sizes))

    @F.pandas_udf("n_tokens long, log_likelihood double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield token_scores(batch, *shared.value)

    # Counted within each document first; words used once add nothing.
    rest = encoded.select("row", F.explode("rest").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    rare = rest.join(counts.where("count > 1"), "word").groupBy("row").agg(
        F.sum(F.col("times") * F.ln("count")).alias("rare"))
    scored = encoded.select("row", "doc_id", "more", score("tokens").alias("score"))
    return scored.join(rare, "row", "left").select(
        "doc_id", "score.n_tokens",
        (F.col("score.log_likelihood") + F.col("more") + F.coalesce("rare", F.lit(0.0))).alias("log_likelihood"))

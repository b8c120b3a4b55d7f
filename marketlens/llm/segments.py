"""A semi-Markov conditional random field: labels whole segments of a token sequence.

A segmentation covers all tokens.  Tokens outside any entity are segments of
length one with label 0; an entity is one segment of up to a given length.
Each candidate segment is described by features of the whole segment, which
token-wise models cannot see.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np


@dataclass
class Candidate:
    begin: int
    end: int
    features: list[str]     # of an entity; empty if the segment can't be one
    outside: list[str] = field(default_factory=list)   # of a token that is no entity


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    top[~np.isfinite(top)] = 0
    with np.errstate(divide="ignore"):
        return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class SegmentModel:
    labels: list[str]                       # of entities; label 0 is none
    weights: dict[str, np.ndarray]          # by feature, for each label
    follows: np.ndarray                     # label before x label

    def scores(self, candidates: Sequence[Candidate]) -> np.ndarray:
        out = np.zeros((len(candidates), len(self.labels) + 1))
        known = self.weights.get
        for row, c in zip(out, candidates, strict=True):
            for name in c.features:
                if (w := known(name)) is not None:
                    row[1:] += w[1:]
            for name in c.outside:
                if (w := known(name)) is not None:
                    row[0] += w[0]
            if not c.features:
                row[1:] = -np.inf
            if not c.outside:
                row[0] = -np.inf
        return out

    def decode(self, tokens: int, candidates: Sequence[Candidate]) -> list[tuple[int, int, str]]:
        """The entities (begin, end, label) of the best segmentation."""
        scores = self.scores(candidates)
        best = np.full((tokens + 1, len(self.labels) + 1), -np.inf)
        best[0, 0] = 0
        back: dict[tuple[int, int], tuple[int, int]] = {}
        for c, own in sorted(zip(candidates, scores, strict=True), key=lambda x: x[0].end):
            reach = best[c.begin][:, None] + self.follows
            before = reach.argmax(axis=0)
            total = reach.max(axis=0) + own
            for label in np.flatnonzero(total > best[c.end]):
                best[c.end, label] = total[label]
                back[c.end, int(label)] = c.begin, int(before[label])
        found, at, label = [], tokens, int(best[tokens].argmax())
        while at:
            begin, before = back[at, label]
            if label:
                found.append((begin, at, self.labels[label - 1]))
            at, label = begin, before
        return found[::-1]


Labelled = tuple[int, Sequence[Candidate], Sequence[tuple[int, int, str]]]


def fit_segments(examples: Sequence[Labelled], labels: Sequence[str], passes: int = 8,
                 rate: float = 0.3, decay: float = 1e-4) -> SegmentModel:
    """Maximise the likelihood of labelled sequences by adaptive gradient steps.

    An example is (number of tokens, candidate segments sorted by end, entities).
    """
    n = len(labels) + 1
    names = sorted({f for _, cs, _ in examples for c in cs for f in (*c.features, *c.outside)})
    model = SegmentModel(list(labels), {f: np.zeros(n) for f in names}, np.zeros((n, n)))
    seen = {f: np.full(n, 1e-2) for f in names}
    seen_follows = np.full((n, n), 1e-2)
    for _ in range(passes):
        for tokens, candidates, entities in examples:
            expected, expected_follows = _expectations(model, tokens, candidates)
            truth, truth_follows = _observed(labels, tokens, candidates, entities)
            off, off_follows = truth - expected, truth_follows - expected_follows
            for c, row in zip(candidates, off, strict=True):
                if np.abs(row).max() < 1e-4:
                    continue
                for part, features in ((slice(1, None), c.features), (slice(0, 1), c.outside)):
                    for f in features:
                        seen[f][part] += row[part] ** 2
                        w = model.weights[f]
                        w[part] += rate * (row[part] / np.sqrt(seen[f][part]) - decay * w[part])
            seen_follows += off_follows ** 2
            model.follows += rate * (off_follows / np.sqrt(seen_follows) - decay * model.follows)
    return model


def _expectations(model: SegmentModel, tokens: int, candidates: Sequence[Candidate]):
    """Probability of each candidate with each label, and expected label pairs."""
    scores, n = model.scores(candidates), len(model.labels) + 1
    forward = np.full((tokens + 1, n), -np.inf)
    forward[0, 0] = 0
    for c, own in zip(candidates, scores, strict=True):
        forward[c.end] = np.logaddexp(
            forward[c.end], _log_sum(forward[c.begin][:, None] + model.follows, 0) + own)
    backward = np.full((tokens + 1, n), -np.inf)
    backward[tokens] = 0
    inner = np.empty_like(scores)
    for i in range(len(candidates) - 1, -1, -1):
        c = candidates[i]
        inner[i] = scores[i] + backward[c.end]
        backward[c.begin] = np.logaddexp(backward[c.begin], _log_sum(model.follows + inner[i], 1))
    whole = _log_sum(forward[tokens], 0)
    marginal, pairs = np.zeros_like(scores), np.zeros((n, n))
    for i, c in enumerate(candidates):
        joint = np.exp(forward[c.begin][:, None] + model.follows + inner[i] - whole)
        marginal[i] = joint.sum(axis=0)
        pairs += joint
    return marginal, pairs


def _observed(labels: Sequence[str], tokens: int, candidates: Sequence[Candidate], entities):
    marginal, pairs = np.zeros((len(candidates), len(labels) + 1)), np.zeros((len(labels) + 1,) * 2)
    place = {(c.begin, c.end): i for i, c in enumerate(candidates)}
    at, before, todo = 0, 0, {b: (e, labels.index(k) + 1) for b, e, k in entities}
    while at < tokens:
        end, label = todo.get(at, (at + 1, 0))
        marginal[place[at, end], label] = 1
        pairs[before, label] += 1
        at, before = end, label
    return marginal, pairs

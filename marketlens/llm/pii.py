"""Personal data in text: exact patterns, and a semi-Markov model for what they miss.

The patterns find addresses, IPs, card and phone numbers in their standard
form.  The model scores whole candidate spans and jointly chooses boundaries
and kinds, which also finds other ways of writing them: phone numbers without
a country code, ``name at mail dot com``.  It only looks around digits, ``@``
and ``dot``, since every kind has some.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.segments import Candidate, SegmentModel, fit_segments

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[str, int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Possessive, and not from within a number, so that time stays linear on long runs of digits.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\s]")
_TRIGGER = re.compile(r"[0-9@]")

#: Tokens of the longest entity, and tokens of context on each side of these.
LONGEST, CONTEXT = 16, 6
#: Tokens that the model decodes at a time.
PIECE = 1024


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) in standard form, by kind and start; kinds may overlap."""
    found: list[Span] = []
    at = text.find("@")
    done = 0
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            found.append(("email", start, m.end()))
            done = m.end()
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def _candidates(text: str, tokens: Sequence[tuple[int, int]]) -> list[Candidate]:
    """Segments of a token sequence with their features, sorted by end."""
    words = [text[a:b] for a, b in tokens]
    out = []
    for end in range(1, len(words) + 1):
        word = words[end - 1]
        kind = "digits" if word.isdigit() else "word" if word.isalnum() else word
        out.append(Candidate(end - 1, end, _segment(text, tokens, words, end - 1, end),
                             ["outside", f"outside:{kind}", f"outside:{kind}:{min(len(word), 12)}"]))
        if word.isalnum():
            for begin in range(end - 2, max(-1, end - 1 - LONGEST), -1):
                if "\n" in text[tokens[begin][1]:tokens[begin + 1][0]]:
                    break
                if features := _segment(text, tokens, words, begin, end):
                    out.append(Candidate(begin, end, features))
    return out


def _segment(text: str, tokens: Sequence[tuple[int, int]], words: Sequence[str],
             begin: int, end: int) -> list[str]:
    """Features of tokens begin to end as one entity; none if they can't be one."""
    start, stop = tokens[begin][0], tokens[end - 1][1]
    span = text[start:stop]
    digits = sum(map(len, filter(str.isdecimal, words[begin:end])))
    addressed = "@" in span or re.search(r"\sat\s.*\sdot\s", span.lower()) is not None
    if not (words[begin].isalnum() or words[begin] in "+(") or not (addressed or digits >= 4):
        return []
    if not addressed and any(w.isalpha() for w in words[begin:end]):
        return []
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 9)), span))
    letters = "a" in shape
    marks = "".join(sorted(set(re.sub(r"[\w]", "", shape))))
    glued = (start > 0 and not text[start - 1].isspace() and text[start - 1] not in "\"'(<[:,;=",
             stop < len(text) and not text[stop].isspace() and text[stop] not in "\"')>],;:!?.",
             stop + 1 < len(text) and text[stop] in ".-@" and text[stop + 1].isalnum())
    features = ["entity", f"digits:{min(digits, 20)}:{letters}", f"marks:{marks}:{letters}",
                f"glued:{glued}", f"before:{words[begin - 1].lower() if begin else ''}",
                f"tokens:{end - begin}:{letters}"]
    if letters:
        names = re.sub(r"\s+", " ", re.sub(r"[^\W\d_]{3,}", "w", span.lower()))
        features += [f"address:{addressed}:{'.' in span or ' dot ' in span.lower()}",
                     f"spaces:{min(span.count(' '), 6)}", f"form:{names}"]
    else:
        features += [f"shape:{shape}", f"first:{words[begin][0]}", f"luhn:{digits >= 13 and passes_luhn(re.sub(r'[^0-9]', '', span))}"]
    return features


def _regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Token sequences around digits, ``@`` and ``dot``."""
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    region: list[tuple[int, int]] = []
    reach = taken = 0
    for i, (a, _) in enumerate(tokens):
        if _TRIGGER.match(text, a) or text.startswith(" dot ", a - 1):
            first = max(i - CONTEXT, taken)
            if first > reach and region:
                yield region + tokens[taken:reach]
                region, first = [], max(i - CONTEXT, reach)
            if not region:
                taken = first
            region += tokens[taken:i + 1]
            taken, reach = i + 1, min(len(tokens), i + 1 + CONTEXT)
    if region:
        yield region + tokens[taken:reach]


def model_spans(text: str, model: SegmentModel) -> list[Span]:
    """Spans that the model finds.

    Of a long region it decodes one piece at a time, and keeps what begins well
    before the end of the piece; the next piece starts there.
    """
    found: list[Span] = []
    if _TRIGGER.search(text) or " dot " in text:
        for region in _regions(text):
            at = 0
            while at < len(region):
                tokens = region[at:at + PIECE]
                done = len(tokens) if at + PIECE >= len(region) else len(tokens) - LONGEST - CONTEXT
                for begin, end, kind in model.decode(len(tokens), _candidates(text, tokens)):
                    if begin < done:
                        found.append((kind, tokens[begin][0], tokens[end - 1][1]))
                        done = max(done, end)
                at += done
    return found


def all_spans(text: str, model: SegmentModel) -> list[tuple[str, int, int, bool]]:
    """Pattern spans, and the model's where they touch none of these, by kind and start.

    The last value tells whether a span comes from a pattern.
    """
    base = pattern_spans(text)
    by_start = sorted((start, end) for _, start, end in base)
    # The furthest end of all pattern spans up to one.
    reach = list(accumulate((end for _, end in by_start), max, initial=0))
    more = [s for s in model_spans(text, model) if reach[bisect_left(by_start, (s[2],))] <= s[1]]
    return sorted([(*s, True) for s in base] + [(*s, False) for s in more],
                  key=lambda s: (KINDS.index(s[0]), *s[1:]))


def sample_lines(n: int = 240, seed: int = 7) -> list[tuple[str, list[Span]]]:
    """Labelled lines made up from rules: personal data in many spellings, and other numbers."""
    rng = random.Random(seed)

    def word() -> str:
        return "".join(rng.choice(["an", "er", "the", "on", "re", "ti", "st", "en"])
                       for _ in range(rng.randint(1, 4)))

    def number(length: int) -> str:
        return "".join(rng.choice("0123456789") for _ in range(length))

    def card(sep: str) -> str:
        digits = rng.choice("45") + number(14)
        digits += next(d for d in "0123456789" if passes_luhn(digits + d))
        return sep.join(digits[i:i + 4] for i in range(0, 16, 4))

    def email() -> str:
        name, host, top = word() + rng.choice(["", number(2), "." + word()]), word(), rng.choice(["com", "org", "net"])
        return rng.choice([f"{name}@{host}.{top}", f"{name}@{host}.example.{top}",
                           f"{name} at {host} dot {top}", f"{name} @ {host}.{top}"])

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return rng.choice([f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+44 {a} {b} {c}"])

    def other() -> str:
        return rng.choice([
            lambda: f"20{number(2)}-0{rng.randint(1, 9)}-1{number(1)}", lambda: f"{number(1)}.0.{number(1)}",
            lambda: f"{number(2)}:{number(2)}", lambda: f"{number(3)},{number(3)}", lambda: number(rng.randint(1, 9)),
            lambda: f"{number(2)}.{number(2)}", lambda: f"at {number(1)}.", lambda: f"{word()}={number(4)}{word()}{number(5)}",
            lambda: f"20{number(2)}-20{number(2)}", lambda: f"{number(3)} {number(3)}",
            lambda: f"at {word()}. {word()} {number(1)}.", lambda: f"{number(12)}{word()}{number(8)}"])()

    make = {"email": email, "phone": phone, "card": lambda: card(rng.choice(["", " ", "-"])),
            "ip": lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4))}
    lines = []
    for _ in range(n):
        text, spans = word(), []
        for _ in range(rng.randint(1, 3)):
            text += " " + " ".join(word() for _ in range(rng.randint(1, 5))) + " "
            if rng.random() < 0.5:
                text += other()
            else:
                kind = rng.choice(KINDS)
                value = make[kind]()
                spans.append((kind, len(text), len(text) + len(value)))
                text += value
        lines.append((text + rng.choice(["", ".", f" {word()}."]), spans))
    return lines


def fit_personal_data(lines: Sequence[tuple[str, Sequence[Span]]]) -> SegmentModel:
    """A model learned from lines with labelled spans; spans must end where tokens do."""
    examples = []
    for text, spans in lines:
        tokens = [m.span() for m in _TOKEN.finditer(text)]
        first, last = {a: i for i, (a, _) in enumerate(tokens)}, {b: i + 1 for i, (_, b) in enumerate(tokens)}
        examples.append((len(tokens), _candidates(text, tokens),
                         [(first[a], last[b], kind) for kind, a, b in spans]))
    return fit_segments(examples, KINDS)


@lru_cache(maxsize=1)
def default_model() -> SegmentModel:
    return fit_personal_data(sample_lines())


def personal_data(spark: SparkSession, texts: Column, model: SegmentModel | None = None) -> Column:
    """Spans in a text column: an array of (kind, start, end, pattern), none for a NULL text.

    Places are counted in code points from 0, ends are exclusive.
    """
    shared = spark.sparkContext.broadcast(model or default_model())

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, pattern: boolean>>")
    def spans(batch: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "pattern")
        return pd.Series([[dict(zip(names, s, strict=True)) for s in all_spans(t or "", shared.value)]
                          for t in batch], dtype=object)

    return spans(texts)


def mask_personal_data(documents: DataFrame, model: SegmentModel | None = None) -> DataFrame:
    """``documents`` with each span of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans are replaced together, under the kind of the first.  A
    NULL text stays NULL.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model or default_model())

    def masked(text: str) -> str:
        parts, done = [], 0
        for kind, start, end, _ in sorted(all_spans(text, shared.value), key=lambda s: s[1:3]):
            if start >= done:
                parts += [text[done:start], f"[{kind.upper()}]"]
            done = max(done, end)
        return "".join(parts) + text[done:]

    @F.pandas_udf("string")
    def mask(batch: pd.Series) -> pd.Series:
        return batch.map(masked, na_action="ignore")

    return documents.withColumn("text", mask(F.col("text")))

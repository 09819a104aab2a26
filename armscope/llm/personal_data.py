"""Personal data in texts: fixed patterns, and a conditional random field for what they miss.

The patterns find well-formed addresses and numbers and are always reported.
A linear-chain conditional random field over word shapes, trained from a small
table of marked examples, adds spans that are written differently: spaced or
mistyped numbers, for instance.  It only reads the surroundings of digits and
@ signs, since none of the four kinds can do without them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armscope.llm.words import slices
from armscope.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,pattern:boolean>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit that payment card numbers carry."""
    values = [int(d) for d in digits]
    return sum(values[-1::-2] + [d * 2 - 9 * (d > 4) for d in values[-2::-2]]) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """All pattern matches, by start and then kind; positions count code points."""
    found, last = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append(("email", start, m.end()))
                last = m.end()
    if _DIGITS.search(text):
        for m in _IP.finditer(text):
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m[0].split("."))):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = re.sub("[ -]", "", m[0])
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append(("card", *m.span()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= len(_DIGITS.findall(m[0])) <= 15:
                    found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


#: Marked examples, all made up: {kind:...} holds what is to be found. The unmarked numbers are to be left alone.
EXAMPLES = (
    "write to {email:ana.lima@mail.example.org} before noon",
    "contact: {email:j.doe99 @ example.com} or the front desk",
    "her address is {email:kim_lee@example} as far as we know",
    "mail {email:62@mail7.example.net}, not the office",
    "ask {email:paul+shop@shop-example.co} for details.",
    "{email:info@example.org} answers within 2 days",
    "the host {ip:192.0.2.17} did not answer",
    "ping {ip:198.51.100.4}: timeout after 30 seconds",
    "from {ip:203.0.113.250} to {ip:192.0.2.1} in 12 hops",
    "blocked {ip:10.20.30.400} at the gate",
    "card {card:4000 1234 5678 9010} expires soon",
    "paid with {card:5100123412341234} yesterday",
    "number {card:4000-1234-5678-9017}, code unknown",
    "her {card:378212345678901} was declined",
    "the digits {card:3529000011112225} were read out twice",
    "use {card:6011 000012345678} for the deposit",
    "call {phone:+1 (212) 555-0147} after six",
    "phone {phone:+44 20 7946 0958}, ask for room 12",
    "tel. {phone:(212) 555-0188} or come by",
    "my number is {phone:212-555-0101} at work",
    "ring {phone:+49 30 5550 123} today",
    "fax {phone:0049 30 5550123} still works",
    "read the Handbook of Harbours, Edition 2.0, first.",
    "Licensed under CC BY-NC 4.0. All rights reserved.",
    "the Sailors' Common Rule Book, version 3.",
    "in 2016 there were 1,204 visits and 37 returns",
    "see page 12, figure 3.4.1, and table 7",
    "released 2021-04-30 at 10:45:12 as build 1.20.3",
    "it costs $19.99 or 3 for 50.00 in total",
    "room 101, floor 3, from 9 to 17",
    "the index went from 1204.5 down to 98.25 points",
    "a gain of 37.75 after a loss of 612.4 in May",
    "population 1204500 in 1998 and 1310000 in 2008",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" is a key',
    "follow @example and @news for more",
    "order 20391 has 4 items and 1 note",
)
_MARK = re.compile(r"\{(\w+):([^}]*)\}")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\S")
LABELS = ("O", *(f"{part}-{kind}" for kind in KINDS for part in "BI"))
FEATURES = 1 << 12


def marked_spans(example: str) -> tuple[str, list[tuple[str, int, int]]]:
    """An example's text without its marks, and the marked spans."""
    text, spans, at = "", [], 0
    for m in _MARK.finditer(example):
        text += example[at:m.start()]
        spans.append((m[1], len(text), len(text) + len(m[2])))
        text, at = text + m[2], m.end()
    return text + example[at:], spans


@lru_cache(maxsize=20_000)
def _shape(token: str) -> str:
    if token[0].isdigit():
        return f"9{min(len(token), 17)}"
    if token[0].isalpha():
        return ("A" if token[0].isupper() else "a") + ("s" if len(token) < 5 else "l")
    return token


@lru_cache(maxsize=100_000)
def _number(feature: str) -> int:
    return crc32(feature.encode("utf-8", "replace")) % FEATURES


def _features(text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Token spans, and the numbers of each token's shape features."""
    spans = [m.span() for m in _TOKEN.finditer(text)]
    shapes = ["^", "^", *[_shape(text[a:b]) for a, b in spans], "$", "$"]
    ends = [-1, *[b for _, b in spans], -1]
    rows = []
    for i, (a, b) in enumerate(spans):
        p, q, x, y, z = shapes[i:i + 5]
        joint = f"{ends[i] == a}{i + 1 < len(spans) and spans[i + 1][0] == b}"
        rows.append([_number(f) for f in (f"0{x}", f"1{q}", f"2{y}", f"3{p}{q}", f"4{y}{z}", f"5{q}{x}", f"6{x}{y}",
                                          f"7{q}{x}{y}", f"8{joint}{x}")])
    return spans, np.array(rows, np.int64).reshape(len(rows), 9)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def train(examples: tuple[str, ...] = EXAMPLES, rounds: int = 120, decay: float = 0.002
          ) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features by label, and of one label after another, of the most likely field.

    Full-batch gradient steps with per-weight step sizes; the examples are few
    and do not grow with the texts.
    """
    weights, moves = np.zeros((FEATURES, len(LABELS))), np.zeros((len(LABELS), len(LABELS)))
    sequences = []
    for example in examples:
        text, marked = marked_spans(example)
        spans, features = _features(text)
        gold = np.zeros(len(spans), int)
        for kind, a, b in marked:
            inside = [i for i, (s, e) in enumerate(spans) if s >= a and e <= b]
            gold[inside] = LABELS.index(f"I-{kind}")
            gold[inside[0]] = LABELS.index(f"B-{kind}")
        sequences.append((features, gold))
    seen = [np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)]
    for _ in range(rounds):
        slopes = [-decay * weights, -decay * moves]
        for features, gold in sequences:
            scores = weights[features].sum(1)
            forward, backward = scores.copy(), np.zeros_like(scores)
            for i in range(1, len(gold)):
                forward[i] += _log_sum(forward[i - 1][:, None] + moves, 0)
            for i in range(len(gold) - 2, -1, -1):
                backward[i] = _log_sum(moves + (scores[i + 1] + backward[i + 1])[None], 1)
            total = _log_sum(forward[-1], 0)
            error = -np.exp(forward + backward - total)
            error[np.arange(len(gold)), gold] += 1
            np.add.at(slopes[0], features, error[:, None])
            for i in range(1, len(gold)):
                slopes[1] -= np.exp(forward[i - 1][:, None] + moves + (scores[i] + backward[i])[None] - total)
                slopes[1][gold[i - 1], gold[i]] += 1
        for value, slope, square in zip((weights, moves), slopes, seen):
            square += slope ** 2
            value += 0.5 * slope / np.sqrt(square)
    return weights, moves


def best_labels(rows: list[np.ndarray], weights: np.ndarray, moves: np.ndarray) -> list[np.ndarray]:
    """The most likely labels of each token sequence, for many sequences at once."""
    out: list = [None] * len(rows)
    order = sorted(range(len(rows)), key=lambda i: len(rows[i]))
    for at in range(0, len(order), 256):
        group = order[at:at + 256]
        lengths = np.array([len(rows[i]) for i in group])
        scores = np.zeros((len(group), lengths.max(), len(LABELS)))
        for k, i in enumerate(group):
            scores[k, :lengths[k]] = weights[rows[i]].sum(1)
        best, came = scores[:, 0], np.zeros(scores.shape, np.int8)
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + moves
            came[:, t] = paths.argmax(1)
            best = np.where((t < lengths)[:, None], paths.max(1) + scores[:, t], best)
        label = best.argmax(1)
        labels = np.zeros(scores.shape[:2], int)
        for t in range(scores.shape[1] - 1, -1, -1):
            labels[:, t] = label
            label = np.where((0 < t) & (t < lengths), came[np.arange(len(group)), t, label], label)
        for k, i in enumerate(group):
            out[i] = labels[k, :lengths[k]]
    return out


#: Characters read on each side of a digit or @ sign, widened to whole words of up to as many again.
CONTEXT = 24
_NEAR = re.compile("[0-9@]")


def _surroundings(text: str) -> list[tuple[int, int]]:
    """Stretches of text round all digits and @ signs; close ones are one stretch."""
    parts: list[list[int]] = []
    for m in _NEAR.finditer(text):
        if parts and m.start() - parts[-1][1] <= 2 * CONTEXT:
            parts[-1][1] = m.end()
        else:
            parts.append([m.start(), m.end()])
    out = []
    for a, b in parts:
        a, b = max(0, a - CONTEXT), min(len(text), b + CONTEXT)
        left, right = text.rfind(" ", max(0, a - CONTEXT), a), text.find(" ", b, b + CONTEXT)
        out.append((left + 1 if left >= 0 else a, right if right >= 0 else b))
    return out


def _plausible(kind: str, found: str) -> bool:
    """Whether a labelled span has what its kind can't lack."""
    digits = len(_DIGITS.findall(found))
    return {"email": bool(re.search(r"\w\s?@\s?\w", found)), "ip": found.count(".") == 3 and digits >= 4,
            "card": 13 <= digits <= 19, "phone": 7 <= digits <= 15}[kind]


def added_spans(texts: list[str], weights: np.ndarray, moves: np.ndarray) -> list[list[tuple[str, int, int]]]:
    """Spans that the field labels in each text."""
    where, rows, tokens = [], [], []
    for n, text in enumerate(texts):
        for a, b in _surroundings(text):
            spans, features = _features(text[a:b])
            where.append((n, a))
            tokens.append(spans)
            rows.append(features)
    found: list[list] = [[] for _ in texts]
    for (n, offset), spans, labels in zip(where, tokens, best_labels(rows, weights, moves)):
        i = 0
        while i < len(labels):
            if not (first := labels[i]):
                i += 1
                continue
            kind, start = LABELS[first][2:], i
            i += 1
            while i < len(labels) and LABELS[labels[i]] == f"I-{kind}":
                i += 1
            span = offset + spans[start][0], offset + spans[i - 1][1]
            if _plausible(kind, texts[n][slice(*span)]):
                found[n].append((kind, *span))
    return found


def with_personal_data(docs: DataFrame, text: str = "text", examples: tuple[str, ...] = EXAMPLES,
                       spans: str = "spans") -> DataFrame:
    """All rows and columns of docs with one more column: the personal data found in the text.

    It lists kind, start, end (code points, end exclusive) and whether a fixed
    pattern matched, by start and then kind.  Spans of the trained field are
    left out where they touch a pattern's match.  A null or empty text has
    none.  A column of docs that already has the name of the new one is replaced.
    """
    docs = docs.drop(spans)
    weights, moves = train(examples)
    position = docs.columns.index(text)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            texts = [t or "" for t in batch.column(position).to_pylist()]
            rows = []
            for t, added in zip(texts, added_spans(texts, weights, moves)):
                fixed = pattern_spans(t)
                extra = [s for s in added if all(s[2] <= f[1] or f[2] <= s[1] for f in fixed)]
                both = [(*s, True) for s in fixed] + [(*s, False) for s in extra]
                rows.append([dict(zip(("kind", "start", "end", "pattern"), s))
                             for s in sorted(both, key=lambda s: (s[1], KINDS.index(s[0])))])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                       ("pattern", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], [*batch.schema.names, spans])

    return docs.mapInArrow(find, docs.withColumn(spans, F.lit(None).cast(SPAN_TYPE)).schema)


def redacted(text: Column, spans: Column) -> Column:
    """The text with each found span replaced by its kind in angle brackets; overlapping spans count as one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    done = F.aggregate(spans, start, lambda a, s: F.struct(
        F.when(s["start"] >= a["at"], F.concat(
            a["out"], F.substr(text, a["at"] + 1, s["start"] - a["at"]), F.lit("<"), s["kind"], F.lit(">")))
        .otherwise(a["out"]).alias("out"), F.greatest(a["at"], s["end"]).alias("at")))
    return F.when(F.size(spans) > 0, F.concat(done["out"], F.substr(text, done["at"] + 1))).otherwise(text)


def joined_spans(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: pattern matches of each kind, a fingerprint of them, and all spans found."""
    found = with_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    fixed = F.filter("spans", lambda s: s["pattern"])
    number = lambda kind: F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[number(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(joined_spans(fixed), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))

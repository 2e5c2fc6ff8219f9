"""Personal data in texts: fixed patterns, plus what a conditional random field finds around them.

The patterns find e-mail addresses, IP addresses, payment cards (with a valid check digit) and
phone numbers. A linear-chain conditional random field over the shapes of words and signs then
labels the surroundings of every digit and @ sign, and adds what follows no fixed pattern: secrets
such as access tokens, and long account numbers whose check digit fails. It learns from a small
labelled table and decodes all sequences of a batch together by the Viterbi algorithm.

Edge cases: a null text counts as an empty one and has no spans. Learnt spans that touch a pattern's
span are left out, so pattern spans always stay as they are.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

#: Pattern kinds in reporting order, then the kinds that only the learnt model finds.
PATTERN_KINDS = ("email", "ip", "card", "phone")
LEARNT_KINDS = ("account", "secret")
KINDS = PATTERN_KINDS + LEARNT_KINDS

MAILBOX = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")
TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
#: Tokens on either side of a trigger that the field sees.
CONTEXT = 6

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_octet(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) < 4 and int(value or 0) <= 255


def _emails(text: str) -> Iterable[Span]:
    """Addresses from left to right, each found from its @ sign so that long words cost no rescans."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in MAILBOX:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then in the order of ``PATTERN_KINDS``."""
    if not TRIGGER.search(text):
        return []
    spans = list(_emails(text))
    spans += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(_is_octet(p) for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if len(m[0]) >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def shape(token: str) -> str:
    """Coarse form of a token: signs stand for themselves, words and numbers for their make-up."""
    size = len(token)
    if token.isdigit():
        return f"9:{size if size < 5 else '5-11' if size < 12 else '12-19' if size < 20 else '20+'}"
    if token.isalpha():
        return ("A" if token.isupper() else "Aa" if token[0].isupper() else "a") + (":long" if size > 15 else "")
    if token.isalnum():
        return f"mix:{'short' if size < 12 else 'long'}"
    return token


CUES = frozenset("token key secret password card account phone call ip mail version order page year".split())


def describe(tokens: list[str]) -> list[list[str]]:
    """Feature names of each token: shapes of the five tokens around it, pairs, and cue words before."""
    shapes = ["<", "<", *map(shape, tokens), ">", ">"]
    cues = [t.lower() if t.lower() in CUES else "" for t in tokens]
    rows = []
    for i in range(len(tokens)):
        around = shapes[i : i + 5]
        near = next((c for c in reversed(cues[max(0, i - 4) : i]) if c), "")
        rows.append([*(f"{k}={s}" for k, s in enumerate(around)), f"12={around[1]}|{around[2]}",
                     f"23={around[2]}|{around[3]}", f"cue={near}|{around[2]}"])
    return rows


FEATURES = 8


@dataclass
class SequenceModel:
    """Linear-chain conditional random field: ``weights`` per feature and label, ``moves`` between labels."""

    labels: list[str]
    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, described: list[list[str]]) -> np.ndarray:
        known = np.array([[self.features.get(f, -1) for f in row] for row in described]).reshape(-1, FEATURES)
        return self.weights[known].sum(axis=1)

    def decode(self, sequences: list[list[str]]) -> list[list[str]]:
        """Likeliest labels of each token sequence; sequences of similar length share their steps."""
        out: list[list[str]] = [[] for _ in sequences]
        order = sorted((i for i, s in enumerate(sequences) if s), key=lambda i: len(sequences[i]))
        while order:
            width = len(sequences[order[-1]])
            group = [order.pop() for _ in range(min(len(order), max(1, 200_000 // width)))]
            lengths = np.array([len(sequences[i]) for i in group])
            padded = np.zeros((len(group), width, len(self.labels)))
            for row, i in enumerate(group):
                padded[row, : lengths[row]] = self.scores(describe(sequences[i]))
            for i, path in zip(group, viterbi(padded, lengths, self.moves)):
                out[i] = [self.labels[k] for k in path]
        return out


def viterbi(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> list[np.ndarray]:
    """Best label path of each padded sequence (``lengths`` in falling order)."""
    best = scores[:, 0] + moves[-1]
    back = np.zeros(scores.shape, np.int8)
    for t in range(1, scores.shape[1]):
        live = int(np.count_nonzero(lengths > t))
        through = best[:live, :, None] + moves[None, :-1]
        back[:live, t] = through.argmax(axis=1)
        best[:live] = through.max(axis=1) + scores[:live, t]
    paths = []
    for row, length in enumerate(lengths):
        path = np.empty(length, int)
        path[-1] = best[row].argmax()
        for t in range(length - 1, 0, -1):
            path[t - 1] = back[row, t, path[t]]
        paths.append(path)
    return paths


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def fit_sequences(table: list[tuple[str, list[Span]]], steps: int = 120, rate: float = 0.1, ridge: float = 0.01) -> SequenceModel:
    """Fit the field to a small table of texts with labelled spans, by maximum likelihood.

    Tokens are labelled ``O`` outside spans, ``B-kind`` at the start and ``I-kind`` further inside.
    """
    kinds = sorted({k for _, spans in table for k, _, _ in spans})
    labels = ["O", *(f"{p}-{k}" for k in kinds for p in "BI")]
    number = {name: i for i, name in enumerate(labels)}
    features: dict[str, int] = {}
    ids, gold = [], []
    for text, spans in table:
        tokens = list(TOKEN.finditer(text))
        ids.append([[features.setdefault(f, len(features)) for f in row] for row in describe([m[0] for m in tokens])])
        own = []
        for m in tokens:
            inside = next((s for s in spans if s[1] <= m.start() < s[2]), None)
            own.append(number["O" if not inside else f"{'B' if m.start() == inside[1] else 'I'}-{inside[0]}"])
        gold.append(own)
    count, width, size = len(ids), max(map(len, ids)), len(labels)
    there = np.array([[t < len(row) for t in range(width)] for row in ids])
    slots = np.zeros((count, width, FEATURES), int)
    truth = np.zeros((count, width, size))
    for i, row in enumerate(ids):
        slots[i, : len(row)] = row
        truth[i, np.arange(len(row)), gold[i]] = 1
    barred = np.zeros((size + 1, size))
    for name, k in number.items():
        if name[0] == "I":
            barred[:, k] = -1e4
            barred[[number["B" + name[1:]], k], k] = 0
    weights, moves = np.zeros((len(features) + 1, size)), np.zeros((size + 1, size))
    states = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, moves)]
    for step in range(1, steps + 1):
        emitted, linked = weights[slots].sum(axis=2), moves + barred
        forward, backward = np.zeros_like(emitted), np.zeros_like(emitted)
        forward[:, 0] = emitted[:, 0] + linked[-1]
        for t in range(1, width):
            onward = _log_sum(forward[:, t - 1, :, None] + linked[None, :-1], 1) + emitted[:, t]
            forward[:, t] = np.where(there[:, t, None], onward, forward[:, t - 1])
        for t in range(width - 2, -1, -1):
            ahead = _log_sum(linked[None, :-1] + (emitted[:, t + 1] + backward[:, t + 1])[:, None], 2)
            backward[:, t] = np.where(there[:, t + 1, None], ahead, 0)
        total = _log_sum(forward[:, -1], 1)
        shares = np.exp(forward + backward - total[:, None, None]) * there[..., None]
        slopes = [np.zeros_like(weights), np.zeros_like(moves)]
        np.add.at(slopes[0], slots, ((truth - shares) * there[..., None])[:, :, None])
        slopes[1][-1] = (truth[:, 0] - shares[:, 0]).sum(axis=0)
        for t in range(1, width):
            pair = np.exp(forward[:, t - 1, :, None] + linked[None, :-1] + (emitted[:, t] + backward[:, t])[:, None]
                          - total[:, None, None]) * there[:, t, None, None]
            slopes[1][:-1] += np.einsum("ia,ib->ab", truth[:, t - 1], truth[:, t]) - pair.sum(axis=0)
        for value, slope, (mean, spread) in zip((weights, moves), slopes, states):
            slope -= ridge * value
            mean += 0.1 * (slope - mean)
            spread += 0.001 * (slope**2 - spread)
            value += rate * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    weights[-1] = 0
    return SequenceModel(labels, features, weights, moves + barred)


#: Sentences for the labelled table; words in braces are filled with made-up values of that kind.
SENTENCES = (
    'please use token = "{secret}" for the upload', "api key: {secret} expires soon", "secret={secret} was found in the log",
    "his password token {secret} leaked", 'set "{secret}" as the new key', "the account {account} was closed",
    "paid from {account} last week", "card number {account} is not valid", "{account} {account} are both listed",
    "write to {email} or call {phone} today", "reach me at {email}", "ring {phone} after six", "the server {ip} is down",
    "log in from {ip} at noon", "licensed under version {version} of the terms", "see page {number} and chapter {version}",
    "in {number} there were {number} people", "it costs {number} dollars, not {number}.", "order {number} has shipped",
    "the ratio was {version} to {number}", "meet @ {number} main street", "room {number}B on floor {number}",
)


def labelled_table(copies: int = 6, seed: int = 5) -> list[tuple[str, list[Span]]]:
    """The small labelled table: every sentence with several made-up values, with and without noise signs."""
    rng = random.Random(seed)
    digits = lambda n: "".join(rng.choice(string.digits) for _ in range(n))
    make = {
        "secret": lambda: "".join(rng.choices(rng.choice(("0123456789abcdef", "0123456789ABCDEF", string.ascii_letters + string.digits)),
                                              k=rng.choice((32, 40, 40, 64)))),
        "account": lambda: digits(rng.randint(12, 19)),
        "email": lambda: f"{rng.choice(('ana', 'jo.li', 'info'))}{digits(2)}@mail{digits(1)}.example.org",
        "phone": lambda: f"+1 ({digits(3)}) 555-{digits(4)}",
        "ip": lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4)),
        "version": lambda: f"{rng.randint(1, 9)}.{rng.randint(0, 9)}",
        "number": lambda: digits(rng.randint(1, 6)),
    }
    table = []
    for _ in range(copies):
        for sentence in SENTENCES:
            text, spans = "", []
            for i, part in enumerate(re.split(r"\{(\w+)\}", sentence)):
                if i % 2:
                    value = make[part]()
                    if part in KINDS:
                        spans.append((part, len(text), len(text) + len(value)))
                    part = value + rng.choice(("", "", "", "###", "!!"))
                text += part
            table.append((text, spans))
    return table


def _sequences(text: str) -> Iterable[list[re.Match]]:
    """Runs of tokens within ``CONTEXT`` tokens of a digit or @ sign, line by line."""
    start = 0
    while hit := TRIGGER.search(text, start):
        begin, end = text.rfind("\n", 0, hit.start()) + 1, text.find("\n", hit.start())
        end = len(text) if end < 0 else end
        tokens = list(TOKEN.finditer(text, begin, end))
        ranges: list[list[int]] = []
        for i in (i for i, m in enumerate(tokens) if TRIGGER.search(m[0])):
            if ranges and i - CONTEXT <= ranges[-1][1]:
                ranges[-1][1] = i + CONTEXT + 1
            else:
                ranges.append([max(0, i - CONTEXT), i + CONTEXT + 1])
        yield from (tokens[low:high] for low, high in ranges)
        start = end


def find_spans(texts: list[str], model: SequenceModel) -> list[list[Span]]:
    """All spans of each text: those of the patterns, and learnt ones that touch none of them."""
    found = [pattern_spans(t) for t in texts]
    runs = [(i, run) for i, text in enumerate(texts) for run in _sequences(text)]
    decoded = model.decode([[m[0] for m in run] for _, run in runs])
    added: dict[int, list[Span]] = {}
    for (i, run), labels in zip(runs, decoded):
        for token, label in zip(run, labels):
            kind = label[2:]
            if kind not in LEARNT_KINDS:
                continue
            own = added.setdefault(i, [])
            if label[0] == "I" and own and own[-1][0] == kind:
                own[-1] = (kind, own[-1][1], token.end())
            else:
                own.append((kind, *token.span()))
    for i, own in added.items():
        base = found[i]
        free, k = [], 0
        for span in sorted(own, key=lambda s: s[1]):
            while k < len(base) and base[k][2] <= span[1]:
                k += 1
            if all(b[1] >= span[2] or b[2] <= span[1] for b in base[k : k + len(KINDS)]):
                free.append(span)
        found[i] = sorted(base + free, key=lambda s: (s[1], KINDS.index(s[0])))
    return found


def personal_data(model: SequenceModel, text: str | Column = "text") -> Column:
    """Array of ``kind, start, end`` (code points, end exclusive) for a text column, in text order."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in own] for own in find_spans(texts.tolist(), model)],
                         dtype=object)

    return spans(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def redacted(model: SequenceModel, text: str | Column = "text") -> Column:
    """The text with every span replaced by its kind in brackets, such as ``[email]``; null stays null."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        held = [t if isinstance(t, str) else None for t in texts]
        out = []
        for body, spans in zip(held, find_spans([t or "" for t in held], model)):
            parts, end = [], 0
            for kind, start, stop in spans:
                if start >= end:
                    parts += [body[end:start], f"[{kind}]"]
                end = max(end, stop)
            out.append(None if body is None else "".join([*parts, body[end:]]))
        return pd.Series(out, dtype=object)

    return masked(text)

"""Benchmark questions inside training texts, found even when their numbers and names were changed.

Texts are first brought to a template: numbers, units after numbers, and names become typed
placeholders; case and punctuation go. Every capitalised word counts as a name, since a name may also
begin a sentence; another first word of a sentence then simply stands for itself. Windows of template words are then matched by
hash between texts and benchmark items. For every stretch of a text that follows an item, the
filled-in values must agree: a value of the item always stands for the same value in the text, and
different ones for different ones. Matches by chance on common templates fail that check.

A text is reported for an item when consistent stretches hold at least ``least_share`` of the
item's windows.

Edge cases: null and blank texts match nothing. Items with fewer words than a window are too short
to show a copy and are left out, as are windows that hold placeholders only. Repeated items are
reported one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

WINDOW = 5
#: Units that become placeholders when they follow a number.
UNITS = ("km cm mm m kg g mg l ml mi ft in lb lbs oz mph kmh kwh kw w v hz ghz mb gb tb percent degrees dollars euros cents "
         "pounds meters metres kilometers kilometres miles feet inches grams kilograms liters litres gallons seconds minutes "
         "hours days weeks months years")
#: A number with its unit, or a capitalised word. The first character comes before the look at
#: what precedes it, so that the search skips quickly to digits and capitals.
SLOT = re.compile(r"(?P<value>[0-9A-ZÀ-Þ](?<![^\W_].)(?:(?<=[0-9])[0-9]*(?:[.,][0-9]+)*|(?<=[A-ZÀ-Þ])[a-zß-ÿ]+))(?![^\W_])"
                  rf"(?:(?<=[0-9])\s?(?P<unit>{'|'.join(UNITS.split())}|%|°|\$|€)(?![^\W_]))?")
WORD = re.compile(r"[^\W_]+|[\x01-\x03]")
PLACEHOLDERS = {"number": "\x01", "unit": "\x02", "name": "\x03"}
#: Size in bits of the filter that texts are checked against before the join, whatever the benchmark's size.
FILTER_BITS = 1 << 23


class WordHashes(dict):
    """64-bit hashes of words, kept for words seen lately."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def template(text: str) -> tuple[list[str], list[str]]:
    """Template words of ``text``, and the value behind each placeholder in order."""
    values: list[str] = []

    def placeholder(match: re.Match) -> str:
        value, unit = match["value"], match["unit"]
        values.append(value.lower())
        mark = f" {PLACEHOLDERS['number' if value[0] <= '9' else 'name']} "
        if unit:
            values.append(unit.lower())
            mark += f" {PLACEHOLDERS['unit']} "
        return mark

    if any(mark in text for mark in PLACEHOLDERS.values()):
        text = re.sub(r"[\x01-\x03]", " ", text)
    return WORD.findall(SLOT.sub(placeholder, text).lower()), values


def windows(words: list[str], hashes: WordHashes, slots: bool) -> np.ndarray:
    """Hash of every window of ``WINDOW`` words; windows of placeholders only get hash zero.

    ``slots`` tells whether there are placeholders among the words.
    """
    if len(words) < WINDOW:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = len(each) - WINDOW + 1
    total = np.zeros(count, np.uint64)
    for i in range(WINDOW):
        total = (total ^ each[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    if slots:
        marks = np.isin(each, [hashes[m] for m in PLACEHOLDERS.values()])
        total[np.lib.stride_tricks.sliding_window_view(marks, WINDOW).all(axis=1)] = 0
    return total


def _slot_places(words: list[str]) -> np.ndarray:
    """How many placeholders come before each word."""
    return np.concatenate([[0], np.cumsum([w in "\x01\x02\x03" for w in words])]).astype(int)


WINDOW_ROWS = "row_id long, place int, window long, slots array<string>"


def template_windows(texts: DataFrame, row_id: str, text: str, allowed: np.ndarray | None = None) -> DataFrame:
    """Windows of each text: ``row_id, place, window`` and the values behind its placeholders.

    With ``allowed`` (a bit filter over window hashes) only windows that pass it are returned.
    """
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows, places, marks, slots = [], [], [], []
            for own, body in zip(batch["row_id"], batch["body"]):
                words, values = template(body)
                held = windows(words, hashes, bool(values))
                keep = held != 0
                if allowed is not None:
                    slot = (held & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                    keep &= (allowed[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
                hits = np.flatnonzero(keep)
                if len(hits):
                    before = _slot_places(words) if values else np.zeros(len(words) + 1, int)
                    rows += [own] * len(hits)
                    places += hits.tolist()
                    marks.append(held[hits].view(np.int64))
                    slots += [values[before[i] : before[i + WINDOW]] for i in hits]
            if rows:
                yield pd.DataFrame({"row_id": rows, "place": places, "window": np.concatenate(marks), "slots": slots})

    bodies = texts.filter(F.col(row_id).isNotNull()).select(
        F.col(row_id).cast("long").alias("row_id"), F.coalesce(text, F.lit("")).alias("body"))
    return bodies.mapInPandas(found, WINDOW_ROWS)


def window_filter(items: DataFrame) -> np.ndarray:
    """Bit filter over the windows of ``items``; its size does not depend on theirs."""
    slot = F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = items.groupBy(F.shiftright(slot, 3).cast("int").alias("byte")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), slot.bitwiseAND(F.lit(7)).cast("int"))).alias("bits")).toPandas()
    allowed = np.zeros(FILTER_BITS // 8, np.uint8)
    allowed[bits["byte"].to_numpy(int)] = bits["bits"].to_numpy(int)
    return allowed


def benchmark_copies(docs: DataFrame, benchmark: DataFrame, text: str = "text", row_id: str = "doc_id",
                     item_text: str = "text", item_id: str = "item_id", least_share: float = 0.8) -> DataFrame:
    """Texts that hold a benchmark item: ``doc_id, item_id, share, changed``.

    ``share`` is the part of the item's windows that the text holds; ``changed`` tells whether any
    number, unit or name differs from the item's.
    """
    items = template_windows(benchmark, item_id, item_text)
    allowed = window_filter(items)
    sizes = items.groupBy(F.col("row_id").alias("item")).agg(F.countDistinct("place").alias("size"))
    wanted = items.select(F.col("row_id").alias("item"), F.col("place").alias("item_place"), "window",
                          F.col("slots").alias("item_slots"))
    seen = template_windows(docs, row_id, text, allowed)
    matched = seen.join(wanted, "window").withColumn("shift", F.col("place") - F.col("item_place"))
    pairs = F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("text"))
    stretches = matched.groupBy("row_id", "item", "shift").agg(
        F.collect_set("item_place").alias("places"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("values"))
    # a value is replaced by the same one everywhere; two numbers may become equal, but two names stay apart
    names = F.filter("values", lambda v: ~v["item"].rlike("^[0-9]"))
    faithful = (F.size(F.array_distinct(F.col("values.item"))) == F.size("values")) & (
        F.size(F.array_distinct(F.transform(names, lambda v: v["text"]))) == F.size(names))
    consistent = stretches.filter(faithful).select(
        "row_id", "item", F.explode("places").alias("place"),
        F.exists("values", lambda v: v["item"] != v["text"]).alias("changed"))
    held = consistent.groupBy("row_id", "item").agg(F.countDistinct("place").alias("held"), F.max("changed").alias("changed"))
    share = F.col("held") / F.col("size")
    return held.join(sizes, "item").select(
        F.col("row_id").alias("doc_id"), F.col("item").alias("item_id"), share.alias("share"), "changed",
    ).filter(F.col("share") >= least_share)

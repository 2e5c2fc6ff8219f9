"""Hard negatives and target-like samples against plain loops over made-up rows, odd ones included."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicspark.llm.hard_negatives import best_columns, mined_negatives, packed_products
from civicspark.llm.resampling import cutoff_bracket, target_sample


@pytest.mark.parametrize("size", [1, 300, 1 << 30, 1 << 80])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size % 97)
    a, b = (np.array([[int(x * size) for x in row] for row in rng.normal(size=(n, 9))], object) for n in (4, 11))
    assert (packed_products(a, b) == a @ b.T).all()


def test_best_columns_prefer_the_first_of_equal_scores():
    line, column, score = best_columns(np.array([[5, 7, 7, 7, 1]]), np.array([[True, False, True, True, True]]), 2)
    assert set(zip(column.tolist(), score.tolist())) == {(2, 7), (3, 7)} and set(line) == {0}


def _mined(rows, positives=2, negatives=3):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}

    def score(a, b):
        return sum(x * y for x, y in zip(rows[a][1], rows[b][1]))

    for a in (i for i in rows if i % 5 == 0):
        others = sorted((i for i in rows if i != a and len(rows[i][1]) == len(rows[a][1])), key=lambda i: (-score(a, i), i))
        for p in [i for i in others if rows[i][0] == rows[a][0]][:positives]:
            found = [n for n in others if rows[n][0] != rows[a][0] and 30 * score(a, p) <= 100 * score(a, n) <= 90 * score(a, p)]
            yield from ((a, p, k + 1, n, score(a, p), score(a, n)) for k, n in enumerate(found[:negatives]))


def test_hard_negatives_equal_a_plain_search(spark):
    rng = np.random.default_rng(5)
    rows = [(i, i % 3, [float(x) for x in np.round(rng.normal(size=4) + 0.5, 1)]) for i in range(90)]
    rows += [(i, i % 2, [1.0, float(i % 4)]) for i in range(90, 120)]
    odd = [(None, 1, [1.0] * 4), (200, None, [1.0] * 4), (205, 1, None), (210, 1, []), (215, 1, [1.0, None, 1.0, 1.0]),
           (220, 1, [1.0, float("nan"), 1.0, 1.0]), (225, 1, [1.0, float("inf"), 1.0, 1.0]), *rows[:7]]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "vec_id long, label int, embedding array<double>, size string, block int")
    want = sorted(_mined(rows))
    for blocks in (10_000, 13):
        got = mined_negatives(table, "vec_id % 5 = 0", positives=2, negatives=3, block_rows=blocks, chunk_rows=blocks)
        assert sorted(map(tuple, got.collect())) == want
    assert want and mined_negatives(table.limit(0), "vec_id % 5 = 0").count() == 0


def _plain_sample(docs, target, percent, least):
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

    def buckets(text):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [zlib.crc32(w.encode()) % 10_000 for w in word.findall(low)]

    held = [(i, buckets(t)) for i, t in docs]
    own, wanted = (np.bincount([b for x in lists for b in x], minlength=10_000).tolist() for lists in ([b for _, b in held], map(buckets, target)))
    s, t = sum(own), sum(wanted)
    gain = [math.floor(1000 * math.log((b + 1) * (s + 10_000) / ((a + 1) * (t + 10_000)))) for a, b in zip(own, wanted)]
    rows = []
    for i, b in held:
        weight = sum(gain[x] for x in b) // len(b) if b else 0
        h = i is not None and int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(b), weight, None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    drawn = sorted((r for r in rows if r[0] is not None and r[1] >= least), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(drawn[: percent * len(drawn) // 100]):
        row[4] = place + 1
    return sorted(map(tuple, rows), key=str)


def test_target_sample_equals_a_plain_draw(spark):
    # made-up texts: odd letters, no words, copies, one of half a million characters, and a row without an id
    rng = np.random.default_rng(3)
    docs = [(i, " ".join(rng.choice(["Alpha", "beta", "Straße", "7th", "İx", "ÉTÉ"], int(rng.integers(0, 9))))) for i in range(80)]
    docs += [(500, None), (501, ""), (502, "?! --"), (503, "beta Alpha " * 50_000), (None, "beta beta beta beta"), *docs[:30]]
    target = ["beta beta 7th", None]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = target_sample(table, goal, percent=30, least_words=3)
    assert sorted(map(tuple, got.collect()), key=str) == _plain_sample(docs, target, 30, 3)
    assert target_sample(table.limit(0), goal).count() == 0
    assert target_sample(table, goal.limit(0)).count() == len(docs)


def test_a_coarse_sketch_still_brackets_the_cutoff(spark):
    scores = spark.range(1000).select((F.col("id") % 7).alias("score"))
    for drawn in (1, 142, 143, 500, 999, 1000):
        least, most, above = cutoff_bracket(scores, 1000, drawn, sketch=10)
        ordered = sorted((i % 7 for i in range(1000)), reverse=True)
        assert least <= ordered[drawn - 1] <= most and above == sum(s > most for s in ordered)

"""Near duplicates, benchmark copies and vector search against brute-force versions."""

import numpy as np
import xxhash
from pyspark.sql import functions as F

from civicspark.llm.decontaminate import benchmark_copies
from civicspark.llm.neighbours import hilbert_keys, nearest_vectors
from civicspark.llm.simhash import close_links, fingerprint, simhash_groups
from civicspark.operators.components import connected_components


def _plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_fingerprints_follow_their_definition():
    for text in ["", " \t\n", "One", "one two Three", "a b c d e f a b c d", "Ä b\x0bc\x0cd é f g " * 30]:
        assert fingerprint(text, 4) == _plain_fingerprint(text)


def test_links_reach_every_close_pair(spark):
    rng = np.random.default_rng(4)
    prints = set(rng.integers(0, 1 << 63, 300).tolist())
    for seed in list(prints)[:40]:
        for flips in range(1, 7):
            prints.add(int(seed ^ sum(1 << int(b) for b in rng.choice(62, flips, replace=False))))
    prints = sorted(prints)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    values = np.array(prints, np.uint64)
    pairs = [(prints[i], prints[j]) for i in range(len(prints)) for j in np.flatnonzero(np.bitwise_count(values[i] ^ values) <= 4) if i < j]
    want = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    for parts, chosen in ((3, 1), (5, 2)):
        got = connected_components(close_links(table, 4, parts, chosen))
        assert {r.node: r.component for r in got.collect()} == want


def test_groups_take_the_smallest_id_and_keep_odd_rows(spark):
    docs = spark.createDataFrame([(9, "one two three four five", 1), (4, "ONE two three  four five", 2), (7, None, 3), (8, " ", 4),
                                  (8, " ", 4)], "doc_id long, text string, fingerprint int")
    got = sorted((r.doc_id, r.component_id) for r in simhash_groups(docs).collect())
    assert got == [(4, 4), (7, 7), (8, 7), (8, 7), (9, 4)]
    assert simhash_groups(docs.limit(0)).count() == 0


# Made-up questions.
QUESTION = "If John has 5 apples and gives 3 apples to Mary, how many apples has John now?"


def test_reworded_questions_are_found_and_inconsistent_ones_are_not(spark):
    benchmark = spark.createDataFrame([(1, QUESTION), (2, "too short"), (3, None)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"Some words first. {QUESTION} And more."), (2, QUESTION.upper().replace("JOHN", "john").replace("MARY", "mary")),
        (3, "so if Peter has 7 apples and gives 2 apples to Anna, how many apples has Peter now?"),
        (4, "so if Peter has 7 apples and gives 2 apples to Anna, how many apples has Anna now?"),
        (5, None), (6, ""), (7, "apples and gives apples to how many")], "doc_id long, text string")
    got = {r.doc_id: r.changed for r in benchmark_copies(docs, benchmark).collect()}
    assert got.keys() >= {1, 3} and 4 not in got and not got.keys() & {5, 6, 7}
    assert got[1] is False and got[3] is True
    assert benchmark_copies(docs, benchmark.limit(0)).count() == 0 == benchmark_copies(docs.limit(0), benchmark).count()


def test_every_planted_benchmark_text_is_found(spark, sf01):
    docs, items = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "benchmark"))
    texts = {r.item_id: r.text for r in items.collect()}
    whole = {(d.doc_id, i) for d in docs.collect() for i, t in texts.items() if t in d.text}
    assert whole and {(r.doc_id, r.item_id) for r in benchmark_copies(docs, items).collect()} >= whole


def test_hilbert_neighbours_along_the_curve_are_neighbours_in_space():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = hilbert_keys(cells, 3)
    assert len(set(keys.tolist())) == 512
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_vector_search_recall_and_ties(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 16)).round(3)
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    found = nearest_vectors(table, "vec_id % 100 = 0", count=10, run_rows=200, least_reach=100, curves=12, reach=0.1)
    lists = {}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        lists.setdefault(r.query_id, []).append(r.vec_id)
    assert set(lists) == set(range(0, 3000, 100))
    assert lists[0] == list(range(100, 110)) and lists[100] == [0, *range(101, 110)]
    hits = 0
    for query, near in lists.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(near) & set(np.lexsort((np.arange(3000), -scores))[:10].tolist()))
    assert hits / (10 * len(lists)) >= 0.9
    assert nearest_vectors(table.limit(0), "true").count() == 0

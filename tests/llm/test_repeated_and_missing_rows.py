"""Repeated rows and missing examples, on small made-up tables."""

import numpy as np
from pyspark.sql import functions as F

from civicspark.llm.decontaminate import benchmark_copies
from civicspark.llm.features import balanced_sample
from civicspark.llm.language import fit_language
from civicspark.llm.neighbours import nearest_vectors
from civicspark.llm.pieces import PieceModel, default_model


def test_repeated_rows_give_one_example(spark):
    docs = spark.createDataFrame([(1, "b text")] * 30 + [(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)] * 30 + [(1, 0), (2, 1), (None, 1)], "doc_id long, quality int")
    found = balanced_sample(docs, labels, "quality", 100, "doc_id", "text").collect()
    assert sorted((r.id, r.label, r.body) for r in found) == [(1, 0, "a text"), (2, 1, "")]


def test_languages_are_unknown_without_examples(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    model = fit_language(docs)
    assert [(r.f.lang, r.f.score, r.f.accepted) for r in docs.select(model.identify().alias("f")).collect()] == [("und", 0.0, False)] * 2
    assert docs.limit(0).select(fit_language(docs.limit(0)).identify()).count() == 0


def test_repeated_vectors_keep_different_neighbours(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(60)]
    found = nearest_vectors(spark.createDataFrame(rows + rows[:20], "vec_id long, embedding array<double>"), "vec_id % 20 = 0").collect()
    held = np.array([v for _, v in rows])
    for query in (0, 20, 40):
        order = [int(i) for i in np.argsort(-(held @ held[query]), kind="stable") if i != query][:20]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)] == order


def test_numbers_may_become_equal_but_names_may_not(spark):
    item = "On Monday our friend Peter bought 5 red apples and gave 3 of them to Mary who was very happy about it"
    texts = {1: item, 2: item.replace("5", "4").replace("3", "4"), 3: item.replace("Peter", "Anna").replace("Mary", "John"),
             4: item.replace("Peter", "Anna").replace("Mary", "Anna"), 5: "something else with 5 apples and 3 pears altogether"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = benchmark_copies(docs, spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert {r.doc_id: r.changed for r in found.filter(F.col("item_id") == 9).collect()} == {1: False, 2: True, 3: True}


def test_names_may_change_at_the_start_of_a_sentence(spark):
    item = "Peter has 5 apples. Peter gives 3 apples to Mary. How many apples does Peter have now?"
    other = item.replace("Peter", "Anna").replace("5", "7")
    mixed = "Anna has 7 apples. Peter gives 3 apples to Mary. How many apples does Carl have now?"
    docs = spark.createDataFrame([(1, f"Well, try this one. {other} Write it down."), (2, mixed), (3, "How many apples does she have?")],
                                 "doc_id long, text string")
    found = benchmark_copies(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.changed) for r in found] == [(1, True)]


def test_pieces_of_a_row_do_not_depend_on_its_batch():
    model = PieceModel.load(default_model())
    rng = np.random.default_rng(4)
    texts = [" ".join("".join(rng.choice(list("aehinorst"), rng.integers(1, 12))) for _ in range(40)) for _ in range(60)]
    seeds = np.arange(60)
    together = model.sample(texts, seeds)
    assert all(np.array_equal(model.sample([t], seeds[i : i + 1])[0], together[i]) for i, t in enumerate(texts))

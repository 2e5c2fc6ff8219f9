"""The attention model's probabilities and slopes, and text scores against plain counts and held-out texts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicspark.llm import jobs
from civicspark.llm.language_model import AttentionModel
from civicspark.llm.text_probability import Subwords, default_ranks, learning_rounds, text_probabilities


@pytest.fixture
def model():
    made = AttentionModel(np.random.default_rng(1).integers(0, 50, 6000))
    made.weights = {name: value.astype(float) for name, value in made.weights.items()}
    for name in ("class", "member", "back"):
        made.weights[name] *= 20
    return made


def test_probabilities_of_all_next_signs_add_up_to_one(model):
    seen, _, _ = model.windows(np.array([5, 17]), np.array([0, 2]))
    state = model._states(seen)["state"][2:3]
    entries = model.entry.astype(np.int64)
    found, _, _ = model._predict(np.repeat(state, len(entries), axis=0), entries)
    assert np.exp(found + model.share).sum() == pytest.approx(1, abs=1e-3)


def test_every_sign_is_scored_once_whatever_the_batch(model):
    rng = np.random.default_rng(2)
    sizes = [0, 1, 23, 24, 25, 300, 0]
    ids, starts = rng.integers(0, 5999, sum(sizes)), np.cumsum([0, *sizes])
    _, scored, owner = model.windows(ids, starts)
    assert [np.sum((scored >= 0)[owner == i]) for i in range(len(sizes))] == [n + 1 for n in sizes]
    together = model.score(ids, starts)
    alone = [model.score(ids[a:b], np.array([0, b - a]), batch=1)[0] for a, b in zip(starts[:-1], starts[1:])]
    assert np.allclose(together, alone)


def test_later_signs_do_not_change_earlier_ones(model):
    ids = np.arange(10)
    other = np.append(ids[:6], [50, 60, 70, 80])
    first, second = (model._states(model.windows(x, np.array([0, 10]))[0])["state"] for x in (ids, other))
    assert np.allclose(first[:7], second[:7]) and not np.allclose(first[7], second[7])


def test_slopes_agree_with_small_steps(model):
    seen, scored, _ = model.windows(np.random.default_rng(4).integers(0, 5999, 90), np.array([0, 50, 90]))
    _, slopes = model.gradients(seen, scored)
    for name, value in model.weights.items():
        at = np.unravel_index(np.argmax(np.abs(slopes[name])), value.shape)
        losses = []
        for step in (1e-5, -2e-5):
            value[at] += step
            losses.append(model.gradients(seen, scored)[0])
        value[at] += 1e-5
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-3), name


def test_training_uses_every_window(model, monkeypatch):
    used, slopes = [], model.gradients

    def noted(seen, scored):
        used.extend(scored[:, 0])
        return slopes(seen, scored)

    monkeypatch.setattr(model, "gradients", noted)
    seen, scored, _ = model.windows(np.arange(24 * 50 - 1), np.array([0, 24 * 50 - 1]))
    model.train(seen, scored, steps=5, batch=10)
    assert sorted(used) == sorted(scored[:, 0]) and len(used) == 50


def test_every_text_is_learnt_from_once(spark):
    # made-up texts, far more than one task takes, with a null and a repeated row
    rows = [(i, f"text {i}") for i in range(2000)] + [(5, "text 5"), (7, None)]
    rounds = learning_rounds(spark.createDataFrame(rows, "doc_id long, text string"), tokens=24 * 2000, windows=50)
    assert [tasks for _, tasks in rounds] == [1, 3, 12, 24]
    assert Counter(r.text for part, _ in rounds for r in part.collect()) == Counter(text for _, text in rows)


def test_long_words_are_cut_in_parts():
    coder = Subwords(default_ranks())
    ids, starts = coder.sequences([[b"a" * 100_000], [], ["é".encode()]])
    assert coder.coder.decode(ids[: starts[1]].tolist()) == " " + "a" * 100_000 and starts[1] == starts[2]


def test_word_scores_equal_plain_counts(spark):
    # made-up texts: null, blank, repeated rows, a row without an id, unusual spaces and letters
    docs = [(i, f"The  cat{i % 4} SAT\ton É É\x0bmat") for i in range(40)] + [(50, None), (51, " \n"), (52, "new word É"), (None, "the end")]
    docs += docs[:3]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int")
    learnt = F.crc32(F.col("doc_id").cast("string")) % 10 != 0

    def tokens(text):
        return [w.decode() for w in (text or "").encode().lower().split()] + [""]

    counts = Counter(w for i, t in docs if i is not None and zlib.crc32(str(i).encode()) % 10 for w in tokens(t))
    total, types = sum(counts.values()), len(counts)
    want = sorted((str(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total,
                   round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in tokens(t)), 6)) for i, t in docs)
    got = text_probabilities(table, learnt, steps=3).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 for r in got)
    assert text_probabilities(table.limit(0), learnt, steps=3).count() == 0
    unseen = text_probabilities(table, F.lit(False), steps=3).collect()
    assert len(unseen) == len(docs) and all(r.n_known == r.train_tokens == 0 for r in unseen)


def test_held_out_texts_are_likelier_than_by_word_counts(spark, sf01):
    sums = jobs.text_likelihoods(spark, sf01).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]

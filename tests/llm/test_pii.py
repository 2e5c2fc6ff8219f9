"""Personal data: pattern spans against the plain patterns, and the learnt field on made-up values."""

import re

import pytest
from hypothesis import given, settings, strategies as st

from civicspark.llm.pii import find_spans, fit_sequences, labelled_table, passes_luhn, pattern_spans, personal_data, redacted

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain_spans(text):
    keep = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and passes_luhn(d),
        "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    order = list(PLAIN)
    found = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if keep[k](m[0])]
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="a.b@-+ 1234567890()_ñ\n", max_size=60))
def test_pattern_spans_equal_the_plain_patterns(text):
    assert pattern_spans(text) == _plain_spans(text)


@pytest.fixture(scope="module")
def model():
    return fit_sequences(labelled_table())


def test_field_recovers_held_out_made_up_values(model):
    table = labelled_table(copies=20, seed=99)
    found = find_spans([t for t, _ in table], model)
    wanted = [(i, s) for i, (_, spans) in enumerate(table) for s in spans if s[0] == "secret"]
    assert sum(s in found[i] for i, s in wanted) / len(wanted) > 0.9


def test_plain_numbers_are_left_alone(model):
    assert find_spans(["In 2020 there were 15 rooms on page 3.", "Version 2.0, CC BY-NC 4.0"], model) == [[], []]


def test_columns_on_odd_rows(spark, model):
    # Made-up addresses.
    docs = spark.createDataFrame([(1, "é ana@mail.example.org!"), (2, None), (3, ""), (4, "1" * 100_000)], "doc_id long, text string")
    rows = {r.doc_id: r for r in docs.select("doc_id", personal_data(model).alias("s"), redacted(model).alias("t")).collect()}
    assert [tuple(s) for s in rows[1].s] == [("email", 2, 22)] and rows[1].t == "é [email]!"
    assert rows[2].s == [] and rows[2].t is None and rows[3].t == "" and rows[4].s == []
    assert docs.limit(0).select(redacted(model)).count() == 0

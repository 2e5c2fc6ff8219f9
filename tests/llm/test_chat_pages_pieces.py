"""Chat transcripts, page text and subword pieces on made-up input, and exact round trips."""

import os
import time

import numpy as np
import pytest

from civicspark.llm.chat import rendered_conversations
from civicspark.llm.html_text import page_text, visible_text
from civicspark.llm.pieces import PieceModel, default_model, sampled_pieces

# Made-up chat turns: 2 continues 1, 3 repeats 2, 4 differs, 5 has blank turns, and one row has no conversation.
TURNS = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (2, 2, "user", "bye"),
         (3, 0, "user", "hi"), (3, 1, "assistant", "hello"), (3, 2, "user", "bye"), (3, 2, "user", "bye"), (4, 0, "user", "hello"),
         (5, None, None, None), (5, 0, "user", None), (None, 0, "user", "lost")]


def test_only_maximal_conversations_are_rendered(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in rendered_conversations(turns).collect()}
    assert set(got) == {2, 4, 5} and got[2].n_turns == 3 and got[5].n_turns == 2
    assert got[2].rendered == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nbye<|end|>\n"
    assert rendered_conversations(turns.limit(0)).count() == 0


def test_prefixes_match_a_plain_search(spark, sf01):
    turns = spark.read.parquet(f"{sf01}/conversations.parquet")
    said = {}
    for r in sorted({tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()}):
        said.setdefault(r[0], []).append(r[2:])
    kept = {c for c, own in said.items() if not any(
        other[: len(own)] == own and (len(other) > len(own) or d < c) for d, other in said.items() if d != c)}
    assert {r.conv_id for r in rendered_conversations(turns).collect()} == kept


def test_page_layout():
    page = """<title>no</title><style>.ad{display:none}</style><h1>A &amp; B</h1><p>One <b>two</b>
      three<br>four<p class=ad>no<p>five<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><th>Name<th>N<tr><td>long name<td>5</table>
      <div hidden>no</div><script>"</p>"</script><pre>x
  y</pre>end"""
    assert visible_text(page) == (
        "A & B\n\nOne two three\nfour\n\nfive\n\n- a\n- b\n  1. c\n\nName       N\nlong name  5\n\nx\n  y\n\nend")


def test_spanning_cells_keep_columns_in_line():
    page = ("<table><tr><td colspan=2>both<td>c<tr><td>first<td>second<td>third<tr><td><td colspan=x>b<td>"
            "<table><tr><td>in<td>ner</table><tr><td>" + "w" * 70 + "<td>after</table>")
    assert visible_text(page).split("\n") == [
        "both" + " " * 66 + "c", "first" + " " * 57 + "second  third", " " * 62 + "b       in ner", "w" * 70 + "  after"]


def test_visible_parts_of_invisible_ones_are_shown():
    page = """<style>@media screen{.off{visibility:hidden}} .on{visibility:visible}</style>a<div class=off>no<p class=on>b<b>c</b></p>no
      <span style="visibility: visible">d</span><i style="display:none"><b class=on>no</b></i></div>e"""
    assert visible_text(page) == "a\n\nbc\n\nd\ne"


def test_time_and_output_grow_with_the_page():
    long_cell = "<table><tr><td>" + "x" * 200_000 + "<td>y" + "<tr><td>a<td>b" * 20_000 + "</table>"
    nested = "<table><tr><td>" * 5_000 + "words " * 20_000
    unclosed = "<b><table><tr><td>" + "<i>" * 50_000 + "</b>" * 50_000
    spaces = "<pre>" + (" " * 5_000 + "x\n") * 200 + " " * 300_000 + "y</pre>"
    for page in (long_cell, nested, unclosed, spaces, "<style>" * 100_000, "<style>" + "a{" * 200_000):
        start = time.process_time()
        assert len(visible_text(page)) < 6 * len(page)
        assert time.process_time() - start < 10


@pytest.mark.parametrize("page", ["", "<", "<a", "</p></b>", "<div>" * 50_000 + "x", '<a "' * 20_000, "<p" * 50_000, "<table><td>x",
                                  "<!-- open", "<script>open", "<style>" * 10_000, "</td>" * 10_000, "&#0;&bogus;"])
def test_broken_pages_never_fail(page):
    assert isinstance(visible_text(page), str)


def test_null_pages_stay_null(spark):
    pages = spark.createDataFrame([("<p>x",), (None,)], "html string")
    assert [r.t for r in pages.select(page_text().alias("t")).collect()] == ["x", None]
    assert pages.limit(0).select(page_text()).count() == 0


TEXTS = ["", " ", "hello world", "  two  spaces\n\nand lines ", "x▁y 😀 wörld\t\x00", "日本語 テキスト", "a" * 5000, "$$$### !!"]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(default_model())


def test_pieces_decode_to_the_text_and_depend_on_the_key_only(model):
    seeds = np.arange(len(TEXTS))
    together = model.sample(TEXTS, seeds)
    assert [model.decode(p) for p in together] == TEXTS
    for text, seed, pieces in zip(TEXTS, seeds, together):
        assert model.sample([text], np.array([seed]))[0].tolist() == pieces.tolist()


def test_cuts_are_drawn_by_their_exact_share():
    toy = PieceModel([(256, " ", -1.0), (257, "a", -1.0), (258, "aa", -1.5), (259, " a", -2.5)], list(range(256)))
    drawn = [tuple(p.tolist()) for p in toy.sample(["aa"] * 20_000, np.arange(20_000))]
    weights = {(256, 257, 257): np.exp(-3.0), (256, 258): np.exp(-2.5), (259, 257): np.exp(-3.5)}
    for cut, weight in weights.items():
        assert abs(drawn.count(cut) / len(drawn) - weight / sum(weights.values())) < 0.02


def test_piece_column(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None]) if not t or "\0" not in t], "doc_id long, text string")
    rows = docs.select("text", sampled_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).alias("f")).collect()
    assert all(r.f.restored for r in rows if r.text is not None)
    assert [r.f.pieces for r in rows if r.text is None] == [None]

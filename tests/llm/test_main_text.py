import itertools
import os

import numpy as np
import pytest

from urbanflow.llm import main_text
from urbanflow.sources.tables import read_table


def test_marginals_and_best_labels_match_all_labelings():
    rng = np.random.default_rng(2)
    emit, move = rng.normal(size=(5, 2)), rng.normal(size=(2, 2))
    ways = list(itertools.product((0, 1), repeat=5))
    scores = np.array([sum(emit[i, y] for i, y in enumerate(w)) + sum(move[a, b] for a, b in zip(w, w[1:])) for w in ways])
    share = np.exp(scores) / np.exp(scores).sum()
    each, pairs = main_text.marginals(emit, move)
    assert main_text.viterbi(emit, move) == list(ways[scores.argmax()])
    assert np.allclose(each[:, 1], [sum(p for p, w in zip(share, ways) if w[i]) for i in range(5)])
    assert np.isclose(pairs[0, 1], sum(p * sum(x == (0, 1) for x in zip(w, w[1:])) for p, w in zip(share, ways)))


def test_blocks_of_broken_markup():
    html = "<head><title>T</title></head><body><p>One &amp; <b>tw</b>o<br>three<p>four<script>var a='</p>';</script></div> five<!-- x --><li>a<li>b &lt;i&gt;"
    assert [b[0] for b in main_text.page_blocks(html)] == ["One & two", "three", "four", "five", "a", "b <i>"]
    assert main_text.page_blocks(None) == main_text.page_blocks("") == []


def test_unseen_layout_and_odd_pages(spark):
    pages = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "pages")
    htmls = [r.html for r in pages.where("html is not null").orderBy("page_id", "html").limit(150).collect()]
    field = main_text.fit_pages(htmls)
    body = "<p>The first long paragraph of the story, with many words in it.</p><p>And the second one, which ends it.</p>"
    html = (f'<html><body><div class="menu"><ul><li><a href="/">Home</a></li></ul></div><div class="content"><h2>Title</h2>{body}</div>'
            '<div class="sidebar"><p>Popular now</p></div><section class="comments"><p>Great read!</p></section><div class="footer">&copy; us</div></body></html>')
    assert main_text.main_text(html, field) == ("Title The first long paragraph of the story, with many words in it. And the second one, which ends it.")
    got = main_text.extract_main_text(pages)
    assert got.count() == pages.count() and got.where("text is null").count() == 0
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_rare_marked_pages_are_found(spark):
    plain = "<html><body><div class='menu'><a href='/'>Home</a></div><p>Loose words of a page without marks.</p></body></html>"
    marked = ("<html><body><nav><a href='/'>Home</a></nav><ARTICLE><p>A long paragraph of the story, with many words in it.</p>"
              "<p>Another paragraph, which ends the story.</p></ARTICLE><footer>Contact us</footer></body></html>")
    rows = [(i, None, marked if i % 50 == 7 else plain, "x") for i in range(200)] + [(7, None, marked, "x"), (None, None, None, "x"), (900, None, "", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = main_text.extract_main_text(pages, max_labelled=4).where("page_id % 50 = 7 or page_id = 900 or page_id is null").collect()
    story = "A long paragraph of the story, with many words in it. Another paragraph, which ends the story."
    assert sorted((r["page_id"] or -1, r["text"]) for r in got) == [(-1, ""), *sorted([(7, story), (7, story), (57, story), (107, story), (157, story)]), (900, "")]


def test_pages_without_any_mark(spark):
    schema = "page_id bigint, url string, html string"
    with pytest.raises(ValueError, match="article or main"):
        main_text.extract_main_text(spark.createDataFrame([(1, "u", "<p>No mark here.</p>")], schema))
    empty = main_text.extract_main_text(spark.createDataFrame([(1, "u", None), (2, "u", "")], schema))
    assert sorted((r["page_id"], r["text"]) for r in empty.collect()) == [(1, ""), (2, "")]

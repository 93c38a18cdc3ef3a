"""Main texts of pages with and without markup for them.  All pages are made up."""

from __future__ import annotations

import random

from adpulse.llm import main_text

SCHEMA = "page_id bigint, url string, html string"


def page(*lines: str) -> str:
    """A page that marks no main element, between its shop's template lines."""
    return "".join(f"<div>{line}</div>" for line in ("Corner Shop", *lines, "Open all week"))


def texts(pages) -> dict[int, str]:
    return {row.page_id: row.text for row in main_text.main_texts(pages).collect()}


def test_pages_without_main_element_lose_their_template(spark):
    rows = [
        (1, "http://shop.example/a", page("Tea is hot.")),
        (2, "http://shop.example/a/copy", page("Tea is hot.")),
        (3, "http://shop.example/b", page("Ice is cold.", "It melts.")),
        (4, "http://shop.example/c", page("Ice is cold.", "It melts.")),
        (5, "http://other.example/", page("Only page here.")),
        (6, "http://shop.example/d", None),
    ]
    expected = {1: "Tea is hot.", 2: "Tea is hot.", 3: "Ice is cold.\nIt melts.", 4: "Ice is cold.\nIt melts.",
                5: "Corner Shop\nOnly page here.\nOpen all week", 6: ""}
    assert texts(spark.createDataFrame(rows, SCHEMA).coalesce(1)) == expected


def test_neighbour_with_main_element_shows_the_template(spark):
    marked = "<div>Corner Shop</div><main><p>Marked.</p></main><div>Open all week</div>"
    rows = [(1, "http://shop.example/a", marked), (2, "http://shop.example/b", page("Plain."))]
    assert texts(spark.createDataFrame(rows, SCHEMA)) == {1: "Marked.", 2: "Plain."}


def test_titles_before_the_main_element_are_told_from_the_site_name(spark):
    html = "<h1>Corner Shop</h1><nav>Home</nav><div><h1>{}</h1></div><div>Call {}</div><main><p>{}</p><p>Open all week</p></main><p>Open all week</p>"
    rows = [(i, f"http://shop.example/{i}", html.format(title, i, text)) for i, title, text in
            ((1, "About tea", "Tea is hot."), (2, "About ice", "Ice is cold."))]
    rows.append((4, "http://other.example/", html.format("About us", 4, "Alone.")))
    assert texts(spark.createDataFrame(rows, SCHEMA)) == {
        1: "About tea\nTea is hot.\nOpen all week", 2: "About ice\nIce is cold.\nOpen all week", 4: "Alone.\nOpen all week"}


def test_article_copied_from_a_marked_neighbour_stays(spark):
    marked = "<div>Corner Shop</div><main><p>Tea is hot.</p></main><div>Open all week</div>"
    rows = [(1, "http://shop.example/a", marked), (2, "http://shop.example/b", page("Tea is hot."))]
    assert texts(spark.createDataFrame(rows, SCHEMA)) == {1: "Tea is hot.", 2: "Tea is hot."}


def test_partners_are_found_in_other_tasks(spark):
    """Many copies fill whole tasks, so their only partner lies in another one."""
    rows = [(i, f"http://shop.example/{i:04}", page("Tea is hot.")) for i in range(200)]
    rows.append((999, "http://shop.example/9999", page("Ice is cold.")))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = texts(spark.createDataFrame(rows, SCHEMA))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert found == {i: "Tea is hot." for i in range(200)} | {999: "Ice is cold."}


def test_sections_of_an_article_stay_whatever_their_name():
    html = (
        "<article><p>Start.</p><section id='related-work'><p>Others did this.</p></section><div class='notice-board'>Pins.</div>"
        "<div class='share-buttons'>Share</div><div class='reader-comments'>First!</div><div class='ad'>Buy</div></article>"
    )
    assert main_text.page_lines(html)[0] == ["Start.", "Others did this.", "Pins."]


def test_lines_are_aligned_like_the_longest_common_subsequence():
    """Against the table of lengths that defines it."""
    chance = random.Random(7)
    for _ in range(300):
        a, b = ([chance.choice("abcd") for _ in range(chance.randint(1, 12))] for _ in range(2))
        lengths = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                lengths[i + 1][j + 1] = lengths[i][j] + 1 if x == y else max(lengths[i][j + 1], lengths[i + 1][j])
        own = main_text.unshared(a, b)
        assert len(own) == (len(a) - lengths[-1][-1] or len(a))

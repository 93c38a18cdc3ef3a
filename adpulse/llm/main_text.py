"""The main text of web pages.

Every page is cleared of its template by differencing: it is paired with the
nearest page by address within the same host that isn't a copy of it, its
lines are aligned by the longest common subsequence with those around the
other's article, and lines that both share are the template.

Markup then checks the outcome.  Menus, headers, footers, sidebars, notices,
adverts, forms, scripts and comments are left out with everything inside them, also
where only one page has them.  What a main element holds stays, also where it is
shared.  Around a main element, only a title that the other page doesn't share is part of
the article.  A page without a main element keeps all that is not shared, or
everything if that would leave nothing.

Pages are parsed once, where they are read.  Only hashes of their lines are sorted by host and
path, over as many tasks as Spark likes, so a host with very many pages is
spread, and copies of a page are compared once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.config import new_work_dir
from adpulse.functions.rows import previous_value, sized_key_set
from adpulse.llm.rows import slices

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section "
    "summary table tbody td tfoot th thead title tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SURROUNDINGS = frozenset(
    "aside button canvas dialog embed footer form head iframe input map menu nav noscript object script select style "
    "svg template textarea title".split()
)
# Words in a class, id or role that name something around the article.
SURROUNDING_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disclaimer|disqus|footer|"
    r"gdpr|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|repl(?:y|ies)|search|share|sharing|sidebar|"
    r"skip|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Words that, beside those above, leave no doubt: "share-buttons" is around an
# article even inside its element, but "related-work" may be a part of it.
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container content form inline inner item items left links list page post posts "
    "reader readers right section site slot thread top unit user wrapper".split()
)
# Wrappers that only say what they hold or lack beside the article.
LAYOUT_NAMES = re.compile(r"\b(?:has|with|without|no)-[\w-]+")
SPACE = re.compile(r"\s+")
# What a line is: in the main element, a title outside it, any other, or left out.
MAIN, TITLE, OTHER, AROUND = "mtoa"
# Elements that a new one of the same kind ends, where the end tag may be left out.
ENDED_BY_NEXT = {"li": "li", "p": "p", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th", "option": "option"}


def names_surroundings(names: str, in_main: bool) -> bool:
    """Whether a class, id or role says that an element is not the article's."""
    if not in_main:
        return bool(SURROUNDING_NAMES.search(names))
    for name in names.lower().split():
        parts = [part for part in re.split(r"[_-]+", name) if part and not part.isdigit() and part not in LAYOUT_WORDS]
        if parts and all(SURROUNDING_NAMES.search(part) for part in parts):
            return True
    return False


class Blocks(HTMLParser):
    """Collects the text of blocks, each with what it is."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []  # name, left out, in the main element
        self.left_out = self.in_main = False
        self.text: list[str] = []
        self.text_around: list[str] = []
        self.blocks: list[tuple[str, str]] = []

    def end_block(self) -> None:
        if line := SPACE.sub(" ", "".join(self.text)).strip():
            kind = MAIN if self.in_main else TITLE if any(tag == "h1" for tag, _, _ in self.open) else OTHER
            self.blocks.append((line, kind))
        if self.text_around and (line := SPACE.sub(" ", "".join(self.text_around)).strip()):
            self.blocks.append((line, AROUND))
        self.text, self.text_around = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        ended = ENDED_BY_NEXT.get(tag, "").split()
        if self.open and self.open[-1][0] in ended:
            self.close_last()
        given = {name: value or "" for name, value in attrs}
        main = tag in ("article", "main") or given.get("role") in ("main", "article") or given.get("itemprop") == "articleBody"
        named = LAYOUT_NAMES.sub("", " ".join(given.get(name, "") for name in ("class", "id", "role")))
        around = (
            tag in SURROUNDINGS or (tag == "header" and not self.in_main) or "hidden" in given
            or given.get("aria-hidden") == "true" or (tag not in ("html", "body", "main") and names_surroundings(named, self.in_main))
        )
        self.open.append((tag, self.left_out, self.in_main))
        self.left_out, self.in_main = self.left_out or around, self.in_main or main

    def close_last(self) -> None:
        _, self.left_out, self.in_main = self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                _, self.left_out, self.in_main = self.open[depth]
                del self.open[depth:]
                break
            if self.open[depth][0] in ("article", "main", "body", "table") and tag not in BLOCKS:
                break  # a stray end tag doesn't close what is around it

    def handle_data(self, data: str) -> None:
        (self.text_around if self.left_out else self.text).append(data)


def page_blocks(html: str | None) -> list[tuple[str, str]]:
    """The lines of a page in order, each with what it is."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def page_lines(html: str | None) -> tuple[list[str], list[str]]:
    """The lines that markup says are main text, and the others that may be."""
    blocks = page_blocks(html)
    return [line for line, kind in blocks if kind == MAIN], [line for line, kind in blocks if kind in (TITLE, OTHER)]


def shared_places(lines: list, others: list) -> set[int]:
    """Where in ``lines`` a longest common subsequence with ``others`` lies.

    Row by row over bits, so a pair of pages takes as many big-integer steps
    as the shorter one has lines.
    """
    places: dict = {}
    for i, line in enumerate(lines):
        places[line] = places.get(line, 0) | 1 << i
    full, row, rows = (1 << len(lines)) - 1, (1 << len(lines)) - 1, []
    for other in others:
        matches = row & places.get(other, 0)
        rows.append(row)
        row = (row + matches | row - matches) & full
    rows.append(row)
    shared, i, j = set(), len(lines) - 1, len(others)
    while i >= 0 and j > 0:
        if rows[j] >> i & 1:
            i -= 1
        elif not rows[j - 1] >> i & 1:
            j -= 1
        else:
            shared.add(i)
            i, j = i - 1, j - 1
    return shared


def unshared(lines: list, others: list) -> list:
    """``lines`` without a longest common subsequence with ``others``, unless
    that would leave nothing."""
    shared = shared_places(lines, others)
    return [line for i, line in enumerate(lines) if i not in shared] or lines


def template_lines(lines: list[int], kinds: str, others: list[int] | None) -> list[bool]:
    """Which ``lines`` of a page are not its article's, by the lines around the
    article of another page (None: the host has no other)."""
    shared = shared_places(lines, others) if others is not None else set()
    if MAIN in kinds:
        return [kind != MAIN and (kind != TITLE or others is None or i in shared) for i, kind in enumerate(kinds)]
    return [i in shared and len(shared) < len(lines) for i in range(len(lines))]


def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``lines`` that may be main text, their ``kinds``, and the lines ``around`` the article."""
    for batch in slices(batches, 500):
        pages = [page_blocks(html) for html in batch.column(0).to_pylist()]
        found = [[line for line, kind in blocks if kind != AROUND] for blocks in pages]
        kinds = ["".join(kind for _, kind in blocks if kind != AROUND) for blocks in pages]
        around = [[line for line, kind in blocks if kind != MAIN] for blocks in pages]
        lists = pa.list_(pa.string())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[1:], pa.array(found, lists), pa.array(kinds, pa.string()), pa.array(around, lists)],
            ["page_id", "url", "host", "path", "lines", "kinds", "around"])


def find_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pages that hold lines of a template, with where these are."""
    for batch in slices(batches):
        lines, kinds, others = (batch.column(i).to_pylist() for i in (2, 3, 4))
        found = pa.array(map(template_lines, lines, kinds, others), pa.list_(pa.bool_()))
        some = pa.array([any(places) for places in found.to_pylist()], pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], ["host", "page", "template"]).filter(some)


def with_neighbours(pages: DataFrame) -> DataFrame:
    """``pages`` (``host``, ``path``, ``page``, ``around``) plus ``others``: what is around
    the article of the host's page before, or after its first; NULL where it has no other."""
    placed = previous_value(pages, "host", ["path", "page"], F.col("around"), "before")
    second = placed.where("before is not null").groupBy("host").agg(F.min(F.struct("path", "page", "around"))["around"].alias("after"))
    first = placed.where("before is null").join(second, "host", "left").withColumn("others", F.col("after")).drop("after")
    return first.unionByName(placed.where("before is not null").withColumn("others", F.col("before"))).drop("before")


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each row of ``pages``.

    Character references are decoded, white space inside a block is one
    space, and blocks are joined in page order by a line feed.  A page whose
    html is null or holds no text has an empty one.  Pages with a null or malformed url
    are neighbours of one another.  Repeated rows are extracted
    alike; other columns are ignored; an empty table gives an empty result.

    The parsed lines are stored in the shared folder.
    """
    address = F.lower("url")
    placed = pages.select(
        F.col("html").cast("string"), F.col("page_id").cast("bigint"), F.col("url").cast("string"),
        F.coalesce(F.regexp_extract(address, r"^(?:[a-z]+:)?//(?:www\.|m\.)?([^/?#:]+)", 1), F.lit("")).alias("host"),
        F.regexp_extract(address, r"^(?:[a-z]+:)?//[^/?#]+([^?#]*)", 1).alias("path"),
    )
    folder = f"{new_work_dir(pages.sparkSession, 'page_texts')}/parsed"
    parsed = placed.mapInArrow(
        parse_pages, "page_id bigint, url string, host string, path string, lines array<string>, kinds string, around array<string>")
    parsed = parsed.withColumn("around", hashed("around")).withColumn("page", F.xxhash64("lines", "kinds"))
    parsed.write.option("compression", "zstd").parquet(folder)
    parsed = pages.sparkSession.read.parquet(folder)

    # Copies of a page are one from here on.
    distinct = (
        parsed.where("kinds <> ''").select("host", "page", F.struct("path", "around", hashed("lines").alias("lines"), "kinds").alias("first"))
        .groupBy("host", "page").agg(F.min("first").alias("first")).select("host", "page", "first.*")
    )
    compared = with_neighbours(distinct).select("host", "page", "lines", "kinds", "others")
    templates, _ = sized_key_set(compared.mapInArrow(find_templates, "host string, page bigint, template array<boolean>"))
    own = F.filter("lines", lambda line, i: ~F.coalesce(F.get("template", i), F.lit(False)))
    return parsed.join(templates, ["host", "page"], "left").select("page_id", "url", F.array_join(own, "\n").alias("text"))


def hashed(lines: str) -> Column:
    return F.transform(lines, lambda line: F.xxhash64(line))

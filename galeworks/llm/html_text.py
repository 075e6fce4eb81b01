"""The main text of web pages, from a streaming parser and text-to-tag ratios.

Parser events cut a page into blocks (a paragraph, a heading, a list item). Each block
has a ratio of text to tags. The ratios are smoothed along the page with a Gaussian, and
a threshold splits content blocks from the rest. A region is kept whole if content blocks
hold most of its text, so short paragraphs, headings, lists and tables of an article stay
with it. An ``article`` or ``main`` element is one region with all it holds; elsewhere each
``div`` or ``section`` is one. On pages that mark no article, the innermost region around
nearly all content takes its place, and only lists of links inside it are left out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeworks.llm.tables import read

# Elements whose text is never part of an article.
SKIPPED = frozenset("script style noscript template svg nav footer aside form button select textarea "
                    "iframe object head title dialog menu".split())
# Elements that may stand for a region of the page.
REGIONS = frozenset("body article main section div".split())
# Elements that end tags inside them cannot close from within.
SCOPES = REGIONS | {"td", "th"}
# Elements that begin and end a block of text.
BLOCKS = SCOPES | frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd table tr blockquote pre figure figcaption "
                             "header address hr html caption details summary".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose end tag may be left out before each of these start tags.
ENDED = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"},
         "option": {"option"}, "optgroup": {"option", "optgroup"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
         "tr": {"tr", "td", "th", "p"}} | dict.fromkeys(("thead", "tbody", "tfoot"), {"thead", "tbody", "tfoot", "tr", "td", "th", "p"})
# Words in a class, id or role that mark menus, notices, adverts and comments.
MARKED = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|cookie\w*|consent|notice|newsletter|"
                    r"subscribe|popup|modal|menu|nav|navbar|navigation|breadcrumbs?|sidebar|footer|site-header|"
                    r"masthead|comments?|replies|disqus|share|sharing|social|related|widget|search)(?:$|[\s_-])", re.I)
# Inside an article those words count only on these elements: a paragraph, link or table
# cell that carries one is still part of the text.
CONTAINERS = frozenset("div section article ul ol dl details".split())
SMOOTHING = 1.0
# The share of all content that the region standing for the article holds.
ARTICLE_SHARE = 0.8


class Blocks(HTMLParser):
    """Collects ``(region, text, tags, linked)`` blocks while the page streams through.

    ``linked`` counts the characters that stand in links, and ``parents`` holds the region
    around each region.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str, int, int]] = []
        self.open: list[tuple[str, int, bool]] = []  # name, region, skipped
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements of each name
        self.scope_places: list[int] = []
        self.parts: list[str] = []
        self.tags = 0
        self.linked = 0
        self.parents = [0]

    def _end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append((self.open[-1][1] if self.open else 0, text, self.tags, self.linked))
            self.tags = 0
        self.parts, self.linked = [], 0

    def _close_from(self, place: int) -> None:
        for name, _, _ in self.open[place:]:
            self.places[name].pop()
            if name in SCOPES:
                self.scope_places.pop()
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self._end_block()
        if tag in EMPTY:
            self.parts.append(" ")
            return
        while self.open and self.open[-1][0] in ENDED.get(tag, ()):
            self._close_from(len(self.open) - 1)
        region, skipped = self.open[-1][1:] if self.open else (0, False)
        in_article = bool(self.places["article"] or self.places["main"])
        may_be_marked = tag in CONTAINERS if in_article else tag not in ("html", "body", "article", "main")
        skipped = skipped or tag in SKIPPED or may_be_marked and any(
            MARKED.search(value) for name, value in attrs if value and name in ("class", "id", "role"))
        # A header outside an article belongs to the site, inside it to the article.
        skipped = skipped or tag == "header" and not in_article
        if tag == "article" or tag in REGIONS and not in_article:
            self.parents.append(region)
            region = len(self.parents) - 1
        if tag in SCOPES:
            self.scope_places.append(len(self.open))
        self.places[tag].append(len(self.open))
        self.open.append((tag, region, skipped))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self._end_block()
        if not self.places[tag]:
            return
        place = self.places[tag][-1]
        # A stray end tag closes nothing outside its scope.
        if tag in SCOPES or tag in SKIPPED or not self.scope_places or self.scope_places[-1] <= place:
            self._close_from(place)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.parts.append(data)
            if self.places["a"]:
                self.linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def finish(self) -> list[tuple[int, str, int, int]]:
        self.close()
        self._end_block()
        return self.blocks


def content_threshold(ratios: np.ndarray) -> float:
    """Where two clusters of ratios part: between their means, after they settle."""
    cut = float(ratios.mean())
    for _ in range(50):
        low, high = ratios[ratios < cut], ratios[ratios >= cut]
        moved = (low.mean() + high.mean()) / 2 if len(low) and len(high) else cut
        if abs(moved - cut) < 1e-6:
            break
        cut = float(moved)
    return cut


def article_regions(parents: list[int], held: np.ndarray) -> np.ndarray:
    """Marks the innermost region that holds nearly all content, and all regions inside it.

    ``held`` is each region's own content. The page's body is no article: without a smaller
    region nothing is marked.
    """
    within = held.copy()
    for region in range(len(parents) - 1, 0, -1):  # a region comes after the one around it
        within[parents[region]] += within[region]
    inside = np.zeros(len(parents), bool)
    article = int(np.flatnonzero(within >= ARTICLE_SHARE * within[0])[-1])
    if parents[article]:
        inside[article] = True
        for region in range(article + 1, len(parents)):
            inside[region] = inside[parents[region]]
    return inside


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty for a null or empty page."""
    page = Blocks()
    page.feed(html or "")
    blocks = page.finish()
    if not blocks:
        return ""
    sizes = np.array([len(text) for _, text, _, _ in blocks], float)
    ratios = sizes / np.maximum(1, [tags for _, _, tags, _ in blocks])
    reach = np.arange(-3, 4)
    weights = np.exp(-reach ** 2 / (2 * SMOOTHING ** 2))
    weights /= weights.sum()
    smooth = np.convolve(np.pad(ratios, 3, mode="edge"), weights, "valid")
    content = smooth >= content_threshold(smooth)
    regions = np.array([region for region, _, _, _ in blocks])
    total = lambda values: np.bincount(regions, values, minlength=len(page.parents))
    held, size = total(sizes * content), total(sizes)
    linked = total([linked for _, _, _, linked in blocks])
    kept = np.where(article_regions(page.parents, held), linked * 2 < size, held * 2 >= size)
    kept |= held >= 0.5 * held.max()  # the region with most content stays in any case
    return "\n".join(text for region, text, _, _ in blocks if kept[region])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every row of ``pages``.

    Repeated rows are answered each; a page without text gives an empty string.
    """
    @F.pandas_udf("string")
    def article(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return (pages.select("page_id", "url", article("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, data_dir, "pages"))

"""Main text of web pages, with what a site repeats on many of its pages cut out.

Every container element of a page is hashed with all that it holds. Spark counts these subtrees
per host; one that recurs on several pages of its host is part of the site's template, and is
deleted together with elements whose tag or class marks them as menus, notices and the like.
A site may publish an article, or quote a passage, more than once. So articles, paragraphs and
headings are never judged by recurrence, and a subtree counts once for each different element
around it that holds more text: parts of a copied article or page always have the same one. Within an
article, lists and tables stay even if they recur, such as the answers of a quiz.

The time for a page grows with its length alone, however deep or broken its markup is.
"""

from __future__ import annotations

import html as entities
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import saved

#: A subtree belongs to the template if it stands in this many different surroundings. A share of
#: the host's pages is not asked for: a section of a large site has a template too.
LEAST_PAGES = 5

#: Comments, tags, tags that break off at the next one, declarations, text.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/><]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|</?[a-zA-Z][^<>]*+>?|<[!?/][^<>]*+>?|[^<]++|<""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is no markup.
RAW = set("script style textarea title iframe noscript template".split())
#: Hold the whole text of a page, so they are no part of a template.
PAGE_BODIES = {"html", "body", "main", "article"}
CONTAINERS = PAGE_BODIES | set("section div header footer nav aside form table tbody ul ol dl figure details".split())
PROSE = set("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th tr caption figcaption summary address hr option legend".split())
BLOCKS = CONTAINERS | PROSE
LISTS = set("ul ol dl table tbody".split())
#: Start tags that end an open element of the same kind, as HTML leaves out such end tags.
ENDS_OPEN = {tag: {"p"} for tag in BLOCKS - {"td", "th", "tr"}} | {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
    "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"},
}
DROPPED_TAGS = RAW | set("head nav footer aside form button select input label menu dialog object svg canvas video audio".split())
#: Classes, ids and roles that mark an element as no part of the article, alone or with each other and
#: the words of layout below. Paragraphs, headings and the like are never judged by their names.
COMMENT_NAMES = set("comment comments disqus replies reply respond".split())
DROPPED_NAMES = COMMENT_NAMES | set(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr
    notice notices alert popup modal overlay sidebar aside share sharing social related recommended newsletter subscribe
    subscription signup login menu nav navbar navigation breadcrumb breadcrumbs footer pagination pager widget toolbar search
    contentinfo complementary""".split()
)
LAYOUT_NAMES = set(
    """area articles bar block bottom box button buttons col column container content desktop form group inner item items left
    links list main media mobile module outer page panel post posts primary region right row secondary section site slot small
    stories top unit user widgets wrap wrapper zone""".split()
)
#: The least share of a page's text that its articles hold together; below it they are teasers.
LEAST_ARTICLE = 0.25
#: Outside an article only: within one, they hold its title.
DROPPED_ABOVE = {"header", "masthead", "topbar"}


class Page:
    """Elements of a page in document order, and its blocks of text.

    An element is ``[tag, parent, start, end, names]`` with offsets into the source; a block is
    ``(element, text)``."""

    def __init__(self, source: str) -> None:
        self.source = source
        self.elements: list[list] = [["html", -1, 0, len(source), ()]]
        self.blocks: list[tuple[int, str]] = []
        self._stack = [0]
        # Where the open elements of each tag, and the open containers, stand in the stack.
        self._open_tags: dict[str, list[int]] = defaultdict(list)
        self._containers = [0]
        self._text: list[str] = []
        at = 0
        while match := _TOKEN.match(source, at):
            at = match.end()
            tag = match[2]
            if tag is None:
                if match[0][0] != "<" or match[0] == "<":
                    self._text.append(match[0])
                continue
            tag = tag.lower()
            if match[1]:
                self._close({tag}, match.start(), at)
            elif tag in VOID:
                self._flush() if tag == "hr" else self._text.append(" " if tag == "br" else "")
            else:
                if tag in ENDS_OPEN:
                    self._close(ENDS_OPEN[tag], match.start(), match.start())
                self._open(tag, match)
                if tag in RAW:
                    end = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(source, at)
                    at = end.end() if end else len(source)
                    self._pop(len(self._stack) - 1, at)
        self._flush()

    def _open(self, tag: str, match: re.Match) -> None:
        if tag in BLOCKS:
            self._flush()
        names = [(kind.lower(), a or b or c) for kind, a, b, c in _ATTRIBUTE.findall(match[3])] if "=" in match[3] else ()
        self._open_tags[tag].append(len(self._stack))
        if tag in CONTAINERS:
            self._containers.append(len(self._stack))
        self._stack.append(len(self.elements))
        self.elements.append([tag, self._stack[-2], match.start(), len(self.source), names])

    def _pop(self, depth: int, end: int) -> None:
        """End all open elements from ``depth`` on."""
        for k in self._stack[depth:]:
            self.elements[k][3] = end
            self._open_tags[self.elements[k][0]].pop()
        del self._stack[depth:]
        while self._containers[-1] >= depth:
            self._containers.pop()

    def _close(self, tags: set[str], end: int, behind: int) -> None:
        """End the innermost open element of one of ``tags``, and all within it.

        One without an end tag of its own can't be ended across a container."""
        depth = max((self._open_tags[tag][-1] for tag in tags if self._open_tags.get(tag)), default=0)
        if depth and (tags & CONTAINERS or depth > self._containers[-1]):
            if any(self.elements[k][0] in BLOCKS for k in self._stack[depth:]):
                self._flush()
            closed = self._stack[depth]
            self._pop(depth, end)
            self.elements[closed][3] = behind

    def _flush(self) -> None:
        text = " ".join(entities.unescape("".join(self._text)).split())
        if text:
            self.blocks.append((self._stack[-1], text))
        self._text = []

    @cached_property
    def sizes(self) -> tuple[list[int], list[int]]:
        """Characters of text in each element, and those of them that are in lists or tables."""
        size, listed, in_list = [0] * len(self.elements), [0] * len(self.elements), []
        for tag, parent, *_ in self.elements:
            in_list.append(tag in LISTS or (parent >= 0 and in_list[parent]))
        for at, text in self.blocks:
            size[at] += len(text)
            listed[at] += len(text) * in_list[at]
        for k in range(len(self.elements) - 1, 0, -1):
            size[self.elements[k][1]] += size[k]
            listed[self.elements[k][1]] += listed[k]
        return size, listed

    @cached_property
    def hashes(self) -> dict[int, int]:
        """A hash of each container's source, in which inner containers stand as their hashes."""
        inner, around = defaultdict(list), [0]
        for k, (tag, parent, *_) in enumerate(self.elements[1:], start=1):
            around.append(parent if self.elements[parent][0] in CONTAINERS else around[parent])
            if tag in CONTAINERS:
                inner[around[k]].append(k)
        found = {}
        for k in range(len(self.elements) - 1, -1, -1):
            tag, _, at, end, _ = self.elements[k]
            if tag in CONTAINERS:
                digest = blake2b(digest_size=8)
                for part in inner[k]:
                    digest.update(self.source[at : self.elements[part][2]].encode("utf-8", "replace"))
                    digest.update(found[part].to_bytes(8, "big", signed=True))
                    at = self.elements[part][3]
                digest.update(self.source[at:end].encode("utf-8", "replace"))
                found[k] = int.from_bytes(digest.digest(), "big", signed=True)
        return found

    def judged(self, template: frozenset[int] = frozenset()) -> tuple[list[bool], list[bool]]:
        """For each element: whether it is dropped, and whether it is inside an article."""
        dropped, inside = [], []
        for k, (tag, parent, _, _, names) in enumerate(self.elements):
            article = tag in ("article", "main") or (parent >= 0 and inside[parent])
            drop = parent >= 0 and dropped[parent] or tag in DROPPED_TAGS or (tag == "header" and not article)
            if not drop and names and tag not in PAGE_BODIES | PROSE:
                drop = self._unwanted(tag, names, article)
            if not drop and template and tag in CONTAINERS - PAGE_BODIES and self.hashes[k] in template:
                drop = not article or self.sizes[0][k] > self.sizes[1][k]
            dropped.append(drop)
            inside.append(article)
        return dropped, inside

    @staticmethod
    def _unwanted(tag: str, names: list[tuple[str, str]], article: bool) -> bool:
        for kind, value in names:
            # The id of a section in an article names its topic.
            unwanted = COMMENT_NAMES if (kind, tag, article) == ("id", "section", True) else DROPPED_NAMES
            unwanted = unwanted if article else unwanted | DROPPED_ABOVE
            for name in value.split():
                parts = {part for part in re.split("[-_]+", re.sub("([a-z])([A-Z])", r"\1-\2", name).lower()) if part.isalpha()}
                if name.lower() in unwanted or (parts & unwanted and parts <= unwanted | LAYOUT_NAMES):
                    return True
        return False

    def subtrees(self) -> set[tuple[int, int]]:
        """Hashes of the containers with text that are not dropped anyway, and of what is around each."""
        dropped, _ = self.judged()
        size, _ = self.sizes
        larger, found = [0], set()
        for k, (tag, parent, *_) in enumerate(self.elements[1:], start=1):
            # The nearest container around this element that holds more text.
            is_larger = size[parent] > size[k] and self.elements[parent][0] in CONTAINERS
            larger.append(parent if is_larger or parent == 0 else larger[parent])
            if size[k] and not dropped[k] and tag in CONTAINERS - PAGE_BODIES:
                found.add((self.hashes[k], self.hashes[larger[k]]))
        return found

    def main_text(self, template: frozenset[int] = frozenset()) -> str:
        """The blocks of the articles, or of the whole body if they hold little of its text.

        A page of which the template would leave nothing is all text."""
        dropped, inside = self.judged(template)
        kept = [(at, text) for at, text in self.blocks if not dropped[at]]
        if template and not kept:
            return self.main_text()
        article = [text for at, text in kept if inside[at]]
        if sum(map(len, article)) < LEAST_ARTICLE * sum(len(text) for _, text in kept):
            article = []
        return "\n".join(article or [text for _, text in kept])


def _host(url: str | None) -> str:
    return re.sub(r"^[a-z][a-z0-9+.-]*://|[/?#].*$", "", (url or "").strip().lower(), flags=re.DOTALL)


def site_templates(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``page_id`` and ``template``: the page's subtrees that recur on its host."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: tuple[list, ...] = ([], [], [], [])
            for page_id, url, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                page = Page(source or "")
                for subtree, around in page.subtrees():
                    for column, value in zip(rows, (page_id, _host(url), subtree, around), strict=True):
                        column.append(value)
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
            columns = [pa.array(values, kind) for values, kind in zip(rows, kinds, strict=True)]
            yield pa.record_batch(columns, names=["page_id", "host", "subtree", "around"])

    found = saved(pages.mapInArrow(hashed, "page_id long, host string, subtree long, around long"), "subtrees")
    recurring = found.groupBy("host", "subtree").agg(F.count_distinct("around").alias("n")).filter(F.col("n") >= least_pages)
    return found.join(recurring, ["host", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("template"))


def page_texts(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    White space within a block becomes one space, and blocks are joined by a line break. A null
    ``html`` gives an empty text. Pages without a url share the host without a name."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                Page(source or "").main_text(frozenset(template or ()))
                for source, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True)
            ]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    templates = saved(site_templates(pages, least_pages), "templates")
    return pages.join(templates, "page_id", "left").mapInArrow(extract, "page_id long, url string, text string")

"""Main text of web pages, from the containers that a host's pages agree on.

Every page scores its containers and votes for the tag-class path of the best
one.  Spark sums the votes by host, and each page is then read again at its
host's winning path, so that a page with a short article and long boilerplate is
read like the others of its site.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.lineage import broadcast_if_small, durable
from cartwise.llm.url_filter import host_of

#: Elements whose whole content is no article text.
DROPPED = frozenset(
    "head title nav header footer aside form menu dialog button select textarea noscript template iframe object svg math canvas audio video".split()
)
#: Elements that start and end a block of text.
BREAKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre caption figcaption hr address summary".split())
CONTAINERS = frozenset(
    "html body main article section div ul ol dl table thead tbody tfoot blockquote figure details fieldset center".split()
)
#: Words that mark what is no article text, as a whole class, id or role or as its last word.
MARKS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent
    notice notices alert popup modal overlay newsletter subscribe subscription signup login share sharing social sidebar
    complementary widget related recommended trending menu nav navbar navigation breadcrumb breadcrumbs pagination pager
    footer contentinfo header masthead comment comments respond reply replies disqus toolbar hidden""".split()
)
#: Last words of names that are marked by their first word, as in ``comment-list``.
PLACES = frozenset(
    """area bar block body bottom box button buttons container content form group inner item items left link links list
    main outer panel posts right row section slot text thread top unit widget wrap wrapper""".split()
)
#: Words that mark an article.
ARTICLE = frozenset("article content post entry story main body text".split())
#: Elements of a path that count, from the container upwards.
PATH_STEPS = 8

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _names(attributes: str) -> list[tuple[str, str]]:
    """Kind and value of each class, id and role."""
    return [(k.lower(), v.strip("\"'")) for k, v in _NAMES.findall(attributes)] if attributes else []


def _marks(names: list[tuple[str, str]]) -> set[str]:
    """Words by which names mark what is no article: ``ad``, ``site-footer``, ``comment-list``, but not ``share-price``."""
    found = set()
    for _, value in names:
        for name in value.split():
            words = [w.lower() for w in _PART.findall(name)]
            if words and words[-1] in MARKS:
                found.add(words[-1])
            elif words and words[0] in MARKS and words[-1] in PLACES:
                found.add(words[0])
            elif "".join(words) in MARKS:
                found.add("".join(words))
    return found


class _Container:
    __slots__ = ("tag", "parent", "path", "words", "dropped", "by_mark", "weight", "depth")

    def __init__(self, tag: str, parent: _Container | None, attributes: str) -> None:
        names = _names(attributes)
        self.tag, self.parent = tag, parent
        self.words = {w.lower() for _, v in names for w in _PART.findall(v)}
        classes = ".".join(sorted(re.sub(r"\d+", "0", c) for k, v in names if k == "class" for c in v.split()))
        self.path = ((parent.path if parent else ()) + (f"{tag}.{classes}" if classes else tag,))[-PATH_STEPS:]
        self.depth = parent.depth + 1 if parent else 0
        inside = parent is not None and parent.in_article()
        self.dropped = (tag in DROPPED and not (tag == "header" and inside)) or bool(attributes and _HIDDEN.search(attributes))
        marks = _marks(names)
        if marks == {"header"} and (inside or self.words & ARTICLE):
            marks = set()
        self.by_mark = bool(marks) and tag not in ("html", "body", "main", "article") or (tag == "article" and bool(marks & {"comment", "comments", "reply"}))
        self.weight = 0

    def in_article(self) -> bool:
        at: _Container | None = self
        for _ in range(PATH_STEPS):
            if at is None:
                return False
            if at.tag in ("article", "main"):
                return True
            at = at.parent
        return False


def read_page(page: str) -> tuple[list[_Container], list[tuple[str, _Container]]]:
    """Containers of a page, parents first, and its blocks of text with the container of each."""
    root = _Container("", None, "")
    here, containers, blocks = root, [root], []
    open_tags: dict[str, int] = {}
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append((text, here))
                here.weight += max(1, len(text) - linked)
            parts.clear()
        linked = 0

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            piece = page[at : found.start()]
            parts.append(piece)
            linked += len(piece) * in_link
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not found[2]
        elif tag in BREAKS:
            flush()
            if here.tag in BREAKS and (tag == here.tag or here.tag == "p" and not found[2]):
                open_tags[here.tag] -= 1
                here = here.parent
            if not found[2] and found[4] and (_marks(_names(found[4])) or _HIDDEN.search(found[4])):
                here = _Container(tag, here, found[4])
                containers.append(here)
                open_tags[tag] = open_tags.get(tag, 0) + 1
        elif tag in CONTAINERS or tag in DROPPED:
            flush()
            if not found[2]:
                if here.tag == "p" and tag in CONTAINERS:  # a paragraph ends where a container starts
                    open_tags["p"] -= 1
                    here = here.parent
                if not found[4].endswith("/") or tag in CONTAINERS:
                    here = _Container(tag, here, found[4])
                    containers.append(here)
                    open_tags[tag] = open_tags.get(tag, 0) + 1
            elif open_tags.get(tag):
                while here.tag != tag:
                    open_tags[here.tag] -= 1
                    here = here.parent
                open_tags[tag] -= 1
                here = here.parent
    parts.append(page[at:])
    flush()

    holds_article = set()
    for c in reversed(containers):
        if c.parent is not None and (c.tag in ("article", "main") and not c.by_mark or id(c) in holds_article):
            holds_article.add(id(c.parent))
    for c in containers:
        c.dropped |= (c.by_mark and id(c) not in holds_article) or (c.parent is not None and c.parent.dropped)
    for c in reversed(containers):
        if c.dropped:
            c.weight = 0
        elif c.parent is not None:
            c.parent.weight += c.weight
    return containers, blocks


def best_container(containers: list[_Container]) -> tuple[_Container, float]:
    """The container that most likely holds the article, and its score.

    The score is its share of the page's text outside links, half as much again
    if its tag or names speak of an article.  Of containers with the same text the
    innermost is taken; one that leaves out any of it, such as a title, is not.
    """
    whole = max(1, containers[0].weight)

    def score(c: _Container) -> float:
        speaks = c.tag in ("article", "main") or bool(c.words & ARTICLE)
        return c.weight / whole * (1.5 if speaks else 1.0)

    best = max(containers, key=lambda c: (score(c), c.depth))
    return best, score(best)


def article_text(page: str, path: str | None) -> str:
    """Text of the containers at ``path``, or of the page's best one if it has none there."""
    containers, blocks = read_page(page)
    chosen = {id(c) for c in containers if not c.dropped and c.weight and " ".join(c.path) == path}
    if not chosen:
        chosen = {id(best_container(containers)[0])}
    for c in containers:
        if c.parent is not None and id(c.parent) in chosen:
            chosen.add(id(c))
    return "\n".join(text for text, c in blocks if id(c) in chosen and not c.dropped)


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [best_container(read_page(page or "")[0]) for page in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([" ".join(c.path) for c, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
            names=["host", "path", "score"],
        )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [article_text(page or "", path) for page, path in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )


def host_paths(pages: DataFrame) -> DataFrame:
    """``host, path``: the path with the highest sum of scores over the host's pages."""
    votes = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(_vote, "host string, path string, score double")
    sums = votes.where("score > 0").groupBy("host", "path").agg(F.sum(F.round("score", 6).cast("decimal(20,6)")).alias("votes"))
    return sums.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    Blocks are joined by a line feed, white space within a block is one space.
    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts and
    comments are left out.  A NULL or empty page has the text ''.  Pages without a
    host vote together.  Repeated pages vote each time.  Other columns are ignored.
    """
    paths = broadcast_if_small(durable(host_paths(pages)), 100_000)
    read = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(paths, "host", "left")
    return read.select(F.col("page_id").cast("long"), "url", "html", "path").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long"
    )

"""Main text of web pages, found by consensus of the pages of a host.

Each page is read into a tree and its containers are scored by the plain text they
hold outside links and page furniture.  The best container's path of tags and classes,
without numbers, is the page's vote.  Spark counts the votes per host.  Then every page
is read again and the text is taken from the first of its host's winning paths that it
has, or else from its own best container.

Names such as ``sidebar`` mark furniture, but layouts also name the wrappers of whole
articles so.  A name therefore counts for nothing on a page where the elements that bear
it hold the article; forms are judged alike.  An identifier made from a heading, as in
``<section id="related-work">``, is no mark either.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article body center content div main section table tbody td tr".split())
#: Elements that never hold an article's text, and words of class, id and role that mark such parts.
FURNITURE = frozenset("aside audio button canvas datalist dialog footer frame head iframe input menu nav noscript object "
                      "option script select style svg template textarea title video".split())
MARKS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
                  "consent contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter "
                  "notice notices pager pagination popup promo promoted recommended related reply replies search share sharing "
                  "sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split())
BLOCKS = CONTAINERS | {"ul", "ol", "dl"}
TITLES = frozenset("h1 h2 h3 h4 h5 h6".split())
ENDS_WITH = {"p": "p", "li": "li", "dt": "dt", "dd": "dt", "tr": "tr", "td": "td", "th": "td", "option": "option"}


def marks(names: str) -> dict[str, frozenset[str]]:
    """The names among those of an element that have words of furniture, with these words."""
    found = {n.lower(): frozenset(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", n).lower())) & MARKS for n in names.split()}
    return {n: words for n, words in found.items() if words}


def slug(text: str) -> str:
    """A heading as identifiers are made from it."""
    return "-".join(re.findall(r"\w+", text.lower().replace("_", "-")))


class Open(NamedTuple):
    """An element that has not ended: its container, what holds for all in it, and where its enclosing ones are."""

    tag: str
    node: int = -1          # its own place in ``Page.nodes``, or -1
    out: bool = False       # in furniture
    link: bool = False
    article: bool = False   # in an article or main element
    block: int = -1         # place in ``Page.open`` of the nearest block, itself included
    holder: int = -1        # the nearest container in ``Page.nodes``, itself included
    containers: int = 0     # how many container elements are open up to here


class Page(HTMLParser):
    """The containers of a page and its text in page order.

    Each tag costs the same however deep it lies.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.use: list[int] = []
        self.open: list[Open] = []
        self.places: dict[str, list[int]] = {}
        self.titles: list[list[int]] = []
        self.nodes: list[dict] = []
        self.marked: list[dict] = []
        self.marked_open: list[tuple[int, int]] = []
        self.headings: list[int] = []
        self.articles: dict[str, int] = {}
        self.feed(html)
        self.close()
        while self.open:
            self._end()
        self._drop_furniture()

    def _end(self) -> None:
        tag, node, *_ = self.open.pop()
        self.places[tag].pop()
        if node >= 0:
            self.nodes[node]["end"] = len(self.parts)
        if tag in TITLES:
            self.titles[-1][1] = len(self.parts)
        if self.marked_open and self.marked_open[-1][0] == len(self.open):
            self.marked[self.marked_open.pop()[1]]["end"] = len(self.parts)
        if tag not in INLINE:
            self._put(" ", 0)

    def _sizes(self, kind: int = 2) -> list[int]:
        """The plain text (or with 1 that of links) before each part, and that of the page."""
        size = [0]
        for part, use in zip(self.parts, self.use):
            size.append(size[-1] + (len(part.strip()) if use == kind else 0))
        return size

    def _drop_furniture(self) -> None:
        """Take out the marked elements, but for those whose names hold the article on this page.

        A name holds it if its elements have most of the plain text, a main heading or the
        first article.  One that is nothing but a word of furniture (``comments``) must
        have nearly all text or such a sign, and leave no sign outside.
        """
        size, signs = self._sizes(), sorted([*self.headings, *self.articles.values()])
        starts = [a for a, _ in self.titles]
        for m in self.marked:
            first = bisect_left(starts, m["start"])
            if m["id"] in m["names"] and m["id"] not in MARKS and first < len(starts) and starts[first] < m["end"] \
                    and slug("".join(self.parts[slice(*self.titles[first])])) == slug(m["id"]):
                del m["names"][m["id"]]
        self.marked = [m for m in self.marked if m["names"]]
        spans: dict[str, list[tuple[int, int]]] = {}
        for m in self.marked:
            for name in m["names"]:
                known = spans.setdefault(name, [])
                if not known or m["start"] >= known[-1][1]:
                    known.append((m["start"], m["end"]))
        holds = set()
        for name, parts in spans.items():
            held = sum(size[b] - size[a] for a, b in parts)
            inside = sum(bisect_left(signs, b) - bisect_left(signs, a) for a, b in parts)
            most = 0.9 if name in MARKS else 0.5
            if (held > most * size[-1] or inside) and (name not in MARKS or inside == len(signs)):
                holds.add(name)
        gone, end = [], 0
        for m in self.marked:
            excused = frozenset().union(*(words for name, words in m["names"].items() if name in holds))
            if m["start"] >= end and not frozenset().union(*m["names"].values()) <= excused:
                gone.append((m["start"], end := m["end"]))
        for a, b in gone:
            self.use[a:b] = [0] * (b - a)
        starts = [a for a, _ in gone]
        out = lambda at: (i := bisect_left(starts, at + 1)) > 0 and at < gone[i - 1][1]
        self.nodes = [n for n in self.nodes if not out(n["start"])]
        self.headings = [h for h in self.headings if not out(h)]
        for n in self.nodes:
            n["heading"] = bisect_left(self.headings, n["start"]) < bisect_left(self.headings, n["end"])

    def _put(self, text: str, use: int) -> None:
        self.parts.append(text)
        self.use.append(use)

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._put(" ", 0)
        if tag in VOID:
            return
        if tag not in INLINE:
            block = self.open[-1].block if self.open else -1
            same = {"p"} | ({ENDS_WITH[tag], tag} if tag in ENDS_WITH else set())
            inside = [places[i] for places in map(self.places.get, same) if places and (i := bisect_left(places, block + 1)) < len(places)]
            while inside and len(self.open) > min(inside):
                self._end()
        known = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        named = " ".join(v for k, v in known.items() if k != "id" or tag not in TITLES)
        names = {} if tag in ("html", "body") else marks(named) | ({"<form>": frozenset(["form"])} if tag == "form" else {})
        above = self.open[-1] if self.open else Open("")
        out = above.out or tag in FURNITURE or "hidden" in known or (tag == "header" and not above.article)
        if names and not out:
            self.marked_open.append((len(self.open), len(self.marked)))
            self.marked.append({"names": names, "id": known.get("id", "").lower(), "start": len(self.parts), "end": None})
        node = -1
        if tag in CONTAINERS and not out:
            node = len(self.nodes)
            name = ".".join([tag, *sorted(re.sub(r"\d+", "#", known.get("class", "").lower()).split())])
            path = f"{self.nodes[above.holder]['path']}>{name}" if above.holder >= 0 else name
            self.nodes.append({"path": hashlib.md5(path.encode()).hexdigest(), "tag": tag, "start": len(self.parts), "end": None, "heading": False})
        if tag == "h1" and not out:
            self.headings.append(len(self.parts))
        if tag in TITLES:
            self.titles.append([len(self.parts), len(self.parts)])
        if tag in ("article", "main") and not out and not names:
            self.articles.setdefault(tag, len(self.parts))
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(Open(tag, node, out, above.link or tag == "a", above.article or tag in ("article", "main"),
                              len(self.open) if tag in BLOCKS else above.block, node if node >= 0 else above.holder,
                              above.containers + (tag in CONTAINERS)))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        places = self.places.get(tag)
        if not places or (tag in INLINE or tag == "p") and self.open[-1].containers > self.open[places[-1]].containers:
            return
        at = places[-1]
        while len(self.open) > at:
            self._end()

    def handle_data(self, data):
        around = self.open[-1] if self.open else Open("")
        self._put(data, 0 if around.out else 1 if around.link else 2)

    def text(self, node: dict | None) -> str:
        """The text of a container, without furniture, white space made single spaces."""
        a, b = (node["start"], node["end"]) if node else (0, len(self.parts))
        return " ".join("".join(p for p, u in zip(self.parts[a:b], self.use[a:b]) if u or p == " ").split())

    def by_path(self, path: str) -> str | None:
        """The text of the containers with this path, if they are the article: they hold the main heading or most of the plain text."""
        nodes = [n for n in self.nodes if n["path"] == path]
        size = self._sizes()
        if any(n["heading"] for n in nodes) or 2 * sum(size[n["end"]] - size[n["start"]] for n in nodes) > size[-1]:
            return " ".join(filter(None, map(self.text, nodes)))
        return None

    def best(self) -> dict | None:
        """The container of the article.

        The smallest one with most of the page's plain text, and its main heading if there
        is one, is widened by what else belongs to the article, such as a title and a lead.
        """
        size = self._sizes()
        total = size[-1]
        heading = any(n["heading"] for n in self.nodes)
        held = [n for n in self.nodes if size[n["end"]] - size[n["start"]] >= 0.7 * total and n["heading"] >= heading]
        return self._widen(held[-1], size) if held and total else None

    def _widen(self, node: dict, size: list[int]) -> dict:
        """The highest container around ``node`` up to which each adds article text only.

        An ``article`` is taken whole.  Others may not add more links than plain text, and
        the body, which holds the page's columns, no text of other containers.
        """
        links = self._sizes(1)
        best = inner = node
        for n in reversed([n for n in self.nodes if n["start"] <= node["start"] and n["end"] >= node["end"] and n is not node]):
            more, linked = (s[n["end"]] - s[n["start"]] - s[inner["end"]] + s[inner["start"]] for s in (size, links))
            if n["tag"] != "article" and (linked > more or n["tag"] == "body" and self._beside(n, inner)):
                break
            best, inner = n if more or linked else best, n
        return best

    def _beside(self, outer: dict, inner: dict) -> bool:
        """Whether a container in ``outer`` but not in ``inner`` has text."""
        return any(outer["start"] <= n["start"] and n["end"] <= outer["end"] and (n["end"] <= inner["start"] or n["start"] >= inner["end"])
                   and any(u and p.strip() for p, u in zip(self.parts[n["start"]:n["end"]], self.use[n["start"]:n["end"]])) for n in self.nodes)


def main_texts(pages: DataFrame, paths: int = 3) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``.

    pages: ``page_id``, ``url`` and ``html``; other columns are ignored.  paths: how many
    winning paths of a host are tried; a page that holds its article elsewhere goes by its own
    best container.  Pages without html or without text get an empty
    string; pages without a host vote together.  Rows that repeat are read each.
    """
    def vote(batches):
        for batch in batches:
            best = [Page(h).best() if h else None for h in batch["html"].to_pylist()]
            yield pa.record_batch({"host": batch["host"], "path": pa.array([b and b["path"] for b in best], pa.string())})

    def extract(batches):
        for batch in batches:
            texts = []
            for html, winners in zip(batch["html"].to_pylist(), batch["winners"].to_pylist()):
                page = Page(html or "")
                texts.append(next(filter(None, map(page.by_path, winners or [])), None) or page.text(page.best()))
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())})

    ship_package(pages.sparkSession)
    rows = pages.select("page_id", "url", "html", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#]*)", 1)).alias("host"))
    votes = rows.select("host", "html").mapInArrow(vote, "host string, path string").filter("path is not null").groupBy("host", "path").count()
    rank = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("count"), "path"))
    winners = (votes.withColumn("rank", rank).filter(F.col("rank") <= paths).groupBy("host")
               .agg(F.array_sort(F.collect_list(F.struct("rank", "path")))["path"].alias("winners")))
    kinds = dict(rows.dtypes)
    return rows.join(winners, "host", "left").select("page_id", "url", "html", "winners").mapInArrow(
        extract, f"page_id {kinds['page_id']}, url string, text string")

"""Main text of web pages by minimum-cut labelling of their blocks.

A page is a sequence of text blocks.  What a linear classifier finds for or against each
block becomes its capacity from the source (content) or to the sink (boilerplate).  Edges
between neighbouring blocks, and between blocks and the elements that hold them, make it
cheap to give near blocks the same label.  The minimum cut is the best labelling.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser
from math import log1p

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerbook.llm.common import read_table

#: Elements that hold blocks and may say what they are.
CONTAINERS = {"article", "aside", "blockquote", "dialog", "div", "fieldset", "figure", "footer", "form",
              "header", "main", "menu", "nav", "ol", "section", "table", "ul"}
BREAKS = CONTAINERS | {"address", "body", "caption", "dd", "details", "dl", "dt", "figcaption", "h1", "h2",
                       "h3", "h4", "h5", "h6", "head", "hr", "html", "legend", "li", "p", "pre", "summary",
                       "tbody", "td", "tfoot", "th", "thead", "tr"}
HIDDEN = {"button", "canvas", "datalist", "head", "iframe", "noscript", "object", "script", "select", "style",
          "svg", "template", "textarea", "title"}
CHROME = {"aside", "dialog", "footer", "menu", "nav"}
ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar",
         "navigation", "search", "toolbar"}
#: Words in class names and ids that tell what an element is for.
COMMENTS = {"comment", "commentlist", "comments", "disqus", "replies", "respond"}
OTHER = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "consent",
         "cookie", "cookies", "cta", "footer", "gdpr", "header", "login", "masthead", "menu", "modal", "nav",
         "navbar", "navigation", "newsletter", "notice", "notices", "pager", "pagination", "popup", "promo",
         "promoted", "recommended", "related", "search", "share", "sharing", "sidebar", "signup", "social",
         "sponsor", "sponsored", "subscribe", "subscription", "tags", "teaser", "toolbar", "widget"}
#: Words that go with those without changing what they say.
PLACES = {"area", "articles", "bar", "block", "bottom", "box", "buttons", "container", "content", "form", "global",
          "icons", "inner", "item", "items", "left", "links", "list", "main", "page", "panel", "posts", "primary",
          "right", "secondary", "section", "site", "slot", "stories", "top", "wrap", "wrapper"}
PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
BODY = re.compile(r"article|content|entry|post|story", re.I)
#: What may stand in a hidden element whose end tag can be left out; any other tag ends it.
INSIDE = {"head": HIDDEN | {"base", "link", "meta"}, "select": {"hr", "optgroup", "option"},
          "datalist": {"option"}, "title": set()}

# What the classifier adds for (above 0) or against a block being content.
IN_ARTICLE, IN_BODY, IN_CHROME, MAYBE_CHROME = 4.0, 1.5, -5.0, -0.5
PER_WORD, NO_WORDS, ALL_LINKS = 0.6, -0.8, -3.0
# Cost of labelling apart: neighbours, a block and its element, an element and the one around it.
NEXT, HELD, AROUND = 0.4, 0.6, 0.3


class _Blocks(HTMLParser):
    """Splits a page into (text, share of it in links, evidence, element) blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, float, float, int]] = []
        self.around = [0]                       # the element around each element
        self.open = [("", 0, 0.0, False)]       # tag, element, evidence, whether that is final
        self.text: list[str] = []
        self.linked = self.links = 0
        self.hidden: list[tuple[str, list[str]]] = []  # hidden elements, and what is open in them

    def finish(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, element, evidence, _ = self.open[-1]
            self.blocks.append((text, min(1.0, self.linked / len(text)), evidence, element))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        while self.hidden and (tag not in INSIDE.get(self.hidden[-1][0], {tag})
                               or self.hidden[-1][0] == "button" and tag in BREAKS | {"button"}):
            self.hidden.pop()
        if tag in HIDDEN:
            self.hidden.append((tag, []))
        if self.hidden:
            if tag in BREAKS:
                self.hidden[-1][1].append(tag)
            return
        if tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.links += 1
        if tag in BREAKS:
            self.finish()
        if tag in CONTAINERS:
            self.around.append(self.open[-1][1])
            self.open.append((tag, len(self.around) - 1, *self._evidence(tag, dict(attrs))))

    def _evidence(self, tag: str, attrs: dict) -> tuple[float, bool]:
        _, _, evidence, final = self.open[-1]
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
        words = [{w.lower() for w in PARTS.findall(name)} for name in names.split()]
        role = (attrs.get("role") or "").lower()
        if final:
            return evidence, True
        if tag in CHROME or role in ROLES or "hidden" in attrs or any(w & COMMENTS for w in words):
            return IN_CHROME, True
        if any(w & OTHER and w <= OTHER | PLACES for w in words):
            return IN_CHROME, False
        if tag in ("article", "main") or role == "main":
            return IN_ARTICLE, False
        if tag in ("form", "header"):
            return IN_CHROME, False
        if any(w & OTHER for w in words):  # as in "related-work": the text itself may outweigh this
            return evidence + MAYBE_CHROME, False
        return (IN_BODY if not evidence and BODY.search(names) else evidence), False

    def handle_endtag(self, tag: str) -> None:
        while self.hidden:
            element, inside = self.hidden[-1]
            if tag in inside:
                while inside.pop() != tag:
                    pass
                return
            if tag == element:
                self.hidden.pop()
                return
            if not any(tag == h or tag in i for h, i in self.hidden[:-1]) and not any(tag == o[0] for o in self.open):
                return
            self.hidden.pop()  # the end of an element around it ends it too
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BREAKS:
            self.finish()
        if tag in CONTAINERS and any(o[0] == tag for o in self.open):
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked += len(data.strip())


def source_side(n: int, edges: list[tuple[int, int, float, float]], source: int, sink: int) -> list[bool]:
    """Which of ``n`` nodes are on the source's side of a minimum cut.

    ``edges`` are (from, to, capacity, capacity back).  Flow is sent along shortest paths,
    level by level, until none is left.
    """
    to, room, out = [], [], [[] for _ in range(n)]
    for a, b, there, back in edges:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to += [b, a]
        room += [there, back]
    while True:
        level = [-1] * n
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level]
        tried, path, at = [0] * n, [], source
        while True:
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                first = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                at = to[path[first] ^ 1]
                del path[first:]
            elif tried[at] < len(out[at]):
                e = out[at][tried[at]]
                if room[e] > 1e-9 and level[to[e]] == level[at] + 1:
                    path.append(e)
                    at = to[e]
                else:
                    tried[at] += 1
            elif path:
                at = to[path.pop() ^ 1]
                tried[at] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """The page's content blocks, one a line; empty for a page without any."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.finish()
    blocks = page.blocks
    if not blocks:
        return ""
    costs = [evidence + NO_WORDS + PER_WORD * log1p(text.count(" ")) + ALL_LINKS * links
             for text, links, evidence, _ in blocks]
    if min(costs) > 0:
        return "\n".join(b[0] for b in blocks)
    n = len(blocks)
    source, sink = n + len(page.around), n + len(page.around) + 1
    edges = [(source, i, c, 0.0) if c > 0 else (i, sink, -c, 0.0) for i, c in enumerate(costs)]
    edges += [(i, i + 1, NEXT, NEXT) for i in range(n - 1) if blocks[i][3] == blocks[i + 1][3]]
    edges += [(i, n + b[3], HELD, HELD) for i, b in enumerate(blocks)]
    edges += [(n + e, n + up, AROUND, AROUND) for e, up in enumerate(page.around) if e]
    content = source_side(sink + 1, edges, source, sink)
    return "\n".join(b[0] for b, kept in zip(blocks, content) if kept)


def extract(df: DataFrame, html: str = "html") -> DataFrame:
    """Replace column ``html`` by ``text`` and its length ``n_chars``; a null page has no text."""
    rest = df.drop(html, "text", "n_chars")

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [main_text(h.as_py()) for h in batch.column("_html")]
            out = batch.drop_columns(["_html"])
            yield pa.RecordBatch.from_arrays(
                [*out.columns, pa.array(text, pa.string()), pa.array(map(len, text), pa.int64())],
                [*out.schema.names, "text", "n_chars"])

    return df.select(*[F.col(f"`{c}`") for c in rest.columns], F.col(html).alias("_html")).mapInArrow(
        pages, rest.schema.add("text", "string").add("n_chars", "long"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every captured web page."""
    return extract(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))

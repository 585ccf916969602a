"""Main text of web pages by a tree-structured graphical model over the DOM.

The nodes are a page's block elements; each is content or not. A node's own features (tag,
words of its class and id, length and link share of its text) speak for or against, and a
potential on every parent-child edge lets neighbours agree. Sum-product messages from the
leaves to the root and back give each node's exact probability of being content, and the text
of nodes at 0.5 or more is the result.

The weights are fitted by likelihood on labelled pages: HTML in which the content blocks carry
the attribute ``data-main``. ``sample_pages`` builds such pages in many layouts; pass your
own to fit a site.

A block's text has its character references decoded and white space turned into single
spaces; blocks are joined in page order by a space. Scripts, styles, templates, drawings,
comments, forms, buttons, field labels and the head are never text. Null and empty pages give
the empty text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Formulas stand within a line, as do all their parts.
MATH = frozenset("math maction annotation annotation-xml menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
INLINE = MATH | frozenset("a abbr acronym b bdi bdo big br button cite code data del dfn em font i img ins kbd label mark q s samp select small span strike strong sub sup textarea time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style noscript template title svg iframe object canvas audio video button label legend select textarea datalist".split())
#: Some sites wrap the whole page in one form; a form around one of these is no form to a reader.
LAYOUT = frozenset("main article nav h1".split())
#: What may stand in a head. Anything else ends it, as </head> can be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: An opening tag ends these open elements, if no element of the second set lies between.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
BUCKETS = 1 << 12
PAGES = 500


class Page(HTMLParser):
    """A page's block elements: parents, features, and text runs in page order."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.tags, self.parent, self.names, self.main = ["root"], [-1], [[]], [False]
        self.open = [("root", 0)]  # (tag, its block node)
        self.runs: list[tuple[int, str]] = []
        self.linked, self.size = [0], [0]
        self.hidden = self.links = 0
        self.buffer: list[str] = []
        self.feed(html or "")
        self.close()
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self.buffer).split())
        if text:
            self.runs.append((self.open[-1][1], text))
            self.size[self.open[-1][1]] += len(text)
        self.buffer = []

    def _end(self, at: int) -> None:
        """Close the open elements from place ``at`` on."""
        if any(tag not in INLINE for tag, _ in self.open[at:]):
            self._flush()
        for tag, _ in self.open[at:]:
            self.hidden -= tag in UNSEEN
            self.links -= tag == "a"
        del self.open[at:]

    def _end_head(self) -> None:
        if self.open[-1][0] == "head":
            self._end(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in VOID:
            if tag != "wbr":  # a place where a long word may be broken, not a space
                self.buffer.append(" ")
            return
        ends, stops = CLOSES.get(tag, ((), ()))
        if tag not in INLINE and tag not in UNSEEN:
            ends, stops = {*ends, "p"}, {*stops, "table", "button"}
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in ends:
                self._end(at)
                break
            if self.open[at][0] in stops or self.open[at][0] in UNSEEN - {"label"}:
                break  # what lies inside a drawing or a button ends nothing outside it
        node = self.open[-1][1]
        if tag not in INLINE:
            self._flush()
            self.parent.append(node)
            node = len(self.tags)
            self.tags.append(tag)
            given = dict(attrs)
            words = " ".join(given.get(k) or "" for k in ("class", "id", "role", "itemprop"))
            self.names.append(re.findall(r"[a-z]{2,}", re.sub(r"([a-z])([A-Z])", r"\1 \2", words).lower()))
            self.main.append("data-main" in given)
            self.linked.append(0)
            self.size.append(0)
        self.open.append((tag, node))
        self.hidden += tag in UNSEEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                return self._end(at)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.hidden:
            self.buffer.append(data)
            if self.links:
                self.linked[self.open[-1][1]] += len(data)

    def in_form(self) -> list[bool]:
        """Whether each node is part of a form."""
        layout, out = [t in LAYOUT for t in self.tags], [False]
        for i in range(len(self.tags) - 1, 0, -1):
            layout[self.parent[i]] |= layout[i]
        for i in range(1, len(self.tags)):
            out.append(out[self.parent[i]] or (self.tags[i] == "form" and not layout[i]))
        return out

    def features(self) -> list[list[int]]:
        """Active buckets of each node. Length and link share cover what is below it."""
        size, linked = self.size.copy(), self.linked.copy()
        for i in range(len(self.tags) - 1, 0, -1):
            size[self.parent[i]] += size[i]
            linked[self.parent[i]] += linked[i]
        out = []
        for i, tag in enumerate(self.tags):
            length = min(4, size[i].bit_length() // 2)
            share = min(3, 4 * linked[i] // max(size[i], 1))
            given = ["bias", f"tag {tag}", f"length {length}", f"links {share}", f"{tag} links {share}", *(f"name {n}" for n in self.names[i])]
            out.append([zlib.crc32(g.encode()) % BUCKETS for g in given])
        return out


def marginals(unary: np.ndarray, parent: list[int], edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact marginals of a tree of two-valued nodes, parents first.

    ``unary`` is the log weight of value 1 per node, ``edge`` the 2 x 2 log potentials
    (parent, child). Returns P(node = 1) and the summed edge marginals."""
    n = len(parent)
    own = np.stack((np.ones(n), np.exp(np.clip(unary, -30, 30))), 1)
    own /= own.sum(1, keepdims=True)
    (w00, w01), (w10, w11) = np.exp(edge).tolist()
    up = own.tolist()  # belief of a node from its subtree
    sent = [(1.0, 1.0)] * n
    for i in range(n - 1, 0, -1):
        a, b = up[i]
        s = (w00 * a + w01 * b, w10 * a + w11 * b)
        total = s[0] + s[1]
        sent[i] = s = (s[0] / total, s[1] / total)
        p = up[parent[i]]
        c, d = p[0] * s[0], p[1] * s[1]
        up[parent[i]] = [c / (c + d), d / (c + d)]
    full, pairs = [up[0]] + [None] * (n - 1), np.zeros((2, 2))
    for i in range(1, n):
        p, s, (a, b) = full[parent[i]], sent[i], up[i]
        c, d = p[0] / s[0], p[1] / s[1]  # the parent's belief without this child
        j = (c * w00 * a, c * w01 * b, d * w10 * a, d * w11 * b)
        total = sum(j)
        full[i] = ((j[0] + j[2]) / total, (j[1] + j[3]) / total)
        pairs += np.reshape(j, (2, 2)) / total
    return np.array([f[1] for f in full]), pairs


def train(pages: list[str], epochs: int = 6, rate: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and edge potentials by stochastic gradient on the likelihood."""
    weights, edge = np.zeros(BUCKETS), np.zeros((2, 2))
    read = []
    for html in pages:
        page = Page(html)
        read.append((page.features(), page.parent, np.array(page.main, float)))
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for features, parent, truth in read:
            guess, pairs = marginals(np.array([weights[f].sum() for f in features]), parent, edge)
            for f, miss in zip(features, truth - guess):
                weights[f] += step * miss / len(f)
            seen = np.zeros((2, 2))
            np.add.at(seen, (truth[parent[1:]].astype(int), truth[1:].astype(int)), 1)
            edge += step * (seen - pairs) / 4
        weights *= 0.999
    return weights, edge


def main_text(html: str | None, model: tuple[np.ndarray, np.ndarray]) -> str:
    page = Page(html)
    content, _ = marginals(np.array([model[0][f].sum() for f in page.features()]), page.parent, model[1])
    form = page.in_form()
    return " ".join(text for node, text in page.runs if content[node] >= 0.5 and not form[node])


def sample_pages(n: int = PAGES, seed: int = 11) -> list[str]:
    """Labelled pages in varied layouts: invented words, real-life element and class names."""
    rng = np.random.default_rng(seed)
    pick = lambda *x: x[rng.integers(len(x))]
    chance = lambda p: rng.random() < p
    vocabulary = np.array(["".join(rng.choice(list("aeioulnrst"), rng.integers(2, 9))) for _ in range(2000)])
    words = lambda low, high: " ".join(vocabulary[rng.integers(0, len(vocabulary), rng.integers(low, high))])
    link = lambda: f'<a href="/{words(1, 2)}">{words(1, 4)}</a>'
    links = lambda: "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(rng.integers(2, 9))) + "</ul>"
    prose = lambda: "".join(f"<p>{words(2, 60)}</p>" for _ in range(rng.integers(1, 4)))

    def named(tags: tuple, names: tuple, inner: str, bare: float = 0.5) -> str:
        tag = pick(*tags, "div")
        return f"<{tag}>{inner}</{tag}>" if tag != "div" and chance(bare) else f'<{tag} {pick("class", "class", "id")}="{pick(*names)}">{inner}</{tag}>'

    menu = lambda: named(("nav", "nav"), ("nav", "menu", "navbar", "main-menu", "breadcrumb", "pagination"), pick(links, lambda: " | ".join(link() for _ in range(5)))())
    advert = lambda: f'<div class="{pick("ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner")}">{pick(lambda: words(2, 25), prose, link)()}</div>'
    notice = lambda: f'<div class="{pick("notice", "cookie", "cookie-notice", "consent", "alert", "newsletter", "popup", "subscribe")}">{pick(lambda: words(3, 30), prose)()}</div>'
    side = lambda: named(("aside", "aside"), ("sidebar", "side", "related", "widget", "recommended", "trending"), f"<h3>{words(1, 4)}</h3>" + pick(links, prose)())
    form = lambda: f"<form><label>{words(1, 4)}</label><input name=q><select><option>{words(1, 2)}<option>{words(1, 2)}</select><button>{words(1, 3)}</button></form>"
    share = lambda: f'<div class="{pick("share", "social", "tags", "byline-links", "toolbar")}">{link()} {link()}</div>'
    replies = lambda: named(("section",), ("comments", "comment-list", "reader-comments", "discussion", "responses", "replies"), f"<h3>{words(1, 3)}</h3>" + "".join(f'<{t} class="{pick("comment", "reply")}"><p>{words(2, 50)}</p></{t}>' for t in ["div"] * rng.integers(1, 5)), 0.0)
    foot = lambda: named(("footer", "footer"), ("footer", "copyright", "legal", "site-footer"), f"&copy; {words(2, 25)} " + pick(link, lambda: "", links, prose)())
    head = lambda: named(("header", "header"), ("header", "masthead", "site-header", "topbar", "logo"), pick(lambda: f"<h1>{link()}</h1>", lambda: words(1, 8), menu)() + pick(menu, form, lambda: "")())

    def block() -> str:
        kind = rng.integers(12)
        body = words(1, 90)
        if chance(0.2):
            body = f"<b>{body}" + pick("</b>", "<br>", "</b><br>") + pick("", words(1, 20))
        if chance(0.2):
            body += f" {link()} {words(1, 20)}"
        if kind == 0:
            return f"<h2 data-main>{words(1, 10)}</h2>"
        if kind == 1:
            return "<ul data-main>" + "".join(f"<li data-main>{words(1, 25)}</li>" for _ in range(rng.integers(1, 6))) + "</ul>"
        if kind == 2:
            return f"<blockquote data-main><p data-main>{body}</p></blockquote>"
        if kind == 3 and chance(0.5):
            cells = "".join(f"<tr data-main><td data-main>{words(1, 5)}</td><td data-main>{words(1, 5)}</td></tr>" for _ in range(3))
            return f"<table data-main>{cells}</table>"
        if kind == 4:
            return pick(f"<pre data-main>{body}</pre>", f"<figure data-main><img src=x><figcaption data-main>{words(2, 15)}</figcaption></figure>", f"<div data-main>{body}</div>")
        return f"<p data-main>{body}" + pick("</p>", "</p>", "</p>", "")

    out = []
    for _ in range(n):
        body = [f"<h1 data-main>{words(1, 14)}</h1>"] * chance(0.9) + [block() for _ in range(rng.integers(1, 12))]
        if chance(0.15):  # verse, lists of one-line paragraphs
            body += [f"<p data-main>{words(1, 8)}</p>" for _ in range(rng.integers(5, 90))]
        for extra, p in ((advert, 0.2), (share, 0.25), (side, 0.1), (notice, 0.1), (form, 0.05)):
            if chance(p):
                body.insert(rng.integers(len(body) + 1), extra())
        if chance(0.2):
            body.append(replies())
        tag = pick("article", "article", "main", "div", "section")
        name = "" if tag in ("article", "main") and chance(0.7) else f' class="{pick("content", "article", "post", "entry", "post-content", "article-body", "story", "main", "text")}"'
        main = f"<{tag}{name} data-main>{''.join(body)}</{tag}>"
        if chance(0.3):
            main = f'<{pick("main", "div")} {pick("", "class=container", "class=wrapper", "id=page")} data-main>{main}</div></main>'
        before = [f() for f, p in ((head, 0.5), (menu, 0.7), (notice, 0.3), (advert, 0.5), (side, 0.2)) if chance(p)]
        after = [f() for f, p in ((replies, 0.3), (side, 0.35), (advert, 0.2), (notice, 0.15), (form, 0.2), (foot, 0.9)) if chance(p)]
        out.append(f"<!DOCTYPE html><html><head><title>{words(1, 9)}</title><style>p{{}}</style></head><body>{''.join(before)}{main}{''.join(after)}" + pick("</body></html>", ""))
    return out


def extract_text(pages: DataFrame, labelled: list[str] | None = None, html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every page."""
    shared = pages.sparkSession.sparkContext.broadcast(train(labelled or sample_pages()))
    rows = pages.select("page_id", "url", F.col(html_col).alias("html"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, shared.value) for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return rows.mapInArrow(work, f"page_id {rows.dtypes[0][1]}, url {rows.dtypes[1][1]}, text string, n_chars long")

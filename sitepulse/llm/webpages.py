"""Main text of web pages, by removing each site's template.

A page is cut into blocks of text. Every element outside the article is hashed with all it
holds, and Spark counts on how many different pages of a host each such subtree occurs. Subtrees that
recur on a good part of them are the site's template and are deleted from each of its pages, whatever they
are called. What a page holds alone can't be known by counting, so blocks whose element says that it is no content
(navigation, forms, adverts, comments) go too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.storage import saved

_START = re.compile(r"<(?=[!?]|/?[a-zA-Z])")
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""", re.DOTALL)
_SPACE = re.compile(r"\s+")
_NAME = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
#: Elements whose content is never text of the page. They don't interrupt a line of text.
RAW = {"script", "style", "noscript", "template", "title", "textarea", "svg", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
#: Elements that hold the whole page, so neither their names nor their copies say anything of its parts.
WHOLE = {"html", "body"}
#: Names in class, id or role that mark what is no content.
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "disclaimer", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "share", "sidebar", "social", "sponsored", "subscribe", "widget",
}
#: Words that such names are joined with, as in "comment-list"; "article-header" and "has-sidebar" mark content.
HOLDERS = {
    "area", "bar", "block", "body", "bottom", "box", "buttons", "container", "content", "form", "global", "group", "inner", "item", "items",
    "left", "links", "list", "main", "outer", "page", "panel", "primary", "right", "secondary", "section", "site", "slot", "text", "thread",
    "top", "unit", "wrap", "wrapper",
}
_CLOSES_P = {"p", "div", "ul", "ol", "li", "table", "article", "section", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "footer", "header", "nav", "aside", "form", "main", "hr"}
_ROWS = {"thead", "tbody", "tfoot"}
#: Elements that may be left open: the next of their kind closes them, within the element that holds them.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})), "tr": ({"tr"}, {"table"}), **dict.fromkeys(_ROWS, (_ROWS, {"table"})),
}


def _no_content(names: set[str], inside: bool) -> bool:
    """Whether one of an element's names marks it as no content; within an article a header belongs to the text."""
    marks = ASIDE_NAMES - {"header"} if inside else ASIDE_NAMES
    return any(set(parts) <= marks | HOLDERS and not marks.isdisjoint(parts) for parts in (re.split("[-_]+", n) for n in names))


class _Element:
    __slots__ = ("name", "aside", "article", "hash", "first", "outside")

    def __init__(self, name: str, aside: bool, article: bool, attributes: str, first: int, outside: int) -> None:
        self.name, self.aside, self.article, self.first, self.outside = name, aside, article, first, outside
        self.hash = xxhash.xxh64(f"{name} {attributes}")


def parse_page(page: str | None) -> dict[str, list[dict]]:
    """A page's blocks and subtrees, in time and space that grow with its length.

    A block has its text and says whether its element is no content (`aside`) and whether it lies in the article.
    A subtree outside the article has its hash and the range of blocks that it holds. A tag that the end of the page cuts off is no text.
    """
    blocks: list[dict] = []
    trees: list[dict] = []
    open_, run, names = [_Element("", False, False, "", 0, 0)], [], Counter()
    outside = 0

    def flush() -> None:
        nonlocal outside
        text = _SPACE.sub(" ", html.unescape("".join(run))).strip()
        run.clear()
        if text:
            here = open_[-1]
            blocks.append({"text": text, "aside": here.aside, "article": here.article})
            if not here.article:
                outside += 1
                here.hash.update(text)

    def close() -> None:
        element = open_.pop()
        names[element.name] -= 1
        if not element.article:
            value = element.hash.intdigest() - (1 << 63)
            open_[-1].hash.update(str(value))
            if outside > element.outside and element.name not in WHOLE:
                trees.append({"tree": value, "first": element.first, "end": len(blocks)})

    page, at = page or "", 0
    while at < len(page):
        start = _START.search(page, at)
        run.append(page[at : start.start() if start else len(page)])
        tag = start and _TAG.match(page, start.start())
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name == "br":
            run.append(" ")
        elif name not in INLINE and name not in RAW:
            flush()
        if tag[1]:
            if names[name] > 0:
                while open_[-1].name != name:
                    close()
                close()
            continue
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in INLINE or name in VOID or tag[3].endswith("/"):
            continue
        if name in _CLOSES_P and open_[-1].name == "p":
            close()
        same, holder = _CLOSES.get(name, ((), ()))
        if any(names[s] > 0 for s in same):
            depth = next(i for i in range(len(open_) - 1, -1, -1) if i == 0 or open_[i].name in same or open_[i].name in holder)
            while open_[depth].name in same and len(open_) > depth + 1:
                close()
            if open_[depth].name in same:
                close()
        words = {w for m in _NAME.findall(tag[3]) for w in m.strip("\"'").lower().split()}
        up = open_[-1]
        inside = up.article or name in ("article", "main") and not up.aside
        aside = up.aside or name in ASIDE and not (name == "header" and inside) or name not in WHOLE and _no_content(words, inside)
        open_.append(_Element(name, aside, inside and not aside, " ".join(sorted(words)), len(blocks), outside))
        names[name] += 1
    flush()
    while len(open_) > 1:
        close()
    return {"blocks": blocks, "trees": trees}


def text_without(blocks: list[dict], trees: list[dict], template: list[int] | None) -> str:
    """The text of the blocks that are content and in no subtree of the template."""
    known, edges = set(template or ()), [0] * (len(blocks) + 1)
    for t in trees:
        if t["tree"] in known:
            edges[t["first"]] += 1
            edges[t["end"]] -= 1
    return "\n\n".join(b["text"] for b, within in zip(blocks, accumulate(edges)) if not b["aside"] and (b["article"] or not within))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", many: int = 3, share: float = 0.1) -> DataFrame:
    """Per page: id, url, text (blocks joined by an empty line; empty if there is none) and n_chars.

    A subtree belongs to the template if at least `many` pages of the host hold it, and at least `share` of
    them. So a host's template has at most 1 / `share` times as many subtrees as its pages have on average, and one row holds it.
    Pages with the same text count as one. Pages without a url share one host. A null page counts as empty. Inside an article only elements that
    are named as no content are dropped, however often a paragraph recurs.
    """
    block = pa.struct([("text", pa.string()), ("aside", pa.bool_()), ("article", pa.bool_())])
    tree = pa.struct([("tree", pa.int64()), ("first", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf("blocks array<struct<text:string,aside:boolean,article:boolean>>, trees array<struct<tree:bigint,first:int,end:int>>")
    def parse(column: pa.Array) -> pa.Array:
        return pa.array([parse_page(x.as_py()) for x in column], pa.struct([("blocks", pa.list_(block)), ("trees", pa.list_(tree))]))

    @F.arrow_udf("string")
    def text(blocks: pa.Array, trees: pa.Array, template: pa.Array) -> pa.Array:
        return pa.array([text_without(*(x.as_py() for x in row)) for row in zip(blocks, trees, template)], pa.string())

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), "^[a-zA-Z]+://([^/?#]*)", 1))
    parsed = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.xxhash64(host).alias("site"), parse(F.col(html_col)).alias("page"))
    parsed = saved(parsed.select("id", "url", "site", "page.*"))
    different = parsed.select("site", F.xxhash64("blocks.text").alias("content"), F.array_distinct("trees.tree").alias("trees")).dropDuplicates(["site", "content"])
    sizes = different.groupBy("site").agg(F.count("*").alias("pages"))
    common = different.select("site", F.explode("trees").alias("tree")).groupBy("site", "tree").agg(F.count("*").alias("n"))
    common = common.where(F.col("n") >= many).join(sizes, "site").where(F.col("n") >= share * F.col("pages"))
    # Written first, so that Spark knows the size of the templates before it chooses how to join them.
    templates = saved(common.groupBy("site").agg(F.collect_list("tree").alias("template")))
    found = parsed.join(templates, "site", "left").select("id", "url", text("blocks", "trees", "template").alias("text"))
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("bigint").alias("n_chars"))

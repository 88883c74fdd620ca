"""Main text of web pages, without the text that the pages of a host share.

Pages of a host repeat the text of their template while the content between
changes. A run of text, known by its element path and its words, belongs to the
template if it is on most of the host's different pages. Where a page marks its
article, all text in it counts, also a heading that every article has, but for
menus, adverts, comments and other page furniture, which are known by their tags
and class names. On other pages all text counts that is neither furniture nor
template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
_NUMBER = re.compile(r"[0-9]+")

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
              "strike strong sub sup time tt u var wbr".split())
_FURNITURE_TAGS = set("head nav header footer aside form button select dialog menu object".split())
# Classes, ids and roles that mark menus, adverts, notices, sidebars and reader comments.
_FURNITURE_NAMES = set(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disclaimer disqus footer login masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply search share sidebar signup social sponsor "
    "sponsored subscribe toolbar widget ad-banner ad-container comments-area cookie-banner cookie-notice main-nav "
    "related-posts share-buttons site-footer site-header site-nav social-share widget-area".split())
# Within an article, which they can't surround, one of these in a longer name is enough (``comment-list``, ``cookie-bar``).
_FURNITURE_PARTS = set(
    "adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "masthead menu nav navbar newsletter pagination popup promo related replies share sidebar signup sponsor sponsored "
    "subscribe".split())
_WITHOUT = set("has no not with without".split())
_MAIN_TAGS = {"article", "main"}


def _is_furniture(names: list[str], in_article: bool) -> bool:
    """Whether classes, ids and roles mark page furniture."""
    if not _FURNITURE_NAMES.isdisjoint(names):
        return True
    parts = [re.split("[-_]+", name) for name in names] if in_article else []
    return any(part[0] not in _WITHOUT and not _FURNITURE_PARTS.isdisjoint(part) for part in parts)

#: Text belongs to the template if it is on this share of a host's different pages, and on this many.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.6, 5


class Run(NamedTuple):
    """A run of text: its element path, its text, whether it starts a block, and where it lies.

    ``inner`` is true for furniture within an article, whatever the article itself lies in.
    """

    path: str
    text: str
    new_block: bool
    furniture: bool
    main: bool
    inner: bool


def runs(html: str) -> Iterator[Run]:
    """The runs of text of a page. Markup that is cut off or badly nested is read as far as it goes."""
    stack: list[tuple[str, bool, bool, bool]] = []
    path, furniture, main, inner, new_block, at = "", False, False, False, True, 0
    for token in _TOKEN.finditer(html):
        text = html[at: token.start()]
        if text.strip():
            yield Run(path, text, new_block, furniture, main, inner)
            new_block = False
        elif text and not new_block:
            yield Run(path, " ", False, furniture, main, inner)
        at, tag = token.end(), (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            yield Run(path, " ", new_block, furniture, main, inner)
        if tag not in _INLINE:
            new_block = True
        if token["close"]:
            names = [entry[0].partition(".")[0] for entry in stack]
            if tag in names:
                del stack[len(names) - 1 - names[::-1].index(tag):]
        elif tag not in _VOID:
            if tag in ("p", "li", "tr", "td", "dt", "dd") and stack and stack[-1][0].partition(".")[0] == tag:
                stack.pop()
            marks = " ".join("".join(found) for found in _NAMES.findall(token["attributes"])).lower()
            inside = stack[-1] if stack else ("", False, False, False)
            hides = tag in _FURNITURE_TAGS or (
                tag not in ("html", "body", *_MAIN_TAGS) and _is_furniture(marks.split(), inside[2]))
            if tag == "header" and inside[2]:
                hides = False
            stack.append((".".join([tag, *sorted(set(_WORD.findall(marks)))]), inside[1] or hides,
                          inside[2] or tag in _MAIN_TAGS, inside[3] or hides and inside[2]))
        furniture, main, inner = stack[-1][1:] if stack else (False, False, False)
        path = "/".join(entry[0] for entry in stack[-8:])
    if html[at:].strip():
        yield Run(path, html[at:], new_block, furniture, main, inner)


def _text_token(run: Run) -> int:
    return xxhash.xxh64_intdigest(f"{run.path}\n{' '.join(unescape(run.text).split())}") >> 1


def page_tokens(html: str) -> tuple[int, set[int]]:
    """A hash of the page's content, whatever its numbers, and the tokens of its runs of text."""
    tokens, content = set(), {True: xxhash.xxh64(), False: xxhash.xxh64()}
    marked = False
    for run in runs(html):
        if run.text != " ":
            tokens.add(_text_token(run))
            if not (run.inner if run.main else run.furniture):
                marked |= run.main
                content[run.main].update(" ".join(_NUMBER.sub("0", run.text).split()) + "\n")
    return content[marked].intdigest() >> 1, tokens


def main_text(html: str, template: set[int]) -> str:
    """The text of the slots: one line per block, with single blanks.

    Where the page marks its article, only that counts. Elsewhere a block is
    left out when all its text belongs to the template. An article inside furniture is
    the page's own if there is no other and it is longer than the text outside.
    """
    lines: dict[str, list[str]] = {"article": [], "hidden article": [], "other": []}
    block: list[str] = []
    kind, filled = "", False

    def close() -> None:
        if filled:
            lines[kind].append(" ".join(unescape("".join(block)).split()))
        block.clear()

    for run in runs(html):
        if run.main:
            now = "" if run.inner else "hidden article" if run.furniture else "article"
        else:
            now = "" if run.furniture else "other"
        if run.new_block or now and now != kind:
            close()
            filled = False
        if now:
            kind = now
            block.append(run.text)
            filled |= run.text != " " and (run.main or _text_token(run) not in template)
    close()
    texts = {name: "\n".join(line for line in found if line) for name, found in lines.items()}
    return texts["article"] or max(texts["other"], texts["hidden article"], key=len)


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def templates(pages: DataFrame) -> DataFrame:
    """Per host the tokens of its template: those on most of its different contents.

    An article served under many addresses is one content. No host's pages need
    to come together, however many it has.
    """
    def run(batches):
        for batch in batches:
            hosts, tokens, contents = [], [], []
            for host, html in zip(*(column.to_pylist() for column in batch.columns)):
                content, found = page_tokens(html or "")
                hosts += [host] * (len(found) + 1)
                tokens += [-1, *found]
                contents += [content] * (len(found) + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(tokens, pa.int64()), pa.array(contents, pa.int64())],
                ["host", "token", "content"])

    occurrences = (pages.select(_host(F.col("url")).alias("host"), "html")
                   .mapInArrow(run, "host string, token long, content long")
                   .groupBy("host", "token").agg(F.count_distinct("content").alias("contents"))
                   .where(F.col("contents") >= TEMPLATE_PAGES))
    total = occurrences.where("token = -1").select("host", F.col("contents").alias("all_contents"))
    return (occurrences.where("token <> -1").join(total, "host")
            .where(F.col("contents") >= TEMPLATE_SHARE * F.col("all_contents"))
            .groupBy("host").agg(F.collect_list("token").alias("template")))


def extracted(pages: DataFrame) -> DataFrame:
    """The main text of every page, as ``page_id, url, text``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Character references are decoded; a page without main text, or with NULL or
    empty HTML, gives an empty text. A host with fewer than
    ``TEMPLATE_PAGES`` different pages has no template, and pages without a host count as one host. Repeated
    rows each give a row. Long pages are read whole. An empty table gives no
    rows.
    """
    def run(batches):
        for batch in batches:
            texts = [main_text(html or "", set(template or ()))
                     for html, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    own = pages.select(F.col("page_id").cast("long"), "url", "html", _host(F.col("url")).alias("host"))
    return (own.join(templates(pages), "host", "left").select("page_id", "url", "html", "template")
            .mapInArrow(run, "page_id long, url string, text string"))

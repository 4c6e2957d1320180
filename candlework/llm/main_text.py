"""The main text of web pages by consensus of each host's pages.

Every page votes for the smallest container that holds all its running text outside the frame. Containers go by their
generalised paths (tags and classes, without numbers), so that all pages of a host vote together. Each page's text is
taken from where its host usually has it, and from as far around as the page has running text.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.llm.saving import saved
from candlework.llm.url_filter import url_parts
from candlework.operators.joins import lookup_join

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*)(?:>|\Z)""", re.DOTALL | re.IGNORECASE)
LABELS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
LABEL_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")

#: Elements that start a new block of text.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Blocks that have no content of their own kind inside: an open one ends where the next begins.
ENDS_ITSELF = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr hr".split())
#: Elements that hold text of a page's frame.
FRAME = frozenset("aside button dialog footer form head menu nav".split())
#: Words in classes, ids and roles that name a page's frame.
FRAME_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies dialog disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted promotion reactions related replies reply responses share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: A name with one of these describes the layout around it, as in `content with-sidebar`.
LAYOUT_WORDS = frozenset("has no open with without".split())
#: Words that name a page's frame only at the end of a name or before one of the others, as in `share-links` but not `share-price`.
OFTEN_CONTENT = frozenset("ad ads alert notice promotion response responses share sharing".split())
FRAME_PARTS = frozenset("area bar block box button buttons container icons inner links list section tools widget wrap wrapper".split())
#: A line that states the rights to a page belongs to its footer, wherever it stands outside an article.
RIGHTS = re.compile(r"(?:copyright\s*)?(?:©|\(c\))\s*(?:copyright\s*)?\d{4}\b|copyright\s+\d{4}\b", re.IGNORECASE)
RIGHTS_LENGTH = 200
#: What a page's text stands in or begins with.
TEXT_MARKS = frozenset("article h1 main".split())
HOLDERS = frozenset("article body div main section td".split())


def _names_frame(tag: str, labels: list[list[str]]) -> bool:
    """Whether a class, id or role says that an element is no content; of an article only its first word counts."""
    if tag in ("article", "body", "html", "main"):
        return tag != "body" and tag != "html" and bool(labels) and labels[0][0] in FRAME_WORDS

    def says_frame(words: list[str]) -> bool:
        following = [*words[1:], ""]
        named = any(w in FRAME_WORDS and (w not in OFTEN_CONTENT or not n or n in FRAME_PARTS or n in FRAME_WORDS) for w, n in zip(words, following, strict=True))
        return named and LAYOUT_WORDS.isdisjoint(words)

    return any(map(says_frame, labels))


def page_blocks(page: str) -> list[tuple[str, str, int]]:
    """(path, text, characters that are links) of all blocks outside the page's frame, in page order.

    An element is of the frame by its tag or name, unless it holds most of the page's running text and also the page's title or
    article, or all there is: whole pages stand in a form, or in a wrapper named after the sidebar beside it.
    """
    blocks: list[tuple[str, str, int, tuple[int, ...]]] = []  # with the frame elements around it
    stack: list[tuple[str, str, tuple[int, ...]]] = []  # tag, path, frame elements from the outermost on
    marked: list[bool] = []  # for each frame element whether a title or an article stands in it
    text: list[str] = []
    linked, in_link = 0, False

    def end_block() -> None:
        nonlocal linked
        if stack and stack[-1][0] == "h1":
            linked = 0  # a title is text, even if it links to its page
        if text and (joined := " ".join(html.unescape("".join(text)).split())):
            _, path, frame = stack[-1] if stack else ("", "", ())
            if len(joined) > RIGHTS_LENGTH or not RIGHTS.match(joined) or re.search(r"/(article|main)\b", path):
                blocks.append((path, joined, linked, frame))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        linked += in_link and len(piece)

    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        if not (tag := (m[3] or "").lower()):
            continue
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            in_link = not m[2]
        elif tag in BLOCKS or tag in FRAME:
            end_block()
            if m[2]:
                if any(s[0] == tag for s in stack):
                    while stack.pop()[0] != tag:
                        pass
                continue
            if tag in ENDS_ITSELF and stack and stack[-1][0] == tag or tag not in ("p", "hr") and stack and stack[-1][0] == "p":
                stack.pop()
            if tag == "hr" or m[4].endswith("/"):
                continue
            names = " ".join(k[2] or k[3] or k[4] or "" for k in LABELS.finditer(m[4])).split() if m[4] else []
            labels = [words for n in names if (words := [w.lower() for w in LABEL_WORD.findall(n)])]
            outer = stack[-1] if stack else ("", "", ())
            frame = outer[2]
            if tag in TEXT_MARKS:
                for f in frame:
                    marked[f] = True
            if tag in FRAME or tag == "header" and "article" not in outer[1] or _names_frame(tag, labels):
                frame = (*frame, len(marked))
                marked.append(False)
            holds = tag in HOLDERS and not re.search(r"\barticle\b", outer[1])
            stack.append((tag, f"{outer[1]}/{'.'.join([tag, *(w for words in labels for w in words)])}" if holds else outer[1], frame))
    if at < len(page):
        add(page[at:])
    end_block()
    return _outside_frame(blocks, marked)


def _outside_frame(blocks: list[tuple[str, str, int, tuple[int, ...]]], marked: list[bool]) -> list[tuple[str, str, int]]:
    sizes = [max(0, len(text) - 2 * linked) for _, text, linked, _ in blocks]
    within = [0] * len(marked)
    for size, (*_, frame) in zip(sizes, blocks, strict=True):
        for f in frame:
            within[f] += size
    outside = sum(size for size, (*_, frame) in zip(sizes, blocks, strict=True) if not frame)
    content = {f for f, size in enumerate(within) if 2 * size > sum(sizes) and (marked[f] or not outside)}
    return [(path, text, linked) for path, text, linked, frame in blocks if content.issuperset(frame)]


def _common(paths: Iterable[str]) -> str:
    """The path of the smallest container that holds all of these."""
    return "/".join(os.path.commonprefix([p.split("/") for p in paths]))


def text_container(blocks: list[tuple[str, str, int]], usual: str | None = None) -> tuple[str, int] | None:
    """The smallest container of a page's running text and its characters; it takes in the usual one if the page has that.

    Blocks that are links for the most part count only on pages that have nothing else.
    """
    running = {path for path, text, linked in blocks if len(text) > 2 * linked}
    if usual is not None and any(b[0] == usual or b[0].startswith(f"{usual}/") for b in blocks):
        running.add(usual)
    size = sum(max(0, len(text) - 2 * linked) for _, text, linked in blocks)
    return (_common(running or {b[0] for b in blocks}), size) if blocks else None


def container_vote(page: Column) -> Column:
    """The path of the container that holds a page's running text, and its characters; null for pages without text."""

    def vote(pages: pa.Array) -> pa.Array:
        found = [text_container(page_blocks(p.as_py() or "")) for p in pages]
        return pa.array([f and {"path": f[0], "score": f[1]} for f in found], pa.struct([("path", pa.string()), ("score", pa.int64())]))

    return F.arrow_udf(vote, "path string, score long")(page)


def text_within(page: Column, path: Column) -> Column:
    """The page's blocks inside the path and the container of its running text, joined by an empty line."""

    def extract(pages: pa.Array, paths: pa.Array) -> pa.Array:
        out = []
        for p, usual in zip(pages, paths, strict=True):
            blocks = page_blocks(p.as_py() or "")
            within, _ = text_container(blocks, usual.as_py()) or ("", 0)
            out.append("\n\n".join(b[1] for b in blocks if b[0] == within or b[0].startswith(f"{within}/")))
        return pa.array(out, pa.string())

    return F.arrow_udf(extract, "string")(page, path)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Every row of pages (page_id, url, html) with its main text and the text's length in code points.

    Null and empty pages have an empty text. Pages without a host vote together. Equal votes go to the first path in
    the alphabet.
    """
    hosted = pages.select("page_id", "url", "html", url_parts(F.col("url"))[0].alias("host"))
    votes = hosted.select("host", container_vote(F.col("html")).alias("vote")).where("vote is not null")
    counted = votes.groupBy("host", F.col("vote.path").alias("path")).agg(F.sum("vote.score").alias("score"))
    winners = saved(counted.groupBy("host").agg(F.min_by("path", F.struct(-F.col("score"), "path")).alias("path")))
    text = text_within(F.col("html"), F.col("path"))
    return lookup_join(hosted, winners, "host").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))

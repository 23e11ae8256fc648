"""Main text of web pages, from the container that the pages of a host agree on.

Every page names its containers by their path of tags and classes (digits as ``#``) and scores them
by the text outside links that they and the containers within them hold.  The innermost path that
covers nearly all of a page's main text is its vote; the votes of a host are added up in Spark, and
every page is then read again from the winning path.  A page without that container uses its own best
one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.session import reliable_checkpoint
from churnspark.sources.tables import read_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|noscript|template|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CONTAINERS = frozenset("html body main article section div nav header footer aside form ul ol dl table td".split())
#: A path up to its innermost article or main element.
ARTICLE = re.compile(r".*>(?:article|main)(?![^.>])[^>]*")
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr th caption pre blockquote figure figcaption hr address fieldset details summary".split())
ASIDE_TAGS = frozenset("head nav footer aside form button select dialog menu".split())
#: Words in a class, id or role that mark what is not the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsored promo promotion banner sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer cookie cookies consent notice notices popup modal newsletter subscribe share social related "
    "recommended comment comments disqus replies search login contentinfo complementary masthead".split())
COVER = 0.9  # share of the main text that the best container holds, at least


def left_out(parents: list[int], marks: list[str], tags: list[str], sizes: list[int]) -> list[bool]:
    """Whether each container is outside the article, from its mark ("", "word" or "tag") and its text.

    A mark doesn't count on what holds a main element, nor one by a word on what holds an article that
    bears no such word itself.  On pages without either it doesn't count on what holds most of the text.
    """
    sizes, under = list(sizes), [False] * len(tags)
    main = [tag == "main" for tag in tags]
    article = [tag == "article" and not mark for tag, mark in zip(tags, marks)]
    for k in range(1, len(tags)):
        under[k] = under[parents[k]] or marks[k] == "tag"
    plain = not any(main) and not any(a and not u for a, u in zip(article, under))
    for k in range(len(tags) - 1, 0, -1):
        up = parents[k]
        sizes[up] += sizes[k]
        main[up] |= main[k]
        article[up] |= article[k]
    out = [False] * len(tags)
    for k in range(1, len(tags)):
        kept = (not marks[k] or tags[k] in ("html", "body", "article", "main") or main[k]
                or marks[k] == "word" and article[k] or plain and 2 * sizes[k] > sizes[0])
        out[k] = out[parents[k]] or not kept
    return out


def blocks(html: str) -> list[tuple[str, str, int]]:
    """(container path, text, characters inside links) of every block outside menus, adverts and the like."""
    stack = [0]
    tags, paths, parents, marks, sizes = [""], [""], [0], [""], [0]  # of every container
    found: list[tuple[int, str, int]] = []
    parts: list[str] = []
    linked = at = 0
    in_link = False

    def block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append((stack[-1], text, linked))
            sizes[stack[-1]] += max(0, len(text) - linked)
        parts.clear()
        linked = 0

    for mark in MARKUP.finditer(html):
        if mark.start() > at:
            parts.append(html[at:mark.start()])
            linked += in_link * (mark.start() - at)
        at, tag = mark.end(), (mark["tag"] or "").lower()
        if tag == "a":
            in_link = not mark["close"]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS or tag in ASIDE_TAGS:
            block()
            if tag not in CONTAINERS and tag not in ASIDE_TAGS:
                continue
            if mark["close"]:
                for depth in range(len(stack) - 1, 0, -1):
                    if tags[stack[depth]] == tag:
                        del stack[depth:]
                        break
            elif not mark["rest"].endswith("/"):
                names = {k.lower(): a or b or c for k, a, b, c in NAMES.findall(mark["rest"])}
                kinds = re.sub(r"\d+", "#", ".".join(sorted(names.get("class", "").split())))
                words = set(re.split(r"[^a-z]+", " ".join(names.values()).lower()))
                inside = any(tags[x] in ("article", "main") for x in stack)
                marks.append("tag" if tag in ASIDE_TAGS or tag == "header" and not inside
                             else "word" if words & ASIDE_WORDS else "")
                paths.append(f"{paths[stack[-1]]}>{tag}" + (f".{kinds}" if kinds else ""))
                parents.append(stack[-1])
                tags.append(tag)
                sizes.append(0)
                stack.append(len(tags) - 1)
    parts.append(html[at:])
    block()
    out = left_out(parents, marks, tags, sizes)
    return [(paths[k], text, linked) for k, text, linked in found if not out[k]]


def best_path(found: list[tuple[str, str, int]]) -> tuple[str, int]:
    """The innermost container with nearly all main text, and how much text outside links it holds.

    The main text is that in article and main elements where they hold most of the page's.  Inside such
    an element the whole element is taken, so that short parts beside a long one stay.
    """
    own: dict[str, int] = defaultdict(int)
    for path, text, linked in found:
        own[path] += max(0, len(text) - 2 * linked)
    marked = {path: n for path, n in own.items() if ARTICLE.match(path)}
    if 2 * sum(marked.values()) >= sum(own.values()):
        own = marked
    held: dict[str, int] = defaultdict(int)
    for path, n in own.items():
        while path:
            held[path] += n
            path = path.rpartition(">")[0]
        held[""] += n
    if not held[""]:
        return "", 0
    best = max((path for path, n in held.items() if n >= COVER * held[""]), key=lambda x: x.count(">"))
    whole = ARTICLE.match(best)
    best = whole[0] if whole else best
    return best, held[best]


def text_under(found: list[tuple[str, str, int]], path: str | None) -> str:
    """The blocks in a container and those within it, or in the page's best one where it has none."""
    for root in (path, best_path(found)[0]):
        if root is not None:
            inside = [text for own, text, _ in found if own == root or own.startswith(root + ">")]
            if inside:
                return "\n".join(inside)
    return ""


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the path with the most votes of a host's pages, then the most text, then the first."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [best_path(blocks(x.as_py() or "")) for x in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array([x for x, _ in best], pa.string()),
                                              pa.array([x for _, x in best], pa.int64())], ["host", "path", "size"])

    votes = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(vote, "host string, path string, size long")
    return (votes.where("size > 0").groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
            .groupBy("host").agg(F.min(F.struct(-F.col("n"), -F.col("size"), F.col("path"))).alias("best"))
            .select("host", "best.path"))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page; null and empty pages, and those without an article, have no text.

    The blocks of the article are joined with line feeds in page order.  Pages without a host in
    their url vote together.
    """
    winners = reliable_checkpoint(host_paths(pages)).withColumnRenamed("host", "of_host")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_under(blocks(html.as_py() or ""), path.as_py())
                     for html, path in zip(batch.column("html"), batch.column("path"))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long"), "url", "html")
            .join(winners, host_of(F.col("url")) == F.col("of_host"), "left")
            .select("page_id", "url", "html", "path").mapInArrow(read, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))

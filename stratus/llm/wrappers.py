"""Main text of web pages, told apart from the template that the pages of a host share.

A page is read as blocks of text, each in a slot: the elements around
it. A block that stands in the same slot on most pages of its host is
template text, such as a notice or a menu; what varies from page to page
is content. A page's main text is the content in its article, or else
its main element, or else its body, without elements that are asides by
their tag or name.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.shared import settle
from stratus.llm.words import byte_sums, span_hashes, text_blocks, text_bytes

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe)\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/a-z][^<>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements that format words within a block; all others, br and hr too, part the text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an opening tag of the same kind, or the end of what holds them, closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option thead tbody tfoot".split())

MAIN = ("article", "main")
ASIDE_ELEMENTS = frozenset("head nav footer aside form button dialog menu".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer "
    "header menu modal nav navbar navigation newsletter notice pagination popup promo related replies respond share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())

LAYOUT_WORDS = frozenset("has is no with without".split())  # "has-sidebar" names a page around a sidebar, not the sidebar

LEAST_PAGES = 3  # different pages of a host on which a text must stand to be template text


def aside_names(word: str) -> set[str]:
    """The names of asides that a class, id or role begins or ends with."""
    parts = re.findall(r"[a-z0-9]+", word)
    return {*parts[:1], *parts[-1:]} & ASIDE_NAMES if parts and parts[0] not in LAYOUT_WORDS else set()


def read_page(page: str) -> Iterator[tuple[tuple[str, ...], str, bool]]:
    """(elements around it, text, whether a new block begins) for every text; elements are ``tag.name.name``."""
    around: list[str] = []
    position, parted = 0, True
    for token in TOKEN.finditer(page):
        if token.start() > position:
            yield tuple(around), page[position:token.start()], parted
            parted = False
        position = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in INLINE:
            continue
        parted = True
        if tag in EMPTY:
            continue
        if token[2]:
            open_tags = [element.split(".", 1)[0] for element in around]
            if tag in open_tags:
                del around[len(open_tags) - 1 - open_tags[::-1].index(tag):]
            continue
        if tag in SELF_CLOSING and around and around[-1].split(".", 1)[0] == tag:
            around.pop()
        names = sorted({name for found in NAMES.findall(token[4]) for word in "".join(found).lower().split()
                        for name in aside_names(word)})
        around.append(".".join([tag, *names]))
    if position < len(page):
        yield tuple(around), page[position:], parted


def host_of(url):
    return F.lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def is_aside(around: tuple[str, ...]) -> bool:
    """Whether an element is an aside by its tag or name; the header of an article or main element is part of it."""
    parts = [element.split(".") for element in around]
    inner = next((place for place, (tag, *_) in enumerate(parts) if tag in MAIN), len(parts))
    return any(tag in ASIDE_ELEMENTS or tag != "body" and set(names) - {"header"}
               or place < inner and tag != "body" and "header" in (tag, *names) for place, (tag, *names) in enumerate(parts))


def is_own_heading(around: tuple[str, ...]) -> bool:
    """Whether a block is a heading in an article or main element; many pages of a host may share it."""
    tags = {element.split(".")[0] for element in around}
    return not tags.isdisjoint(HEADINGS) and not tags.isdisjoint(MAIN)


def content_blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """(elements around it, text) of every block outside asides: references decoded, white space single."""
    blocks: list[tuple[tuple[str, ...], list[str]]] = []
    for around, text, parted in read_page(page):
        if parted or not blocks:
            blocks.append((around, []))
        blocks[-1][1].append(html.unescape(text))
    whole = ((around, " ".join("".join(pieces).split())) for around, pieces in blocks)
    return [(around, text) for around, text in whole if text and not is_aside(around)]


def block_names(blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """One number for the slot and text of each block."""
    content, offsets = text_bytes(pa.array(["/".join(around) + "\n" + text for around, text in blocks], pa.string()))
    return span_hashes(byte_sums(content), offsets[:-1], offsets[1:]).astype(np.int64)


def template_texts(pages: DataFrame) -> DataFrame:
    """(host, template): the names of blocks that stand on more than half of a host's different pages.

    Pages with the same blocks count once, so copies of a page do not
    turn its content into template text. Hosts without template text are
    left out.
    """
    def read(batches):
        for batch in text_blocks(batches, "html"):
            hosts, names, owners = [], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                if blocks := content_blocks(page or ""):
                    found = np.unique(block_names(blocks))
                    hosts += [host] * (len(found) + 1)
                    names.append(np.append(found, 0))  # 0 stands for the page itself
                    owners.append(np.full(len(found) + 1, block_names([((), "\n".join(text for _, text in blocks))])[0]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(np.concatenate(names)), pa.array(np.concatenate(owners))],
                names=["host", "name", "page"])

    counts = settle(pages.select("host", "html").mapInArrow(read, "host string, name long, page long").groupBy(
        "host", "name").agg(F.count_distinct("page").alias("n")).where(F.col("n") >= LEAST_PAGES))
    different = counts.where("name = 0").select("host", F.col("n").alias("n_pages"))
    return counts.where("name <> 0").join(different, "host").where("2 * n > n_pages").groupBy("host").agg(
        F.collect_list("name").alias("template"))


def main_text(blocks: list[tuple[tuple[str, ...], str]]) -> str:
    """The texts of the blocks in an article, or if there are none in a main element, or else of all."""
    for main in MAIN:
        if inside := [text for around, text in blocks if any(element.split(".")[0] == main for element in around)]:
            return " ".join(inside)
    return " ".join(text for _, text in blocks)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``text`` in place of ``html``; it is empty if there is no main text.

    Null pages are empty; pages without a usable url count as one host.
    """
    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    templates = settle(template_texts(hosted))
    volume = templates.agg(F.sum(8 * F.size("template") + 100)).first()[0] or 0
    if volume <= 32 << 20:  # more than that is joined by a shuffle
        templates = F.broadcast(templates)

    def extract(batches):
        for batch in text_blocks(batches, "html"):
            texts = []
            for page, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist()):
                blocks = content_blocks(page or "")
                if template and blocks:
                    fixed = set(template)
                    blocks = [block for block, name in zip(blocks, block_names(blocks).tolist())
                              if name not in fixed or is_own_heading(block[0])]
                texts.append(main_text(blocks))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return hosted.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(
        extract, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))

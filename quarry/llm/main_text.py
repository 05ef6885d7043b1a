"""Main text of web pages, from containers on which the pages of a host agree.

A page is read once, into blocks of text and a tree of containers. What
surrounds an article is told by several signs together: elements made for it,
lists of nothing but links, and names that consist of such words only, unless
hardly any text would be left without them. The container that holds most of
the prose is the page's vote for its path, without numbers in its classes. Spark
counts the votes of each host, and the blocks at the winning path are the text.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.blocks import text_blocks
from quarry.llm.small_sides import counted_side
from quarry.sources.tables import fresh_dir, table_path, write_table

#: Elements that hold no article text.
SKIPPED = set(
    "script style noscript template iframe object svg math canvas audio video head title nav footer aside button select "
    "option datalist textarea menu dialog".split()
)
#: Elements whose content is no markup.
RAW = set("script style textarea title iframe xmp".split())
#: Elements without an end.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that start a new block of text.
BLOCKS = set(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 header hr "
    "html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks whose end is often left out.
LOOSE = {"p", "li", "dd", "dt"}
#: Elements that may hold the whole main text, and those that say so themselves.
CONTAINERS = set("article body div form main section td".split())
MARKED = {"article", "main"}
#: Words for what surrounds an article, for what readers add to it, and those that say nothing beside them.
SURROUNDINGS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice notices notification notifications pager pagination popup "
    "promo promotion promotions recommended related search share sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)
READERS = set("comment comments discussion disqus replies reply respond responses".split())
NEUTRAL = set(
    "area article bar block bottom box buttons container form inner item items left links list main outer page post posts right "
    "section site slot the thread top user users widget widgets wrap wrapper".split()
)
#: A container hands over to one inside it that holds this share of its prose, or a smaller one if that is marked.
MOST, MARKED_SHARE = 0.8, 0.3
#: Doubtful elements are text after all if less than this share of the text would be left.
LEAST_LEFT = 0.1
#: A list is a menu from so many links on that make up so much of its text.
MENU_LINKS, MENU_SHARE = 3, 0.8

#: A quote opens a value only behind an equals sign. No part of the pattern gives back what it took.
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>")
PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
ATTRIBUTE = re.compile(r"(?<![^\s\"'])(class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++))", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
BLOCK_BYTES = 4 << 20


def scan(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Text and the tag behind it: whether it closes, its name in lower case and its attributes.

    A tag whose quotes are never closed ends at the next ``>``, and so do all
    tags from there on, so that a page is read through a fixed number of times.
    """
    pattern, at, begin = TAG, 0, 0
    while (at := html.find("<", at)) >= 0:
        following = html[at + 1 : at + 2]
        if following in ("!", "?") or html[at + 1 : at + 2] == "/" and not html[at + 2 : at + 3].isalpha():
            comment = html.startswith("<!--", at)
            end = html.find("-->" if comment else ">", at + 2)
            yield html[begin:at], False, "", ""
            at = begin = len(html) if end < 0 else end + (3 if comment else 1)
            continue
        if not (following == "/" or following.isascii() and following.isalpha()):
            at += 1
            continue
        found = pattern.match(html, at)
        if not found and pattern is TAG:
            pattern = PLAIN_TAG
            found = pattern.match(html, at)
        if not found:  # the page ends within a tag
            yield html[begin:at], False, "", ""
            return
        closing, tag, attributes = found.groups()
        tag = tag.lower()
        yield html[begin:at], bool(closing), tag, attributes
        at = begin = found.end()
        if tag in RAW and not closing:
            end = re.compile(rf"</{tag}\b[^>]*+>", re.I).search(html, at)
            at = begin = end.end() if end else len(html)
            yield "", True, tag, ""
    yield html[begin:], False, "", ""


@dataclass
class Node:
    """An element with the blocks it spans, and the characters of text and of links in it.

    ``path`` is a digest of the path from the root, since nesting may go deep;
    ``own`` counts characters, characters of links and links outside of inner elements.
    """

    tag: str
    path: int
    parent: Node | None
    first: int
    last: int = 0
    doubt: int = 0
    own: tuple[int, int, int] = (0, 0, 0)
    chars: int = 0
    linked: int = 0
    links: int = 0
    inner: list[Node] = field(default_factory=list)

    def is_menu(self) -> bool:
        return self.links >= MENU_LINKS and self.linked > MENU_SHARE * self.chars


#: How sure it is that an element belongs to the surroundings.
TEXT, DOUBTFUL, DISCUSSION = 0, 1, 2


def _names(attributes: str) -> dict[str, str]:
    return {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)} if "=" in attributes else {}


def _doubt(names: dict[str, str]) -> int:
    """Judges a class, id or role by all words of it: ``no-sidebar`` and ``market-share`` name something else."""
    found = TEXT
    for name in " ".join(names.values()).split():
        words = {word.lower() for word in WORDS.findall(name)}
        if words & READERS and words <= READERS | NEUTRAL | SURROUNDINGS:
            return DISCUSSION
        if words & SURROUNDINGS and words <= SURROUNDINGS | NEUTRAL:
            found = DOUBTFUL
    return found


def _path(parent: Node, tag: str, names: dict[str, str]) -> int:
    """Adds a step to a path: tag and classes without digits, in order, so that numbered classes of one kind are one step."""
    classes = {re.sub(r"\d+", "", name).strip("-_") for name in names.get("class", "").split()}
    return xxhash.xxh3_64_intdigest(f"{parent.path}/{'.'.join([tag, *sorted(classes - {''})])}") >> 1


def parse(html: str) -> tuple[list[str], Node]:
    """The text blocks of a page, without those of elements that never hold text, and its tree of elements."""
    blocks: list[str] = []
    text: list[str] = []
    root = node = Node("html", 0, None, 0)
    depths: Counter[str] = Counter()
    open_tags: list[tuple[str, Node | None, bool]] = []
    skipped = linked = links = in_link = 0

    def close_block() -> None:
        nonlocal linked, links
        if block := " ".join(unescape("".join(text)).split()):
            blocks.append(block)
            chars, in_links, count = node.own
            node.own = chars + len(block), in_links + min(linked, len(block)), count + links
        text.clear()
        linked = links = 0

    def close(depth: int) -> None:
        nonlocal node, skipped
        for name, owner, hidden in reversed(open_tags[depth:]):
            depths[name] -= 1
            skipped -= hidden
            if owner:
                owner.last, node = len(blocks), owner.parent
        del open_tags[depth:]

    for before, closing, tag, attributes in scan(html):
        if not skipped and before:
            text.append(before)
            linked += in_link and len(before)
        if not tag:
            continue
        if tag == "a":
            in_link = 0 if closing else 1
            links += in_link
        if tag in BLOCKS or tag in SKIPPED:
            close_block()
        elif tag == "br":
            text.append(" ")
        if closing:
            if depths[tag]:
                depth = len(open_tags) - 1
                while open_tags[depth][0] != tag:
                    depth -= 1
                close(depth)
            continue
        if tag in VOID or attributes.endswith("/") and tag not in BLOCKS:
            continue
        if open_tags and open_tags[-1][0] in LOOSE and (tag in BLOCKS and open_tags[-1][0] == "p" or open_tags[-1][0] == tag):
            close(len(open_tags) - 1)
        names = _names(attributes)
        doubt = _doubt(names) if names else TEXT
        if tag == "header" and (node.parent is None or node.tag == "body"):
            doubt = max(doubt, DOUBTFUL)
        if tag in SKIPPED or doubt and tag not in BLOCKS and not depths["pre"]:
            owner, hidden = None, True
        elif tag in BLOCKS and not skipped and (tag not in LOOSE or doubt):
            doubt = TEXT if tag in ("html", "body") or tag in MARKED and doubt < DISCUSSION else max(doubt, int(tag == "form"))
            owner, hidden = Node(tag, _path(node, tag, names), node, len(blocks), doubt=doubt), False
            node.inner.append(owner)
            node = owner
        elif tag in BLOCKS and tag not in LOOSE:
            owner, hidden = None, False
        else:
            continue
        open_tags.append((tag, owner, hidden))
        depths[tag] += 1
        skipped += hidden
    close_block()
    close(0)
    root.last = len(blocks)
    return blocks, root


def _in_order(root: Node) -> list[Node]:
    """All nodes, each before those inside it."""
    nodes = [root]
    for node in nodes:
        nodes += node.inner
    return nodes


def _add_up(nodes: list[Node]) -> None:
    """Totals of all nodes, given each before those inside it."""
    for node in reversed(nodes):
        counts = [node.own, *((child.chars, child.linked, child.links) for child in node.inner)]
        node.chars, node.linked, node.links = map(sum, zip(*counts, strict=True))


def _surroundings(root: Node) -> list[Node]:
    """The outermost elements that surround the article."""

    def within(top: Node) -> list[Node]:
        found, waiting = [], [*top.inner]
        while waiting:
            node = waiting.pop()
            if node.doubt or node.is_menu():
                found.append(node)
            else:
                waiting += node.inner
        return found

    # Those that may be text after all come first, the largest of them in front.
    ranked = lambda nodes: [(node.doubt != DOUBTFUL, -node.chars, id(node), node) for node in nodes]
    hidden = ranked(within(root))
    heapq.heapify(hidden)
    left = root.chars + sum(size for _, size, *_ in hidden)
    while hidden and left <= LEAST_LEFT * (left - hidden[0][1]) and (hidden[0][3].doubt == DOUBTFUL or not left):
        _, size, _, node = heapq.heappop(hidden)
        left -= size
        for inner in ranked(within(node)):
            left += inner[1]
            heapq.heappush(hidden, inner)
    return [node for *_, node in hidden]


def best_container(root: Node) -> Node:
    """The innermost container that still holds most of the prose, or what the page marks as its main part."""
    node, marked = root, False
    while True:
        inner = [child for child in node.inner if child.chars]
        largest = max(inner, key=lambda n: n.chars - n.linked, default=None)
        named = max((n for n in inner if n.tag in MARKED), key=lambda n: n.chars, default=None)
        if named and named.chars > MARKED_SHARE * node.chars:
            node, marked = named, True
        elif largest and not marked and largest.tag in CONTAINERS | {"table", "tbody", "tr", "html"} and largest.chars - largest.linked >= MOST * (node.chars - node.linked):
            node = largest
        else:
            return node


def read_page(html: str) -> tuple[list[str], list[tuple[int, list[tuple[int, int]]]]]:
    """The blocks of a page and the paths that may hold its text, each with the blocks it spans; the page's own choice first.

    Another path counts if its containers hold most of the text of the own
    choice. Containers at a path that are mostly links aren't part of it.
    """
    blocks, root = parse(html)
    _add_up(_in_order(root))
    kept = [1] * len(blocks)
    for node in _surroundings(root):
        kept[node.first : node.last] = [0] * (node.last - node.first)
        node.own, node.inner = (0, 0, 0), []
    nodes = _in_order(root)
    _add_up(nodes)
    places, best = [0, *accumulate(kept)], best_container(root)
    paths: dict[int, list[Node]] = {best.path: []}
    for node in nodes:
        if node is best or node.tag in CONTAINERS and 2 * node.linked < node.chars:
            paths.setdefault(node.path, []).append(node)
    spans = {path: _apart([(places[node.first], places[node.last]) for node in found]) for path, found in paths.items()}
    visible = [block for block, keep in zip(blocks, kept, strict=True) if keep]
    sizes = [0, *accumulate(map(len, visible))]
    first, last = places[best.first], places[best.last]

    def shared(path: int) -> int:
        return sum(max(0, sizes[min(b, last)] - sizes[max(a, first)]) for a, b in spans[path] if a < last and b > first)

    others = [path for path in paths if path != best.path and 2 * shared(path) > sizes[last] - sizes[first]]
    return visible, [(path, spans[path]) for path in (best.path, *others)]


def _apart(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, without those inside others."""
    found: list[tuple[int, int]] = []
    for first, last in sorted(spans, key=lambda span: (span[0], -span[1])):
        if first < last and (not found or first >= found[-1][1]):
            found.append((first, last))
    return found


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty where there is no ``://`` or no url."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


CHOICES = "array<struct<path: long, spans: array<struct<first: int, size: int>>>>"


def read_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, host, blocks, choices`` of each page (``page_id``, ``url``, ``host``, ``html``), as ``read_page`` gives them."""

    def run(batches):
        choice = pa.struct([("path", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("size", pa.int32())])))])
        for block in text_blocks(batches, "html", BLOCK_BYTES):
            blocks, choices = zip(*(read_page(html or "") for html in block.column("html").to_pylist()), strict=True)
            named = [[{"path": p, "spans": [{"first": a + 1, "size": b - a} for a, b in spans]} for p, spans in found] for found in choices]
            columns = [pa.array(blocks, pa.list_(pa.string())), pa.array(named, pa.list_(choice))]
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in given), *columns], [*given, "blocks", "choices"])

    given = ["page_id", "url", "host"]
    return pages.select(*given, "html").mapInArrow(run, f"page_id long, url string, host string, blocks array<string>, choices {CHOICES}")


def extract_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    Character references are decoded, white space in a block becomes one space
    and blocks are joined by line ends. A page whose text isn't at its host's
    winning path gives that of its own container. Null and empty pages give an
    empty text. Pages without a usable url vote together. Repeated rows are
    returned as often as they occur.
    """
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"), url_host(F.col(url)).alias("host")
    )
    read = write_table(read_pages(rows), fresh_dir(pages.sparkSession, "page_blocks"))
    votes = read.filter("size(blocks) > 0").groupBy("host", F.col("choices")[0]["path"].alias("path")).count()
    winners = counted_side(votes.groupBy("host").agg(F.max(F.struct("count", "path"))["path"].alias("winner")))
    agreed = F.filter("choices", lambda choice: choice["path"] == F.col("winner"))
    chosen = F.coalesce(F.get(agreed, F.lit(0)), F.col("choices")[0])
    parts = F.transform(chosen["spans"], lambda span: F.slice("blocks", span["first"], span["size"]))
    text = F.array_join(F.flatten(parts), "\n")
    found = read.join(winners, "host", "left").select("page_id", "url", text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_pages(spark.read.parquet(table_path(data_dir, "pages")))

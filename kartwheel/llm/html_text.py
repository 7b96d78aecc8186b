"""Main text of web pages: the contiguous region with the highest score.

A page is cut into blocks of text. Words score positive and tags negative;
a linear scan finds the run of blocks with the largest sum. How much a word
counts depends on the labels around it (element names, classes, ids). These
weights are learnt from pages that mark their main text with an ``article`` or
``main`` element, and so also judge pages without such marks. Page furniture
that its element or class names as such is left out beforehand with its tags,
also inside the region, unless the main text is in it: a form can go around a
whole page.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwheel.sources.tables import table_path

SAMPLE = 4000  # pages that weights are learnt from
COMMON = 20  # words that a label needs in the sample to get a weight
TAG = -0.45  # score of a tag; a word of unknown surroundings scores 1
MARKED = 4.0  # what a page's own mark adds to or takes from each word's score

# Content that is never text of the page. This matches wherever such an element begins, however it
# ends, so that no part of a page is searched again and again.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|template|noscript|svg|iframe|select|math"
                    r"|object|canvas|audio|video)\b(?:(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?=>)|[^>]*)"
                    r"(?:\Z|(?<=/)>|>.*?(?:</\1\s*>|\Z))", re.S | re.I)
# Only for text that ends with ">", for the same reason.
MARKUP = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?][^>]*>")
ATTRIBUTE = re.compile(r"\b(class|id|role|style|aria-hidden|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that go on within a block of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
    q s samp small span strike strong sub sup time tt u var wbr""".split())
# Elements and whole names in class, id or role that name page furniture.
FURNITURE = frozenset("nav footer aside form menu dialog button fieldset".split())
NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disclaimer disqus footer gdpr masthead menu modal nav navbar navigation
    newsletter notice notices pagination popup promo promoted promotion related replies reply respond share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget complementary contentinfo
    """.split())


@dataclass
class Block:
    """A block of text with the tags since the last one and the labels around it."""

    text: str
    tags: int
    labels: tuple[str, ...]
    marked: bool
    inside: int = 0  # the innermost furniture around it
    words: int = field(init=False)

    def __post_init__(self) -> None:
        self.words = len(self.text.split())


def _without_furniture(found: list[Block], around: list[int]) -> list[Block]:
    """Leave out blocks in furniture, except in what holds the main text.

    That is furniture with most of the page's words, or with more marked words
    than there are words outside, as long as no marked text lies outside.
    ``around`` has for each piece of furniture the one around it; 0 is the page.
    """
    own, text, within = [0] * len(around), [False] * len(around), [[] for _ in around]
    for x in found:
        own[x.inside] += x.words
        text[x.inside] |= x.marked and bool(x.text)
    words, marked = own[:], [0] * len(around)
    for x in found:
        marked[x.inside] += x.words * x.marked
    for i in range(len(around) - 1, 0, -1):  # what is inside comes later than what is around it
        words[around[i]] += words[i]
        marked[around[i]] += marked[i]
        within[around[i]].append(i)
    opened, rest, main = {0}, own[0], text[0]
    closed = [(-marked[i], -words[i], i) for i in within[0]]
    heapify(closed)
    while closed and not main:
        _, _, most = heappop(closed)
        if words[most] * 2 <= words[0] and marked[most] <= rest:
            break
        opened.add(most)
        rest, main = rest + own[most], text[most]
        for i in within[most]:
            heappush(closed, (-marked[i], -words[i], i))
    outside = [x for x in found if x.inside in opened]
    out, tags = [], 0
    for x in outside:
        tags += x.tags
        if x.text:
            x.tags, tags = tags, 0
            out.append(x)
    return out


def blocks(page: str) -> list[Block]:
    """Blocks of text in page order, without page furniture. Unclosed elements are allowed."""
    page = HIDDEN.sub(lambda m: "" if m[0].startswith("<!") else "<wbr>", page)
    last = page.rfind(">") + 1
    # Name, whether it is furniture within a line, furniture around, marked, labels, place of the last element
    # that is not within a line.
    stack: list[tuple[str, bool, int, bool, tuple[str, ...], int]] = []
    top = ("", False, 0, False, (), -1)
    open_names: Counter[str] = Counter()
    around_furniture = [0]
    out: list[Block] = []
    parts: list[str] = []
    tags, end = 0, 0

    def flush() -> None:
        nonlocal tags
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, _, inside, marked, labels, _ = stack[-1] if stack else top
            out.append(Block(text, tags, labels, marked, inside))
            tags = 0

    def close(at: int) -> None:
        open_names.subtract(x[0] for x in stack[at:])
        del stack[at:]

    def leave(inside: int, own: int = 0) -> None:
        """Keep the tags so far apart from those that follow, ``own`` of which are counted already."""
        nonlocal tags
        if tags > own:
            out.append(Block("", tags - own, (), False, inside))
        tags = min(tags, own)

    for m in MARKUP.finditer(page, 0, last):
        dropped = stack and stack[-1][1]
        if not dropped:
            parts.append(page[end:m.start()])
        end = m.end()
        tags += not dropped
        if not m[2]:
            continue
        name = m[2].lower()
        if name in INLINE and name != "br":
            found = ATTRIBUTE.search(m[3]) if not m[1] and name not in VOID else None
            if not found and not any(x[0] == name for x in stack[-1:]):
                continue
        elif name == "br":
            parts.append(" ")
            continue
        else:
            flush()
        if m[1]:
            if open_names[name]:
                inside = stack[-1][2]
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name))
                if inside != (stack[-1] if stack else top)[2]:
                    leave(inside)
            continue
        if name in VOID:
            continue
        if name not in INLINE:  # a new block ends an open paragraph and all in it
            at = (stack[-1] if stack else top)[5]
            if at >= 0 and (stack[at][0] == "p" or stack[at][0] == name in ("li", "td", "tr", "dd", "dt")):
                inside = stack[-1][2]
                close(at)
                if inside != (stack[-1] if stack else top)[2]:
                    leave(inside, 1)
        _, cut, inside, marked, around, block_at = stack[-1] if stack else top
        own = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(m[3])} if m[3] else {}
        names = f"{own.get('class', '')} {own.get('id', '')} {own.get('role', '')}".lower()
        named, names = set(re.findall("[a-z]+", names)), set(names.split())
        hidden = own.get("aria-hidden") == "true" or "display:none" in own.get("style", "").replace(" ", "") \
            or re.search(r"(?:^|\s)hidden(?:\s|=|$)", m[3]) is not None
        heading = name == "header" or "header" in names
        if name in ("body", "html"):
            hidden = heading = False
            named = names = set()
        if name in FURNITURE or names & NAMES or hidden or heading and not marked:
            if name in INLINE:
                cut = True
            else:
                leave(inside, 1)
                around_furniture.append(inside)
                inside = len(around_furniture) - 1
        marked |= name in ("article", "main") or bool(named & {"main"}) or own.get("itemprop") == "articleBody"
        labels = named or ({name} if name not in ("div", "section", "article", "main", "body", "html") else set())
        stack.append((name, cut, inside, marked, (*around, *sorted(labels))[-8:], block_at if name in INLINE else len(stack)))
        open_names[name] += 1
    if not (stack and stack[-1][1]):
        parts.append(re.sub(r"<[a-zA-Z/!][^>]*\Z", "", page[end:]))
    flush()
    return _without_furniture(out, around_furniture)


def learnt_weights(pages: DataFrame, sample: int = SAMPLE) -> dict[str, float]:
    """What a word scores by the labels around it, from about ``sample`` pages, or all if there are fewer.

    Half of the difference in log frequency between marked main text and the
    rest of marked pages. Page furniture known by name takes no part.
    """
    inside, outside = Counter(), Counter()
    # The pages with the lowest hashes: every task finds its own, and they are never gathered.
    share = min(1.0, sample / max(1, pages.count()))
    some = pages.where(F.col("html").isNotNull() & (F.xxhash64("html") / 2.0 ** 63 <= 2 * share - 1)).select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = Counter()
            for page in batch.column("html").to_pylist():
                found = blocks(page)
                if any(x.marked for x in found):
                    for x in found:
                        for label in {*x.labels, ""}:
                            rows[label, x.marked] += x.words
            yield pa.RecordBatch.from_arrays([
                pa.array([k[0] for k in rows], pa.string()), pa.array([k[1] for k in rows], pa.bool_()),
                pa.array(rows.values(), pa.int64())], ["label", "marked", "n"])

    for r in (some.mapInArrow(count, "label string, marked boolean, n long").groupBy("label", "marked")
              .agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON).collect()):
        (inside if r.marked else outside)[r.label] = r.n
    base = math.log((inside[""] + 1) / (outside[""] + 1))
    return {x: max(-3.0, min(3.0, (math.log((inside[x] + 1) / (outside[x] + 1)) - base) / 2))
            for x in {*inside, *outside} if x}


def main_text(page: str, weights: dict[str, float]) -> str:
    """The main text of a page, its blocks joined by an empty line; empty if it has none."""
    found = blocks(page)
    marks = any(x.marked for x in found)
    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    for i, block in enumerate(found):
        word = 1 + sum(weights.get(x, 0.0) for x in block.labels)
        if marks:
            word += MARKED if block.marked else -MARKED
        gain = block.words * max(-5.0, min(5.0, word))
        if total + block.tags * TAG <= 0:  # tags before the region don't count
            total, start = 0.0, i
        else:
            total += block.tags * TAG
        total += gain
        if total > best:
            best, best_range = total, (start, i + 1)
    return "\n\n".join(x.text for x in found[slice(*best_range)])


def with_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id, url, text`` for all rows of ``pages``; a null page has an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                some = batch.slice(low, 256)
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), pa.array(
                    [main_text(x or "", weights) for x in some.column(2).to_pylist()], pa.string())],
                    ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return with_main_text(pages, learnt_weights(pages)).withColumn(
        "n_chars", F.length("text").cast("long"))

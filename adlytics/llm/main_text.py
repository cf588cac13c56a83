"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags. The first pass decides each
block by its length, its share of linked characters and its density of stop
words; short or doubtful blocks stay undecided. The second pass gives those the
label of the nearest decided blocks. Elements that are page furniture by their
tag never yield blocks. Those that only their class, id or role calls furniture
yield none either, unless they hold the main element or most of the page's text:
names of layouts and topics use the same words.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from adlytics.sources.tables import read_table

# Elements whose content is not text of the page, up to their end tag.
_RAW = "script|style|title|textarea|noscript|template|svg|math|iframe|object|select"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.S | re.I,
)
_HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[a-z]+")

_FURNITURE_TAGS = frozenset("head nav header footer aside form button dialog menu".split())
# Words in a class, id or role that name page furniture.
_FURNITURE_WORDS = frozenset(
    "ad ads adbox advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "cookie cookies discussion disqus footer form login masthead menu modal nav navbar navigation newsletter notice "
    "notices pager pagination popup promo promoted promotion related replies respond share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# Of these, the words for what readers write, which can be longer than the page's own text.
_DISCUSSION_WORDS = frozenset("comment comments discussion disqus replies respond".split())
# What follows these in a name tells of a layout or topic: with-sidebar, no-sidebar, category-social.
_QUALIFIERS = frozenset("with without has no category tag".split())
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that a page may leave open: the next block ends them.
_OPEN_ENDED_TAGS = frozenset("p li dt dd td th tr".split())
_CONTENT_TAGS = frozenset(("article", "main"))

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a about an and are as at be been but by for from had has have he her his i if in is it its not of on or she so "
    "that the their there they this to was we were what when which who will with you "
    "aber als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für hat ich im "
    "ist mit nach nicht noch nur oder sein sich sie sind und von vor war wie wird zu zum zur über "
    "au aux avec ce ces cette dans de du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour qu "
    "que qui sa se ses son sur un une vous "
    "al como con del el ella ellos era esta este fue ha hay las lo los más muy no nos o para pero por se ser si sin "
    "su sus también una y ya".split()
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds of the first pass; lengths in characters, the others as shares."""

    short: int = 70
    long: int = 200
    linked: float = 0.5
    stop_words_low: float = 0.15
    stop_words_high: float = 0.25


@dataclass
class _Block:
    text: str
    linked: float
    in_article: bool
    named: int  # the innermost element around it that is named like furniture, or -1
    density: float = 0.0  # the share of stop words
    foreign: bool = False  # on a page whose language the stop words don't cover


@dataclass
class _Named:
    """An element whose class, id or role names furniture."""

    parent: int
    discussion: bool
    tag: str
    level: int
    in_article: int
    holds_main: bool = False
    weight: int = 0


def _furniture_words(attributes: str) -> set[str]:
    """The words in a class, id or role that name furniture."""
    found: set[str] = set()
    if "=" in attributes:
        for groups in _HINTS.findall(attributes):
            for name in "".join(groups).lower().split():
                for word in _PART.findall(name):
                    if word in _QUALIFIERS:
                        break
                    if word in _FURNITURE_WORDS:
                        found.add(word)
    return found


def _weigh_words(blocks: list[_Block], rules: BlockRules) -> None:
    """Find each block's share of stop words, and whether the list suits the page.

    An article is found by its element in any language, so only pages without one are in question.
    """
    covered = other = 0
    for block in blocks:
        words = block.text.lower().split()
        block.density = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)
        if len(block.text) >= rules.short and block.linked <= rules.linked:
            if block.density >= rules.stop_words_low:
                covered += len(block.text)
            else:
                other += len(block.text)
    foreign = other > covered and not any(block.in_article for block in blocks)
    for block in blocks:
        block.foreign = foreign


def _first_pass(block: _Block, rules: BlockRules) -> bool | None:
    """Whether a block is main text; None where its own features don't tell."""
    if block.linked > rules.linked:
        # A sentence of an article may be one link; its surroundings decide.
        sentence = block.in_article and block.density >= rules.stop_words_low and block.text[-1] in ".!?…"
        return None if sentence else False
    if len(block.text) < rules.short:
        return None
    if block.density >= rules.stop_words_high and len(block.text) >= rules.long:
        return True
    if block.density >= rules.stop_words_low:
        return True if block.in_article else None
    if block.foreign:
        # In a language without listed stop words, length and links alone tell.
        return True
    # Tables, lists and code have few stop words; within an article their surroundings decide.
    return None if block.in_article else False


def _outside_furniture(blocks: list[_Block], named: list[_Named], rules: BlockRules) -> list[_Block]:
    """``blocks`` less those in elements that are furniture, as their names say."""
    if not named:
        return blocks
    for element in named:
        element.discussion |= element.parent >= 0 and named[element.parent].discussion
    # The page's own text counts before what readers wrote, and accepted blocks before undecided ones of articles.
    kinds: dict[tuple[bool, bool], list[_Block]] = {}
    for block in blocks:
        label = _first_pass(block, rules)
        if label or (label is None and block.in_article):
            kinds.setdefault((block.named >= 0 and named[block.named].discussion, label is None), []).append(block)
    weighed = kinds[min(kinds)] if kinds else []
    for block in weighed:
        if block.named >= 0:
            named[block.named].weight += len(block.text)
    for element in reversed(named):
        if element.parent >= 0:
            named[element.parent].weight += element.weight
            named[element.parent].holds_main |= element.holds_main
    half = sum(len(block.text) for block in weighed) / 2
    kept: list[bool] = []
    for element in named:
        kept.append((element.parent < 0 or kept[element.parent]) and (element.holds_main or element.weight > half))
    return [block for block in blocks if block.named < 0 or kept[block.named]]


def page_blocks(page: str, rules: BlockRules = BlockRules()) -> list[_Block]:
    """The blocks of a page outside its furniture, in page order."""
    blocks: list[_Block] = []
    parts: list[str] = []
    linked = anchors = in_article = 0
    skipped, depth = "", 0  # the furniture element being skipped, and how deep its own tag nests
    inner: Counter[str] = Counter()  # the elements open within it
    named: list[_Named] = []
    around: list[int] = []  # those of ``named`` that are open
    starts: dict[str, list[int]] = {}  # their places in ``around`` by tag
    levels: Counter[str] = Counter()
    loose = -1  # the place of an open-ended one

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(_Block(text, min(1.0, linked / len(text)), in_article > 0, around[-1] if around else -1))
        parts.clear()
        linked = 0

    def leave(place: int) -> None:
        """End the named element at ``place`` and those within it."""
        nonlocal in_article, anchors, loose
        close()
        in_article, anchors = named[around[place]].in_article, 0
        while len(around) > place:
            starts[named[around.pop()].tag].pop()
        if loose >= place:
            loose = -1

    at = 0
    for token in _TOKEN.finditer(page):
        if not skipped and token.start() > at:
            piece = page[at : token.start()]
            parts.append(piece)
            if anchors:
                linked += len(piece.strip())
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        ends = token[2] == "/"
        if skipped:
            if tag == skipped:
                depth += -1 if ends else 1
            elif not ends:
                inner[tag] += 1
            elif inner[tag]:
                inner[tag] -= 1
            elif starts.get(tag) and levels[tag] <= named[around[starts[tag][-1]]].level:
                depth = 0  # left open, and ended by the element around it
            if depth > 0:
                continue
            ended, skipped = skipped, ""
            if ended == tag:
                continue
        if loose >= 0 and tag in _BLOCK_TAGS:
            leave(loose)
        if ends:
            levels[tag] -= 1
            if starts.get(tag) and levels[tag] < named[around[starts[tag][-1]]].level:
                leave(starts[tag][-1])
                continue
        elif tag not in _VOID_TAGS:
            if tag in _FURNITURE_TAGS:
                close()
                skipped, depth = tag, 1
                inner.clear()
                continue
            levels[tag] += 1
            words = set() if tag in ("html", "body", "main") else _furniture_words(token[4])
            if tag == "article":
                words &= _DISCUSSION_WORDS  # a reader's comment is often an article too
            if words:
                close()
                starts.setdefault(tag, []).append(len(around))
                if tag in _OPEN_ENDED_TAGS:
                    loose = len(around)
                named.append(_Named(around[-1] if around else -1, bool(words & _DISCUSSION_WORDS), tag, levels[tag], in_article))
                around.append(len(named) - 1)
            elif tag == "main" and around:
                named[around[-1]].holds_main = True
        if tag in _BLOCK_TAGS:
            close()
            anchors = 0
            if tag in _CONTENT_TAGS:
                in_article = max(0, in_article + (-1 if ends else 1))
        elif tag == "a":
            anchors = 0 if ends else 1
        elif tag == "br":
            parts.append(" ")
    if not skipped:
        parts.append(page[at:])
    close()
    _weigh_words(blocks, rules)
    return _outside_furniture(blocks, named, rules)


def main_text(page: str | None, rules: BlockRules = BlockRules()) -> str:
    """The main text, blocks joined by an empty line; empty where there is none."""
    blocks = page_blocks(page or "", rules)
    labels = [_first_pass(b, rules) for b in blocks]
    before: list[tuple[int, bool] | None] = []
    last = None
    for i, label in enumerate(labels):
        if label is not None:
            last = (i, label)
        before.append(last)
    after: list[tuple[int, bool] | None] = []
    last = None
    for i in range(len(labels) - 1, -1, -1):
        if labels[i] is not None:
            last = (i, labels[i])
        after.append(last)
    after.reverse()
    kept = []
    for i, block in enumerate(blocks):
        label = labels[i]
        if label is None:
            near = [n for n in (before[i], after[i]) if n]
            if block.in_article:
                # Only surroundings that are all rejected outweigh the element that holds the block.
                near = [n for n in near if blocks[n[0]].in_article]
                label = not near or any(good for _, good in near)
            else:
                nearest = min((abs(i - at) for at, _ in near), default=0)
                label = not near or any(good for at, good in near if abs(i - at) == nearest)
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame, id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``(id, url, text, n_chars)`` for every page; a null or empty page has an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py()) for p in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["id", "url", "text", "n_chars"],
            )

    chosen = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.col(page).alias("page"))
    kinds = [chosen.schema[c].dataType.simpleString() for c in ("id", "url")]
    found = chosen.mapInArrow(run, f"id {kinds[0]}, url {kinds[1]}, text string, n_chars long")
    return found.withColumnRenamed("id", id).withColumnRenamed("url", url)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))

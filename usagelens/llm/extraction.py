"""Extracts the main text of web pages by classifying their blocks in two passes.

A page is cut into blocks at its block-level tags. The first pass decides blocks
by where they stand (an article, or a menu, notice, advert and so on) and all
others by length, the share of linked text and, in languages whose stop words are
known, by those. Short blocks stay open; in the second pass they take the label of the nearest
decided block.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.remote import ship_package_with_tasks

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it not of on or she that the their they this to was we were which with you "
    "aber als auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit nicht oder sich sie sind und von war wie zu zum zur "
    "au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas pour que qui sa se ses son sur un une vous "
    "al como con del el ella ellos en entre era es esta este ha las lo los más muy no para pero por se sin sobre son su sus una uno y ya".split()
)
#: Elements whose content is never text of the page.
RAW = frozenset("script style title textarea noscript iframe svg template".split())
#: Elements that hold menus, frames of the page or controls.
ASIDE = frozenset("nav header footer aside menu button select dialog".split())
MAIN = frozenset(("article", "main"))
#: Words in class and id names that mark parts beside the main text, unless the part spans the page.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies menu nav navbar navigation "
    "newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe".split()
)
#: The same where names run words together, such as ``commentlist`` or ``adslot``.
_JOINED_NAMES = re.compile(r"comments?(?:area|box|form|list|section|thread|wrap(?:per)?)|disqus|(?:adv?s?|banner)(?:box|by\w+|container|slot|unit|wrap(?:per)?)|side(?:nav|menu)|nav(?:bar|list|menu)\w*|cookie(?:bar|banner|notice)")
#: How a line on the page's rights begins.
_RIGHTS = re.compile(r"(?:copyright\W{0,3})?(?:©|\(c\)\s*(?:19|20)\d\d)|copyright\W{0,3}(?:19|20)\d\d", re.IGNORECASE)
#: Elements that start and end a block; those in CONTAINERS can hold other blocks and are followed to their end.
CONTAINERS = ASIDE | MAIN | frozenset("body div section form table ul ol dl figure blockquote details fieldset".split())
BLOCKS = CONTAINERS | frozenset("html head p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption pre hr address figcaption summary legend option".split())

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)([^>]*)(?:>|\Z)|[^<]+|<""",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Signs of scripts that write words without spaces between them: Thai to Khmer, kana and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")
_LATIN = re.compile("[A-Za-z\u00c0-\u024f]")

MAX_LINKED, ALL_LINKED = 0.3, 0.9
MIN_WORDS, LONG_WORDS = 10, 25
LOW_STOP, HIGH_STOP = 0.1, 0.25


#: Share of the page's unlinked text above which a part spans the page: with a title or main element in it, and without.
SPANS_TITLED, SPANS = 0.5, 0.8


@dataclass
class Part:
    """A container that tells something about the blocks in it.

    ``main`` marks articles and the like, ``aside`` menus and whatever lies in
    them, ``doubtful`` forms and parts whose names speak against them. ``place``
    is True for main text, False beside it and None where nothing is known.
    """

    around: Part | None
    tag: str
    main: bool
    aside: bool
    doubtful: bool
    place: bool | None = None
    size: int = 0
    titled: bool = False
    titles: int = 0

    def __post_init__(self) -> None:
        self.scope: Part | None = self if self.doubtful else self.around and self.around.scope


@dataclass
class Block:
    """A block's innermost part, element and list by number, its text pieces, and how many of its characters are linked."""

    part: Part | None
    tag: str = ""
    in_list: int = 0
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def title(self) -> bool:
        return self.tag == "h1"

    def text(self) -> str:
        return " ".join("".join(self.pieces).split())

    @property
    def place(self) -> bool | None:
        return self.part.place if self.part else None


def blocks_of(page: str, parts: list[Part]) -> Iterator[Block]:
    """The blocks of a page in order; adds the page's parts to ``parts``, outer ones first."""
    open_tags: list[tuple[str, Part | None]] = []
    names, block, links, lists, at = Counter(), Block(None), 0, 0, 0
    while token := _TOKEN.match(page, at):
        at = token.end()
        name = (token[2] or token[5] or "").lower()
        if not name:
            if token[0][0] != "<" or token[0] == "<":
                text = html.unescape(token[0])
                block.pieces.append(text)
                block.linked += len(text) if links else 0
            continue
        closing = bool(token[1] or token[4])
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name == "a":
            links = 0 if closing else 1
        elif name == "br":
            block.pieces.append(" ")
        elif name in BLOCKS:
            yield block
            if name in CONTAINERS and closing and names[name]:
                while True:
                    last, _ = open_tags.pop()
                    names[last] -= 1
                    if last == name:
                        break
            elif name in CONTAINERS and not closing:
                around = open_tags[-1][1] if open_tags else None
                part = _part(name, token[3] or token[6] or "", around)
                if part is not around:
                    parts.append(part)
                open_tags.append((name, part))
                names[name] += 1
            part = around = open_tags[-1][1] if open_tags else None
            if not closing and name not in CONTAINERS:
                part = _part(name, token[3] or token[6] or "", around)
                if part is not around:
                    parts.append(part)
            lists += name in ("ul", "ol")
            block = Block(part, "" if closing else name, lists)
    yield block


def _part(name: str, attributes: str, around: Part | None) -> Part | None:
    """The part an element opens, or the one around it if the element tells nothing; names never decide the body."""
    if name == "body":
        return around
    named = {w for m in _NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())} if attributes else set()
    main = name in MAIN or "main" in named
    aside = name != "main" and (name in ASIDE or around is not None and around.aside)
    doubtful = name != "main" and (name == "form" or bool(named & ASIDE_NAMES) or any(map(_JOINED_NAMES.fullmatch, named)))
    return Part(around, name, main, aside, doubtful) if main or doubtful or name in ASIDE else around


def place_parts(parts: list[Part], found: list[tuple[Block, str]]) -> None:
    """Decides the place of every part, given all blocks that have text.

    A doubtful part lies beside the main text, and so does all inside it, unless
    it spans the page: then it is a wrapper, and what it holds is judged as if it
    weren't there. A main element is main text wherever it stands.
    """
    total = titles = 0
    for block, text in found:
        part = block.part
        if part and part.aside:
            continue
        size = max(0, len(text) - block.linked)
        total += size
        if part:
            part.size += size
            part.titled |= block.title
        if part and part.scope:
            part.scope.titles += block.title
        else:
            titles += block.title
    for part in reversed(parts):
        if part.around:
            part.around.size += part.size
            part.around.titled |= part.titled or part.tag == "main"
        if part.tag in MAIN and part.size:
            if part.scope:
                part.scope.titles += 1
            else:
                titles += 1
    for part in parts:
        around = part.around.place if part.around else None
        if part.tag == "main":
            part.place = True
        elif part.aside or around is False:
            part.place = False
        elif part.doubtful and not (part.size > SPANS_TITLED * total if part.titled else part.size > SPANS * total and not titles):
            part.place = False
        else:
            part.place = True if part.main else around
            titles += part.titles


def _stop_words(words: list[str]) -> int:
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words)


def knows_language(found: list[tuple[Block, str]]) -> bool:
    """Whether the stop words cover the language of the page's running text.

    The text itself tells, as pages often name the language of their template.
    """
    known = total = 0
    for block, text in found:
        if block.place is not False and block.linked <= MAX_LINKED * len(text):
            words = text.lower().split()
            if len(words) >= MIN_WORDS:
                known += _stop_words(words)
                total += len(words)
    return known >= HIGH_STOP * total


def _by_words(text: str, linked: int, known: bool) -> bool | None:
    """The first label of a block whose place says nothing; None leaves a short or doubtful block open.

    Few stop words speak against a block only if its language is ``known`` to
    have them; in other languages length and links decide.
    """
    if linked > MAX_LINKED * len(text):
        return False
    words = text.lower().split()
    length = len(words) if text.isascii() else len(words) + len(_UNSPACED.findall(text)) // 2
    if length < MIN_WORDS:
        return None
    stops = _stop_words(words) / len(words)
    if stops >= HIGH_STOP or length >= LONG_WORDS and stops >= LOW_STOP:
        return True
    if not known or not text.isascii() and 2 * len(_LATIN.findall(text)) < sum(map(str.isalpha, text)):
        return True
    return False if stops < LOW_STOP else None


def link_lists(found: list[tuple[Block, str]]) -> set[int]:
    """Numbers of the blocks in lists of two or more items that hold nothing but links."""
    listed, run = set(), []
    for i, (block, text) in enumerate([*found, (Block(None), "")]):
        if block.tag == "li" and (not run or found[run[-1]][0].in_list == block.in_list):
            run.append(i)
            continue
        if len(run) > 1 and all(found[k][0].linked >= ALL_LINKED * len(found[k][1]) for k in run):
            listed.update(run)
        run = [i] if block.tag == "li" else []
    return listed


def inherited(labels: list[bool | None]) -> list[bool]:
    """The second pass: open labels take the nearest decided one, on a tie the earlier; all open means main text."""
    before, after, last = [], [], None
    for i, label in enumerate(labels):
        last = i if label is not None else last
        before.append(last)
    last = None
    for i in range(len(labels) - 1, -1, -1):
        last = i if labels[i] is not None else last
        after.append(last)
    after.reverse()
    near = [b if a is None or b is not None and i - b <= a - i else a for i, (b, a) in enumerate(zip(before, after))]
    return [True if n is None else labels[n] for n in near]


def main_text(page: str | None) -> str:
    """The page's main text, one line per block; empty for null, empty and textless pages.

    An article's end parts it from what stands around, so short blocks outside
    take their label from other blocks outside; where none of those is decided,
    the article is the whole main text. Lists of links and short lines on the
    page's rights aren't main text, not even in an article.
    """
    parts: list[Part] = []
    found = [(b, t) for b in blocks_of(page or "", parts) if (t := b.text())]
    place_parts(parts, found)
    links = link_lists(found)
    found = [(b, t) for i, (b, t) in enumerate(found) if i not in links and not (_RIGHTS.match(t) and len(t.split()) < LONG_WORDS)]
    known = knows_language(found)
    labels = [_by_words(t, b.linked, known) if b.place is None else b.place for b, t in found]
    rest = [label for (b, _), label in zip(found, labels) if not b.place]
    if len(rest) < len(found) and all(label is None for label in rest):
        rest = [False] * len(rest)
    good = iter(inherited(rest))
    return "\n".join(t for b, t in found if b.place or next(good))


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html_column: str = "html") -> DataFrame:
    """Per page row: id, url and ``text``. Repeated rows stay apart, other columns are ignored."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                texts = pa.array([main_text(page.as_py()) for page in batch.column(2)], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], texts], names=["page_id", "url", "text"])

    ship_package_with_tasks()
    chosen = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html_column).alias("html"))
    return chosen.mapInArrow(extract, f"page_id {pages.schema[page_id].dataType.simpleString()}, url string, text string")

"""Finds e-mail and network addresses, card and phone numbers in texts.

Exact patterns find well-formed ones. A character tagger, trained on labelled
examples set into texts of the corpus, adds those written in other ways, such as
national phone numbers of several countries. It reads overlapping windows around every
digit and ``@``, without which none of these kinds can be; each character takes
its label from the window in whose middle it lies best.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.remote import ship_package_with_tasks
from .tagger import Tagger, char_classes

KINDS = ("email", "ip", "card", "phone")
WINDOW, STEP = 80, 40
#: Texts of the corpus that serve as background for the labelled examples, and the number of examples.
SAMPLE_ROWS, EXAMPLES = 200, 8000

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@]+")
_NATIONAL = re.compile(r"\(?[0-9]+\)?(?:(?:[ ./-]| - | / )?\(?[0-9]+\)?)*")
#: How phone numbers are written inside their countries; 9 stands for any digit, 1 for any but zero.
PHONE_FORMS = (
    "(199) 199-9999", "199-199-9999", "199.199.9999", "199 199 9999",  # North America
    "019 19999999", "019/1999999", "0199 1999999", "0199-199999", "(019) 1999999", "01999 199999",  # Germany, Austria
    "01 99 99 99 99", "01.99.99.99.99", "01-99-99-99-99", "0199999999",  # France, Belgium
    "019 1999 9999", "01999 199999", "0199 199 9999", "(019) 1999 9999",  # United Kingdom
    "199 99 99 99", "199 199 999",  # Spain, Poland
    "01 1999 9999", "019-1999999", "01-19999999", "019 199 99 99",  # Italy, Netherlands, Switzerland
    "1 (199) 199-99-99", "1 199 199-99-99",  # Russia
    "01-1999-9999", "019-1999-9999", "199 1999 9999",  # Japan, China
    "(19) 19999-9999", "(01) 1999 9999", "0199 199 999", "01-199 999 99",  # Brazil, Australia, Sweden
)
#: Numbers that aren't phone numbers: counts, dates, times, sums, ranges, versions, book and tax numbers.
OTHER_FORMS = (
    "1", "19", "199", "1999", "19999", "199999", "1999999", "19999999", "199999999", "1999999999", "199999999999", "1.9", "19.99", "1.9.9", "19:99", "19:99:99",
    "1999-09-19", "1999-19-09", "19.09.1999", "09.19.1999", "09/19/1999", "19/09/1999", "1999-09-19 19:99", "19.09.1999 09:99", "1999-1999", "199-199", "19-19",
    "1,999", "1,999,999", "1.999.999", "1 999", "19 999", "199 999", "1 999 999", "19 999 999", "19.999,99", "999-1-99-199999-9", "199-19-9999", "19-9999999",
    "19999-9999", "1999 1999", "19, 19, 19", "1999/99", "1999999-99",
)


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if c in string.digits]


def passes_luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(doubled) + sum(digits[::-2])) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in text.split("."))
    digits = _digits(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Grows each address from its ``@``, so a long run of letters is read once."""
    free = before = 0
    while (at := text.find("@", before)) >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield "email", start, domain.end()
        free = domain.end() if domain else at + 1
        before = free


def well_formed(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and stop of everything that fits its kind's exact pattern."""
    if not _SIGNS.search(text):
        return []
    found = list(_emails(text))
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return found


def _example(kind: int, rng: np.random.Generator) -> str:
    """A made-up instance of one kind, or for 0 a number that is none of them."""
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    name = lambda: "".join(rng.choice(list(string.ascii_lowercase), rng.integers(2, 10)))
    pick = lambda *options: options[rng.integers(len(options))]
    if kind == 1:
        return f"{name()}{pick('', '.', '_')}{pick(name(), number(2))}@{name()}{pick('', '.' + name())}.{pick('com', 'org', 'net', 'de')}"
    if kind == 2:
        return ".".join(str(x) for x in rng.integers(0, 256, 4))
    if kind == 3:
        gap = pick("", " ", "-")
        return gap.join(number(4) for _ in range(4))
    fill = lambda form: "".join(str(rng.integers(c == "1", 10)) if c in "19" else c for c in form)
    if kind == 4:
        area, rest = number(3), f"{number(3)}{pick('-', ' ', '.')}{number(4)}"
        abroad = pick(f"+{number(1)} ({area}) {rest}", f"+{number(2)} {area} {number(7)}")
        # The North American forms differ from other numbers only in the lengths of their groups, so they are shown more often.
        return abroad if rng.random() < 0.1 else fill(pick(*PHONE_FORMS, *PHONE_FORMS[:4] * 3))
    return pick(name() + number(3), f"@{name()}") if rng.random() < 0.15 else fill(pick(*OTHER_FORMS))


def labelled_windows(texts: list[str], n: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Windows of character classes and their labels: known instances of every kind set into the given texts."""
    rng = np.random.default_rng(seed)
    texts = [t for t in (_SIGNS.sub("", t) for t in texts) if len(t) > WINDOW] or [" the words of a text, and more of them." * 5]
    x, y = np.empty((n, WINDOW), np.uint8), np.zeros((n, WINDOW), np.uint8)
    for row in range(n):
        kind = int(rng.integers(0, len(KINDS) + 1))
        text, item = texts[rng.integers(len(texts))], _example(kind, rng)
        begin, at = int(rng.integers(0, len(text) - WINDOW + 1)), int(rng.integers(0, WINDOW))
        around = text[begin:begin + WINDOW]
        whole = f"{around[:at]} {item} {around[at:]}"
        shift = int(rng.integers(0, len(whole) - WINDOW + 1))
        x[row] = char_classes(whole[shift:shift + WINDOW])
        first, last = max(0, at + 1 - shift), max(0, at + 1 + len(item) - shift)
        y[row, first:last] = kind
    return x, y


def train_tagger(docs: DataFrame, text: str = "text") -> Tagger:
    """A tagger trained on examples set into at most ``SAMPLE_ROWS`` texts of the corpus."""
    rows = docs.select(text).where(F.col(text).isNotNull()).limit(SAMPLE_ROWS).collect()
    return Tagger(len(KINDS) + 1).fit(*labelled_windows([r[0] for r in rows], EXAMPLES))


def _window_starts(text: str) -> list[int]:
    """Starts of all windows, on a fixed grid, that hold a digit or ``@``."""
    numbers: list[int] = []
    for sign in _SIGNS.finditer(text):
        first = max(0, -(-(sign.start() - WINDOW + 1) // STEP), numbers[-1] + 1 if numbers else 0)
        numbers.extend(range(first, (sign.end() - 1) // STEP + 1))
    return [n * STEP for n in numbers]


def tagged(texts: list[str], tagger: Tagger, at_once: int = 4096) -> list[list[tuple[str, int, int]]]:
    """For each text the spans the tagger sees, reconciled over its overlapping windows."""
    places = [(i, s) for i, t in enumerate(texts) for s in _window_starts(t)]
    classes = {i: np.pad(char_classes(texts[i]), (0, WINDOW), constant_values=3) for i in {i for i, _ in places}}
    labels = {i: np.zeros(len(c), np.uint8) for i, c in classes.items()}
    depth = {i: np.zeros(len(c), np.uint8) for i, c in classes.items()}
    own = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.uint8)
    for first in range(0, len(places), at_once):
        some = places[first:first + at_once]
        decoded = tagger.decode(np.stack([classes[i][s:s + WINDOW] for i, s in some]))
        for (i, s), row in zip(some, decoded):
            deeper = own > depth[i][s:s + WINDOW]
            labels[i][s:s + WINDOW][deeper] = row[deeper]
            depth[i][s:s + WINDOW][deeper] = own[deeper]
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for i, row in labels.items():
        edges = np.flatnonzero(np.diff(row[:len(texts[i])], prepend=0, append=0))
        found[i] = [(KINDS[row[a] - 1], int(a), int(b)) for a, b in zip(edges[:-1], edges[1:]) if row[a]]
    return found


def _plausible(kind: str, text: str) -> bool:
    """Whether a tagged span can be what the tagger takes it for."""
    if kind == "email":
        return bool(re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]+", text))
    if kind == "ip":
        return bool(_IP.fullmatch(text)) and _valid(kind, text)
    if kind == "card":
        return _valid(kind, text)
    return 7 <= len(_digits(text)) <= 15 and bool(_NATIONAL.fullmatch(text))


def _grown(text: str, start: int, stop: int) -> tuple[int, int]:
    """A tagged phone number with the digits and the bracket it was cut from."""
    while 0 < start < stop and text[start - 1] in string.digits and text[start] in string.digits:
        start -= 1
    while start < stop < len(text) and text[stop] in string.digits and text[stop - 1] in string.digits:
        stop += 1
    if start and text[start - 1] == "(" and ")" in text[start:stop]:
        start -= 1
    return start, stop


def personal_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """Well-formed data and what the tagger adds beside it, by start, then kind."""
    results = []
    for text, extra in zip(texts, tagged(texts, tagger)):
        spans = well_formed(text)
        if extra:
            taken = np.zeros(len(text), dtype=bool)
            for kind, start, stop in spans:
                taken[start:stop] = True
                if kind == "ip" and re.match(r"\.[0-9]", text[stop:stop + 2]):
                    taken[start:stop] = False  # five groups and more are no address, but can be a phone number
            for kind, start, stop in extra:
                piece = text[start:stop]
                start, stop = start + len(piece) - len(piece.lstrip()), stop - len(piece) + len(piece.rstrip())
                if kind == "phone":
                    start, stop = _grown(text, start, stop)
                if start < stop and not taken[start:stop].any() and _plausible(kind, text[start:stop]):
                    spans.append((kind, start, stop))
        results.append(sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))))
    return results


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tagger: Tagger | None = None) -> DataFrame:
    """Per document row: id and ``spans`` (kind, start, stop, exact) by start, then kind.

    Positions count characters from 0, stops are exclusive; ``exact`` tells
    pattern matches from what the tagger adds. Without a tagger one is trained on
    the corpus first. Null and empty texts have no spans, repeated rows stay
    apart, other columns are ignored.
    """
    model = tagger or train_tagger(docs, text)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("exact", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                rows = []
                for t, spans in zip(texts, personal_spans(texts, model)):
                    exact = set(well_formed(t)) if spans else ()
                    rows.append([{"kind": k, "start": a, "stop": b, "exact": (k, a, b) in exact} for k, a, b in spans])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], names=["doc_id", "spans"])

    ship_package_with_tasks()
    kind = docs.schema[doc_id].dataType.simpleString()
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(find, f"doc_id {kind}, spans array<struct<kind:string,start:int,stop:int,exact:boolean>>")

"""Column expressions over whole texts: words, windows of words and their hashes."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words: ASCII white space only.
SPACES = r"[\x20\x09-\x0D]+"
#: What separates plain words in lower-cased text: every ASCII character but digits and a-z.
NO_LETTERS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column, separators: str = SPACES) -> Column:
    """The words of ``text`` between ``separators``; null has none."""

    def inner(pieces: Column) -> Column:
        before = (F.get(pieces, F.lit(0)) == "").cast("int")
        after = (F.element_at(pieces, -1) == "").cast("int")
        return F.slice(pieces, before + 1, F.greatest(F.size(pieces) - before - after, F.lit(0)))

    return let(F.split(F.coalesce(text, F.lit("")), separators, -1), inner)


def window_starts(word_list: Column, length: int) -> Column:
    """Start positions, from 0, of the windows of ``length`` words."""
    last = F.size(word_list) - length
    return F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))


def window(word_list: Column, start: Column, length: int) -> Column:
    return F.slice(word_list, start + 1, F.lit(length))


def add_up(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x)

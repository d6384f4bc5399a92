"""Finds licence notices in texts through a positional index of their rarest words.

Each notice is known by its rarest words in the corpus and by where they stand
in the notice. A document's occurrences of such a word propose places for the
notice; a second rare word at the right distance, the notice's key phrase and
the share of agreeing words decide.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .decontamination import plain_words
from .text import let


@dataclass(frozen=True)
class Notice:
    """A licence's label, the words of one of its notices and the phrase a match must hold."""

    label: str
    text: str
    phrase: str


#: Short declarations; a place counts only where the whole phrase stands.
DECLARATIONS = tuple(
    Notice(label, phrase, phrase)
    for label, phrase in (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))
)
#: Opening sentences of well-known licence texts and file headers, in plain lower-case words.
FULL_TEXTS = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("isc", "copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice", "for any purpose with or without fee is hereby granted"),
    Notice("gpl", "is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    Notice("lgpl", "is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl", "is free software you can redistribute it and or modify it under the terms of the gnu affero general public license", "gnu affero general public license"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("epl", "the accompanying materials are made available under the terms of the eclipse public license", "eclipse public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software released into the public domain"),
    Notice("cc0", "has waived all copyright and related or neighboring rights to", "waived all copyright and related or neighboring rights"),
    Notice("cc-by-4", "work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    Notice("cc-by-sa-4", "work is licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike 4 0"),
)
#: Smallest share of a full text's words that must stand where the notice has them.
MIN_AGREEMENT = 0.8
#: Words that may be inserted or missing between the key phrase and another word of the notice.
SLACK = 2


def inverse_document_frequency(docs: DataFrame, text: str, vocabulary: list[str]) -> dict[str, float]:
    """IDF over all documents of the words in ``vocabulary``; only one number per word reaches the driver."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    present = docs.select(F.explode(F.concat(F.array_intersect(plain_words(F.col(text)), known), F.array(F.lit("")))).alias("word"))
    counts = {row.word: row["count"] for row in present.groupBy("word").count().collect()}
    return {w: math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) for w in vocabulary}


def _places(w: Column, spots: Column, notice: Notice, idf: dict[str, float]) -> Column:
    """Verified places of one notice: start of its key phrase and share of agreeing words."""
    own = notice.text.split()
    phrase = notice.phrase.split()
    at = next(i for i in range(len(own)) if own[i:i + len(phrase)] == phrase)
    lead, second = _anchors(notice, idf)

    def verified(start: Column) -> Column:
        def near(word: Column, i: Column) -> Column:
            first = start + i + 1 - SLACK
            return F.array_contains(F.slice(w, F.greatest(first, F.lit(1)), F.greatest(F.least(first, F.lit(1)) + 2 * SLACK, F.lit(0))), word)

        agree = F.transform(F.array(*[F.lit(x) for x in own]), near)
        share = F.size(F.filter(agree, lambda x: x)) / F.lit(len(own))
        whole_phrase = F.slice(w, start + at + 1, len(phrase)) == F.array(*[F.lit(x) for x in phrase])
        return F.when((F.get(w, start + second) == own[second]) & whole_phrase, share)

    starts = F.transform(F.filter(spots, lambda i: (F.get(w, i) == own[lead]) & (i >= lead - at)), lambda i: i - lead)
    found = F.transform(starts, lambda s: F.struct((s + at).alias("start"), verified(s).alias("share")))
    return F.filter(found, lambda x: x["share"] >= MIN_AGREEMENT)


def _anchors(notice: Notice, idf: dict[str, float]) -> list[int]:
    """Positions of the notice's two rarest words inside its key phrase; on a tie the earlier word leads."""
    own, phrase = notice.text.split(), notice.phrase.split()
    at = next(i for i in range(len(own)) if own[i:i + len(phrase)] == phrase)
    return sorted(range(at, at + len(phrase)), key=lambda i: (-idf[own[i]], i))[:2]


def scan_licenses(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
    declarations: tuple[Notice, ...] = DECLARATIONS, full_texts: tuple[Notice, ...] = FULL_TEXTS,
) -> DataFrame:
    """Per document row: places of declarations, labels found and a score from 0 to 1.

    ``places`` holds the word positions where declared phrases start, sorted;
    ``declared`` and ``labels`` are sorted and distinct, the latter with those
    of recognised licence texts. The score is the best share of agreeing words.
    Null and empty texts give no words, places or labels; repeated rows stay
    apart and other columns are ignored.
    """
    notices = declarations + full_texts
    idf = inverse_document_frequency(docs, text, sorted({w for n in notices for w in n.text.split()}))
    leads = sorted({n.text.split()[_anchors(n, idf)[0]] for n in notices})
    lead_words = F.array(*[F.lit(x) for x in leads])
    nowhere = F.array().cast("array<struct<start:int,share:double>>")

    def scan(w: Column) -> Column:
        every = F.sequence(F.lit(0), F.greatest(F.size(w) - 1, F.lit(0)))
        spots = F.when(F.arrays_overlap(w, lead_words), F.filter(every, lambda i: F.get(w, i).isin(leads))).otherwise(F.array().cast("array<int>"))
        return let(spots, lambda s: F.struct(
            F.size(w).cast("long").alias("n_words"),
            *[F.when(F.size(s) > 0, _places(w, s, n, idf)).otherwise(nowhere).alias(f"notice_{k}") for k, n in enumerate(notices)],
        ))

    def labels(of: tuple[Notice, ...], first: int) -> Column:
        named = [F.when(F.size(f"found.notice_{first + k}") > 0, F.lit(n.label)) for k, n in enumerate(of)]
        return F.array_sort(F.array_distinct(F.array_compact(F.array(*named))))

    places = F.concat(*[F.col(f"found.notice_{k}") for k in range(len(declarations))])
    every_place = F.concat(*[F.col(f"found.notice_{k}") for k in range(len(notices))])
    found = docs.select(F.col(doc_id).alias("doc_id"), let(plain_words(F.col(text)), scan).alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        F.sort_array(F.transform(places, lambda p: p["start"])).alias("places"),
        labels(declarations, 0).alias("declared"),
        labels(notices, 0).alias("labels"),
        F.coalesce(F.array_max(F.transform(every_place, lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )

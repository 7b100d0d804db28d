"""Licence notices in documents, found through a positional index of rare words.

Every notice has a phrase that must stand in a text word for word. Words of these phrases are
posted with their place in it. The document frequency of the words, counted over all documents,
tells which words of each phrase are rarest; only these are looked up in a text. Where their
places in the text agree on where the phrase begins, the phrase is verified, and the words of
the whole notice around it are compared. Everything is built from column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # in lower-case text: all ASCII but letters and digits
LOOKED_UP = 2  # rare words of a phrase that have to agree on its place


@dataclass(frozen=True)
class Notice:
    """``wording`` is the notice in lower-case words; ``phrase`` is the part that must be there."""

    label: str
    phrase: str
    wording: str

    @property
    def before(self) -> int:
        """Words of the notice before the phrase."""
        return len(f" {self.wording} ".partition(f" {self.phrase} ")[0].split())


# Opening or naming sentences of common licences, in lower case and without punctuation.
NOTICES = (
    Notice("mit", "under the mit license", "under the mit license"),
    Notice("mit", "permission is hereby granted free of charge",
           "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("apache-2", "apache license version 2", "under the apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms",
           "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("isc", "permission to use copy modify and or distribute this software",
           "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    Notice("gpl-2", "gnu general public license version 2", "under the gnu general public license version 2"),
    Notice("gpl-3", "gnu general public license version 3", "under the gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license", "under the terms of the gnu affero general public license"),
    Notice("mpl-2", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Notice("unlicense", "free and unencumbered software",
           "this is free and unencumbered software released into the public domain"),
    Notice("cc-by", "cc by 4 0", "under cc by 4 0"),
    Notice("cc-by-nc", "cc by nc", "under cc by nc 4 0"),
    Notice("cc-by-sa", "cc by sa", "under cc by sa 4 0"),
    Notice("cc-by", "creative commons attribution", "under a creative commons attribution 4 0 international license"),
)


def words(text: str | Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z in lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATOR), "")


def rare_words(docs: DataFrame, notices: tuple[Notice, ...], text: str = "text") -> dict[str, list[str]]:
    """The rarest words of each phrase, by the number of documents that have them.

    Only the counts of the phrases' own words reach the driver.
    """
    known = sorted({w for n in notices for w in n.phrase.split()})
    counts = dict(docs.select(F.explode(F.array_intersect(words(text), F.lit(known))).alias("word"))
                  .groupBy("word").count().collect())
    return {n.phrase: sorted(set(n.phrase.split()), key=lambda w: (counts.get(w, 0), w))[:LOOKED_UP]
            for n in notices}


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Find every place of every notice's phrase in whole texts.

    Returns ``key``, ``n_words`` and ``places``, an array of (label, phrase, start, share) in the
    order of the notices: ``start`` is the place of the phrase's first word, counted from 0, and
    ``share`` the part of the notice's words that stand where the notice has them. Null and empty
    texts have no words and no places. Rows stay as they are, also repeated ones and those
    without a key; other columns are ignored.
    """
    rare = rare_words(docs, notices, text)
    index = F.array(*[F.struct(
        F.lit(n.label).alias("label"), F.lit(n.phrase).alias("phrase"), F.lit(n.phrase.split()).alias("must"),
        F.lit(n.wording.split()).alias("wording"), F.lit(n.before).alias("before"),
        F.array(*[F.struct(F.lit(w).alias("word"), F.lit(n.phrase.split().index(w)).alias("place"))
                  for w in rare[n.phrase]]).alias("rare")) for n in notices])
    wanted = sorted({w for found in rare.values() for w in found})

    spots = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(wanted), F.struct(
        w.alias("word"), i.alias("at")))))

    def starts(posting: Column) -> Column:
        """Where the phrase would begin, for each place of one of its rare words."""
        same = F.filter("spots", lambda s: s["word"] == posting["word"])
        return F.transform(same, lambda s: s["at"] - posting["place"])

    def share(notice: Column, start: Column) -> Column:
        place = start - notice["before"]
        right = F.filter(F.transform(notice["wording"], lambda w, i: F.when(
            place + i >= 0, F.get("words", F.greatest(place + i, F.lit(0)))) == w), lambda same: same)
        return F.size(right) / F.size(notice["wording"])

    def places(notice: Column) -> Column:
        agreed = F.aggregate(F.slice(notice["rare"], 2, LOOKED_UP), starts(notice["rare"][0]),
                             lambda found, posting: F.array_intersect(found, starts(posting)))
        verified = F.filter(agreed, lambda s: (s >= 0) & (
            F.slice("words", F.greatest(s, F.lit(0)) + 1, F.size(notice["must"])) == notice["must"]))
        return F.transform(verified, lambda s: F.struct(
            notice["label"].alias("label"), notice["phrase"].alias("phrase"), s.cast("long").alias("start"),
            share(notice, s).alias("share")))

    none = F.array().cast("array<struct<label:string,phrase:string,start:bigint,share:double>>")
    return (docs.select(key, words(text).alias("words")).select(key, "words", spots.alias("spots"))
            .select(key, F.size("words").cast("long").alias("n_words"),
                    F.when(F.size("spots") > 0, F.flatten(F.transform(index, places))).otherwise(none).alias("places")))

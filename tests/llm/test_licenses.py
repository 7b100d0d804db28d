"""Licence notices against a search at every word."""

import re

from tradelake.llm import licenses

TEXTS = [
    None, "", " \n", "Released under the MIT License.", "UNDER THE MIT-LICENSE under the mit\nlicense",
    "Under the MIT Licence", "mitunder the mit license", "cc by nc by nc", "CC BY-NC 4.0, not CC BY-SA 4.0",
    "Licensed under the Apache License, Version 2.0 (the License)", "apache license version 20",
    "éunder the mit license", "under the mit license", "license mit the under",
    "word " * 30_000 + "under the mit license", "x" * 200_000 + " cc by nc",
    "Permission is hereby granted, free of charge, to any person obtaining a copy",
]


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_places_equal_a_search_at_every_word(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, TEXTS[3], "x"), (3, TEXTS[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    got = licenses.find_notices(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = plain_words(TEXTS[3 if row.doc_id is None else row.doc_id])
        want = []
        for notice in licenses.NOTICES:
            phrase, wording = notice.phrase.split(), notice.wording.split()
            for at in range(len(words)):
                if words[at:at + len(phrase)] == phrase:
                    low = at - notice.before
                    right = sum(low + i >= 0 and words[low + i:low + i + 1] == [w] for i, w in enumerate(wording))
                    want.append((notice.label, notice.phrase, at, right / len(wording)))
        assert row.n_words == len(words) and sorted(map(tuple, row.places)) == sorted(want)


def test_each_phrase_is_part_of_its_notice():
    for notice in licenses.NOTICES:
        words = notice.wording.split()
        assert words[notice.before:][:len(notice.phrase.split())] == notice.phrase.split()


def test_no_documents(spark):
    assert licenses.find_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0

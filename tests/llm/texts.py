"""Rows that the corpus tests share. All texts here are made up for the tests."""

import re

WORDS = "the of and to in is that for it as was with be by on not he his but at are this have from or had an they which one".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sentence(seed, n):
    """n made-up words in an order that depends on the seed alone."""
    out, x = [], seed * 7919 + 1
    for _ in range(n):
        x = (x * 1103515245 + 12345) % 2**31
        out.append(WORDS[(x >> 8) % len(WORDS)] + "abcdefgh"[(x >> 16) % 8])
    return " ".join(out)


#: Null, empty, blank, odd characters, line ends, a long word, a long text, and a repeated text.
ODD = [None, "", " \n\t ", "a", "É ß 日本 🙂 \u00a0 x", "a\r\nb\na\r\n", "x" * 5000, sentence(1, 9000), sentence(2, 40), sentence(2, 40)]


def odd_documents(spark):
    """Odd texts with repeated and null ids, and columns named like those the operators add."""
    rows = [(i if i != 4 else None, text, "clash", 1.5, True) for i, text in enumerate(ODD)] + [(9, ODD[9], "clash", 1.5, True)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score double, kept boolean")

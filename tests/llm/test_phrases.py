"""Phrases against a plain count of all runs of words. All texts are made up."""

import random
import re
import sys
from collections import Counter
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parent))

from texts import odd_documents

from faresettle.llm import phrases


def expected(rows, least, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    counts[lang or "und", tuple(words[i : i + k])] += 1
    common = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    found = {}
    for (lang, p), a in common.items():
        around = [n for (x, q), n in common.items() if x == lang and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
        if not any(100 * n >= 80 * a for n in around):
            cuts = [(2000000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return [
        (lang, rank, p.decode(), -a, l, r, total[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)
    ]


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "MIN_COUNT", 6)
    monkeypatch.setattr(phrases, "TOP", 4)
    monkeypatch.setattr(phrases, "SHARD_BYTES", 900)  # so that phrases occur in several shards
    rng = random.Random(8)
    words = [f"w{i}" for i in range(25)] + ["été", "Über", "x y", "日本", "--"]
    fixed = ["in the long run", "New York city", "ad hoc", "a a a a a"]
    rows = []
    for i in range(150):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randint(0, 40))]
        rows.append((rng.choice(["en", "en", "de", None]), "".join(p + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ",", " \r\n"]) for p in parts)))
    rows += [(None, None), ("fr", ""), ("en", " .. ")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    got = sorted(tuple(r) for r in phrases.mine_phrases(docs).collect())
    assert got == sorted(expected(rows, 6, 4))
    assert {r[0] for r in got} == {"en", "de", "und"} and max(r[1] for r in got) == 4


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark).selectExpr("*", "'en' AS lang", "1 AS length")
    rows = [("en", r.text) for r in docs.collect()]
    assert sorted(tuple(r) for r in phrases.mine_phrases(docs).collect()) == sorted(expected(rows, 30, 2000))
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_rare_phrases_of_frequent_pairs_are_not_written_out(spark):
    # Made-up texts: "red apple" and "apple pie" are frequent, but meet only once.
    rows = [("en", "red apple. apple pie. one long way home")] * 40 + [("en", "red apple pie")]
    texts = spark.createDataFrame(rows, "lang string, text string")
    context = spark.sparkContext
    pairs = context.broadcast(phrases.frequent_bits(texts))
    longer = context.broadcast(phrases.frequent_bits(texts, pairs))
    written = texts.mapInArrow(phrases._phrase_counts(pairs, longer), "lang string, length int, phrase string, n long")
    found = {r.phrase for r in written.where("length > 1").collect()}
    assert found == {"red apple", "apple pie", "one long", "long way", "way home", "one long way", "long way home", "one long way home"}

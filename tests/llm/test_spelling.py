"""Spelling variants against a plain search over all pairs of words. All words are made up."""

import random
import re
import sys
from collections import Counter
from itertools import combinations
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parent))

from texts import odd_documents

from faresettle.llm import spelling_variants as variants


def distance_is_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    runs = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in runs.items() if len(w) >= 6 and c >= 5}
    near = {w: [] for w in n}
    for a, b in combinations(n, 2):
        if distance_is_one(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: b for w, b in best.items() if n[b] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_variants_equal_a_search_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(variants, "BLOCK_WORDS", 15)  # so that parts have several blocks
    monkeypatch.setattr(variants, "HELD_WORDS", 50)
    rng = random.Random(4)
    words = {"".join(rng.choices("abéno", k=rng.randint(5, 8))) for _ in range(250)} | {"x" * 60, "x" * 61, "x" * 59 + "y", "naïveté", "naivete"}
    words |= {w[:3] + rng.choice("abÿ") + w[3:] for w in sorted(words)[:80]}
    texts = []
    for w in sorted(words):
        texts += [w.upper() if w.isascii() and i % 3 == 0 else w for i in range(rng.choice([4, 5, 6, 30, 160, 900]))]
    rng.shuffle(texts)
    texts = [" 1,".join(texts[i : i + 100]) + " łódkałódka" for i in range(0, len(texts), 100)] + [None, "", "--"]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    got = [tuple(r) for r in variants.spelling_variants(docs).collect()]
    want = expected(texts)
    assert len(got) == len(want) and set(got) == want
    assert sum(form is not None for _, form, *_ in want) > 20 and any(form != root for _, form, root, *_ in want if form)


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    assert {r.word for r in variants.spelling_variants(docs).collect()} == {r[0] for r in expected([r.text for r in docs.collect()])}
    assert variants.spelling_variants(docs.limit(0)).count() == 0

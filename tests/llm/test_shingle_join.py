"""Links between shingle sets against a comparison of all pairs. All texts are made up."""

import random
import re
import sys
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

sys.path.insert(0, str(Path(__file__).parent))

from texts import odd_documents, sentence

from faresettle.llm import shingle_join


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        x, y = sets[a][1], sets[b][1]
        if x and y and 100 * len(x & y) >= 80 * len(x | y):
            old, new = group[a], group[b]
            group = [new if g == old else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    return sorted((str(i), len(s), str(least.get(g))) for (i, s), g in zip(sets, group))


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randint(0, 1)] = [f"new{rng.random()}"]
    return " ".join(words)


@pytest.mark.parametrize("block", [4_000_000, 2_000])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block)  # the small one splits neighbourhoods
    rng = random.Random(3)
    texts = []
    for family in range(12):
        text = sentence(family, rng.choice([6, 30, 80, 200]))
        texts += [edited(rng, text, rng.choice([0, 1, 1, 2, 3, 4])) for _ in range(rng.choice([1, 5, 25]))]
    shared = sentence(99, 70)  # a passage of many documents, and templates that differ in a fourth of their words
    texts += [sentence(200 + i, 60) + " " + shared + " " + sentence(300 + i, 60) for i in range(20)]
    texts += [sentence(400 + i, rng.choice([8, 12, 16])) + " " + shared for i in range(30)]
    chain = sentence(98, 300).split()
    texts += [" ".join(chain[8 * i : 8 * i + 150]) for i in range(12)]
    texts += [texts[5].upper(), texts[5].replace(" ", "\n"), "a b", "A  b", "b a", "", None]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = shingle_join.shingle_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == expected(rows)


def test_overlaps_in_the_trie():
    rng = np.random.default_rng(5)
    sets = {tuple(np.flatnonzero(rng.random(30) < p)) for p in rng.uniform(0.3, 0.95, 300)} - {()}
    sets = [np.array(x) for x in sorted(sets)]
    sizes = np.array([len(x) for x in sets]) + rng.integers(0, 3, len(sets))
    trie = shingle_join.Trie(sets, sizes)
    marks = np.zeros(30, dtype=bool)
    for own, size in zip(sets, sizes):
        found = dict(zip(*(x.tolist() for x in trie.overlaps(own, size, marks))))
        assert all(n == len(np.intersect1d(own, sets[i])) for i, n in found.items())
        both = np.array([len(np.intersect1d(own, x)) for x in sets])
        assert set(np.flatnonzero(100 * both >= 80 * (size + sizes - both))) <= set(found)
        assert len(found) < len(sets)


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    got = shingle_join.shingle_groups(docs).collect()
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == expected(rows)
    same_id = spark.createDataFrame([(1, sentence(1, 50)), (1, sentence(2, 50)), (3, sentence(2, 50))], "doc_id long, text string")
    assert sorted(tuple(r) for r in shingle_join.shingle_groups(same_id).collect()) == [(1, 46, 1), (1, 46, 1), (3, 46, 1)]
    assert shingle_join.shingle_groups(docs.limit(0)).count() == 0

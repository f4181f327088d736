"""Byte-level BPE, packing and language-model scores."""

import hashlib
import math
import os
import random
import sys
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

sys.path.insert(0, str(Path(__file__).parent))

from texts import ODD, odd_documents, sentence, words

from faresettle.llm import byte_bpe, language_model, packing
from faresettle.llm.pretokens import SPLIT_PATTERN

PIECES = ["'s", "'re", "'ll", "'", "''", "a", "say", "  ", " ", "\n", "\t", " 12", "x1", "é", "!!", "'ve", "'d ", "\u00a0", "日本", "🙂", "\r\n", "<|endoftext|>"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def mixed(spark):
    """Made-up texts of contractions, blanks and scripts in any order."""
    random.seed(5)
    texts = ["".join(random.choices(PIECES, k=random.randint(0, 12))) for _ in range(2000)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_ids_equal_the_tokenizer_library(spark, mixed):
    import tiktoken

    path = vocabulary("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    for docs in (mixed, odd_documents(spark)):
        text = {r.doc_id: r.text or "" for r in docs.collect()}
        for r in byte_bpe.token_digests(docs, path).collect():
            ids = library.encode_ordinary(text[r.doc_id])
            assert r.n_tokens == len(ids)
            assert r.ids_sha256 == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
            assert r.decoded_sha256 == hashlib.sha256(text[r.doc_id].encode()).hexdigest()


def test_decoding_gives_the_text_back(spark, mixed):
    path = vocabulary("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(mixed, path), path)
    assert {r.doc_id: bytes(r.data).decode() for r in decoded.collect()} == {r.doc_id: r.text for r in mixed.collect()}
    assert byte_bpe.encode_texts(mixed.limit(0), path).count() == 0


def test_pieces_cover_every_document_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rows = [(i, text) for i, text in enumerate(ODD)] + [(100 + i, sentence(i, 30 + i * 7 % 900)) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken")).collect()
    ids = {i: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4") for i, text in rows}
    at = Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        own = ids[p.doc_id]
        assert (p.start, p.doc_tokens) == (at[p.doc_id], len(own))
        assert p.ids_crc32 == zlib.crc32(own[p.start : p.start + p.length].tobytes())
        at[p.doc_id] += p.length
    assert at == {i: len(own) for i, own in ids.items()}
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert max(filled.values()) <= packing.LENGTH
    padding = sum(packing.LENGTH - n for n in filled.values() if n & (n - 1))
    assert padding < 0.05 * sum(filled.values())


def test_cuts_are_the_cheapest():
    random.seed(2)
    for closed in (True, False):
        for _ in range(60):
            places = np.array([0, *sorted(random.sample(range(1, 60), 14)), 60])
            places = places[np.concatenate([[True], np.diff(places) <= 16])]
            if np.diff(places).max() > 16:
                continue
            costs = np.array([random.choice([0.0, 8.0, 48.0]) for _ in places])
            best = {0: 0.0}
            for j in range(1, len(places)):
                sizes = [(i, int(places[j] - places[i])) for i in range(j) if places[j] - places[i] <= 16]
                pad = lambda n: 0 if n & (n - 1) == 0 else 16 - n
                best[j] = min(best[i] + pad(n) for i, n in sizes) + costs[j] + packing.SEQUENCE_COST
            cuts = packing.choose_cuts(places, costs, closed, 16)
            ends = [0, *cuts]
            total = sum(pad(b - a) + packing.SEQUENCE_COST + costs[list(places).index(b)] for a, b in zip(ends, cuts))
            assert total == best[list(places).index(ends[-1])]
            assert ends[-1] == places[-1] if closed else ends[-1] > places[-1] - 16


def test_language_model_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD_SHARE", 1e-3)  # so that rare tokens are joined
    docs = odd_documents(spark)
    learned = spark.createDataFrame([(i, sentence(i, 200).title()) for i in range(60)], "doc_id long, text string")
    counts = Counter()
    for r in learned.collect():
        counts.update([*words(r.text.lower()), None])
    total, distinct = sum(counts.values()), len(counts)
    got = language_model.score_texts(docs, learned).collect()
    want = []
    for r in docs.collect():
        tokens = [*words("".join(c.lower() if c.isascii() else c for c in r.text or "")), None]
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        want.append((r.doc_id, len(tokens), sum(counts[t] > 0 for t in tokens), total, round(base, 6)))
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))) for r in got)
    assert all(r.score < 0 for r in got)
    untaught = language_model.score_texts(docs, learned.limit(0)).collect()
    assert len(untaught) == len(want) and {r.n_known for r in untaught} == {0}


def test_language_model_lets_the_context_choose_the_word(spark):
    # Made-up texts: both fruits are as frequent and end alike, but each follows a colour of its own.
    pairs = [("red", "apple"), ("blue", "pineapple")]
    filler = "one two three four five six seven eight"
    texts = [" ".join(f"{filler} {' '.join(pairs[(i + j) % 2])}" for j in range(40)) for i in range(60)]
    learned = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = [(0, "one red apple"), (1, "one red pineapple"), (2, "one blue pineapple"), (3, "one blue apple")]
    got = {r.doc_id: r.score for r in language_model.score_texts(spark.createDataFrame(asked, learned.schema), learned).collect()}
    assert got[0] > got[1] + 0.1 and got[2] > got[3] + 0.1


def test_training_passes_follow_the_tokens_not_the_partitions(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(language_model, "tree_sum", lambda parts, dtype: passes.append(parts.count()))
    cores = spark.sparkContext.defaultParallelism
    docs = spark.range(40 * cores).selectExpr("id AS doc_id", "concat('some words of text ', id) AS text").repartition(4 * cores)
    language_model.train(docs, language_model.count_tokens(docs))
    assert passes == [cores]


def test_gradients_are_summed_by_weight_row():
    import numpy as np

    rng = np.random.default_rng(4)
    rows, values = rng.integers(0, 40, (4, 100)), rng.normal(size=(100, 16)).astype(np.float32)
    want, times = np.zeros((60, 16)), np.zeros(60)
    rows[0] += 20  # so that some rows occur once
    for feature in rows:
        np.add.at(want, feature, values)
        np.add.at(times, feature, 1)
    met = language_model.Visits(rows)
    assert np.array_equal(met.rows, np.flatnonzero(times)) and np.array_equal(met.times, times[met.rows])
    assert np.array_equal(met.rows[met.back], rows)
    assert np.allclose(met.sums(values), want[met.rows], atol=1e-4)


def test_chances_of_all_tokens_add_up_to_one():
    import numpy as np

    rng = np.random.default_rng(3)
    classes = np.append(rng.integers(7, 15, 500), np.arange(16))
    masses = np.append(rng.integers(1, 1000, 500), np.where(np.arange(16) < 7, 0, 5)).astype(float)
    tree = language_model.Tree.grow(classes, masses)
    weights = rng.normal(size=(64, 16)).astype(np.float32)
    model = language_model.Model(None, None, None, None, 0, 0, tree, weights)
    items = np.flatnonzero(masses)
    item, group, place = tree.paths(items)
    for moved in (False, True):
        model.weights = weights * moved
        chances = model.chances(group, (group * 7 % 64)[None])[np.arange(len(group)), place]
        each = np.exp(np.bincount(item, np.log(chances)))
        assert abs(each.sum() - 1) < 1e-4
        assert moved or np.allclose(each, masses[items] / masses.sum(), rtol=1e-3)

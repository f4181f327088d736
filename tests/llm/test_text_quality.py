"""Quality rules, quality classifier and language identification."""

import re
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))

from texts import odd_documents, sentence, words

from faresettle.llm import language_id, quality_model, quality_rules


def expected_measures(text):
    text = text or ""
    own = words(text)
    seen = {}
    for i in range(len(own) - 7):
        seen.setdefault(tuple(own[i : i + 8]), []).append(i)
    repeated = {j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if words(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_ledger_matches_plain_python(spark):
    docs = odd_documents(spark)
    extra = spark.createDataFrame([(50, "one two three four five six seven eight nine\n" * 4), (51, "# a | b <c>\n\n# a")], "doc_id long, text string")
    for rows in (docs, extra):
        got = quality_rules.judge_quality(rows).collect()
        want = [(r.doc_id, *expected_measures(r.text)) for r in rows.collect()]
        assert sorted(map(str, (tuple(r)[:6] for r in got))) == sorted(map(str, want))
        for r in got:
            assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
            assert not (r.base_failed and r.kept)


def test_ablation_counts_rules_that_decide_alone(spark):
    docs = spark.createDataFrame([(1, "too short"), (2, sentence(3, 60)), (3, ("one two three four five six seven eight ") * 9)], "doc_id long, text string")
    ledger = quality_rules.rule_ledger(docs)
    got = {r.rule: (r.n_failed, r.n_only_this_rule) for r in quality_rules.ablation(ledger, 1).collect()}
    assert got == {"few_words": (1, 1), "repeated_windows": (1, 1)}
    assert [r.doc_id for r in quality_rules.keep_passing(docs).collect()] == [2]
    empty = {r.rule: r.n_failed for r in quality_rules.ablation(ledger.limit(0), 2).collect()}
    assert set(empty.values()) == {0}


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up good texts and bad ones with symbols after each word."""
    rows = [(i, sentence(i, 50) if i % 2 else sentence(i, 50).replace(" ", "### "), i % 2) for i in range(200)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_classifier_tells_held_out_texts_apart(spark, labelled):
    weights = quality_model.train(labelled.where("doc_id < 150"), labelled.select("doc_id", "quality"))
    scored = quality_model.score_texts(labelled, weights).join(labelled, "doc_id").where("doc_id >= 150").collect()
    assert len(scored) == 50 and all(r.predicted == r.quality for r in scored)
    assert quality_model.keep_good(labelled, weights).count() == 100
    odd = quality_model.score_texts(odd_documents(spark), weights).collect()
    assert len(odd) == 11 and all(0 <= r.score <= 1 for r in odd)


def test_classifier_without_labels_is_undecided(spark, labelled):
    weights = quality_model.train(labelled, labelled.select("doc_id", "quality").limit(0))
    assert {r.score for r in quality_model.score_texts(labelled, weights).collect()} == {0.5}


def test_language_of_held_out_texts(spark):
    # Made-up languages: the same words with different endings.
    rows = [(i, re.sub(r"\b(\w+)\b", r"\1" + ("ung", "eaux", "ción")[i % 3], sentence(i, 40)), "xyz"[i % 3]) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.train(docs.where("doc_id < 180"))
    got = language_id.predict(docs, network).join(docs, "doc_id").where("doc_id >= 180").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got)
    odd = language_id.predict(odd_documents(spark).where("doc_id < 4"), network).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False]
    assert language_id.train(docs.limit(0)) is None
    assert {r.lang_pred for r in language_id.predict(docs, None).collect()} == {"und"}

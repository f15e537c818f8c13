"""Benchmark passages found by suffix arrays against a plain search over word lists."""

import random
import re

import pytest

from greenledger.llm import benchmark_overlap as overlap


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def _expected(text, tests, size):
    """Hit words and items of one document, window by window."""
    own, hit, items = _words(text), set(), set()
    for item, other in tests:
        theirs = _words(other)
        length = min(size, len(theirs))
        for k in range(len(theirs) - length + 1 if theirs else 0):
            for at in range(len(own) - length + 1):
                if own[at:at + length] == theirs[k:k + length]:
                    hit |= {*range(at, at + length)}
                    items.add(item)
    return len(own), len(hit), sorted(str(i) for i in items if i is not None)


@pytest.fixture
def texts():
    """Documents and benchmark texts of few different words, made up for this test, so that much repeats."""
    chance = random.Random(4)

    def some(n):
        return chance.choice([" ", "-", "  "]).join(chance.choice(["a", "B", "c", "dé", "漢字", "7"]) for _ in range(n))
    tests = [(k, some(chance.choice([2, 5, 9, 12]))) for k in range(12)]
    tests += [(40, None), (41, ""), (42, "?!"), (None, some(5)), tests[3]]
    docs = [(k, some(chance.choice([0, 3, 20, 60])) + " " + (chance.choice(tests)[1] or "").upper()) for k in range(40)]
    return [*docs, (50, None), (51, ""), (None, docs[4][1]), docs[4]], tests


def _tables(spark, docs, tests):
    return (spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, n_words int, items string"),
            spark.createDataFrame(tests, "item_id long, text string"))


@pytest.mark.parametrize("block", [1 << 20, 20])
def test_hits_equal_a_plain_search(spark, texts, monkeypatch, block):
    monkeypatch.setattr(overlap, "BLOCK_BYTES", block)
    docs, tests = texts
    found = overlap.mark_benchmark_words(*_tables(spark, docs, tests), window=5)
    got = sorted(((r.doc_id is None, r.doc_id or 0), r.n_words, r.n_hit, r.item_ids) for r in found.collect())
    wanted = sorted(((i is None, i or 0), *_expected(t, tests, 5)) for i, t in docs)
    assert got == wanted
    assert any(hits for _, _, hits, _ in got)


def test_longest_match_and_removal(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    docs, tests = _tables(spark, [(1, f"before {passage.upper()}, after"), (2, "one two three and nothing else"), (None, passage)],
                          [(7, f"intro {passage} outro"), (8, "unknown words only")])
    assert {r.doc_id for r in overlap.remove_contaminated(docs, tests).collect()} == {2, None}
    best = overlap.longest_matches(docs.where("doc_id is not null"), tests).collect()
    assert [tuple(r) for r in best] == [(7, 12, 1, 1, 1)]


def test_empty_tables(spark):
    docs, tests = _tables(spark, [(1, "some words")], [(1, "some words")])
    none = overlap.mark_benchmark_words(docs, tests.limit(0)).collect()
    assert [(r.n_words, r.n_hit, r.item_ids) for r in none] == [(2, 0, [])]
    assert overlap.mark_benchmark_words(docs.limit(0), tests).count() == 0
    assert overlap.longest_matches(docs, tests.limit(0)).count() == 0


def test_odd_documents(spark, odd_docs):
    tests = spark.createDataFrame([(1, "same text here")], "item_id long, text string")
    found = overlap.mark_benchmark_words(odd_docs, tests).collect()
    assert len(found) == 9 and sum(r.n_hit > 0 for r in found) == 3

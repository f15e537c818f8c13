"""The audit of sources against the same sums in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from greenledger.llm import source_divergence as divergence
from greenledger.llm.perfect_hash import PerfectHash

SCHEMA = "text string, lang string, source string, value int, term string"


def _expected(docs, top):
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        counts[lang, source].update(terms)
        holding[lang].update(set(terms))
    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in holding[lang].items() if n >= 3]
        sources = sorted(s for own, s in counts if own == lang)

        def shares(counter, kept=kept):
            total = sum(counter[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (counter[t] + 1) // total for t in kept}
        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out |= {(lang, s, part, item, -value, k + 1) for k, (value, item) in enumerate(values)}
    return out


@pytest.mark.parametrize("shard_terms", [1 << 19, 7])
def test_equals_plain_sums(spark, monkeypatch, shard_terms):
    monkeypatch.setattr(divergence, "SHARD_TERMS", shard_terms)
    monkeypatch.setattr(divergence, "SHARDS_PER_PASS", 2)
    chance = random.Random(6)
    words = ["Tree", "house", "été", "漢字", "ÉTÉ", "x", *[f"w{chr(97 + k)}" for k in range(20)]]
    docs = [(" 3-".join(chance.choices(words, k=chance.randint(0, 30))), chance.choice(["en", "fr", None]),
             chance.choice(["a", "b", "ß", None])) for _ in range(80)]
    docs += [(None, "de", "a"), ("", "de", "b"), ("rare words", "de", "b"), docs[0], docs[0]]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], SCHEMA)
    assert {tuple(r) for r in divergence.audit_sources(table, top_terms=5).collect()} == _expected(docs, 5)


def test_empty_table(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_perfect_hash_is_minimal_and_knows_its_keys():
    keys = np.unique(np.random.default_rng(7).integers(0, 1 << 63, 20_000).astype(np.uint64))
    made = PerfectHash(keys[::2])
    assert sorted(made.find(keys[::2])) == list(range(len(keys[::2])))
    assert (made.find(keys[1::2]) == -1).all()


def test_shares_are_exact():
    counts, total = np.array([0, 10 ** 12, 8 * 10 ** 14]), np.array(9 * 10 ** 14)
    assert divergence.shares(counts, total, 77).tolist() == [1 + 10 ** 9 * (int(c) + 1) // (9 * 10 ** 14 + 77) for c in counts]

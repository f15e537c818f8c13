import random

import pytest

from greenledger.llm import near_dedup
from greenledger.llm.words import shingle_hashes, word_hashes


def shingles(text):
    return shingle_hashes(word_hashes(text), near_dedup.SHINGLE)


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_alignment_equals_full_table():
    chance = random.Random(1)
    for _ in range(300):
        a = [chance.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(chance.randint(1, 60))]
        b = [x for x in a if chance.random() > 0.04]
        b.insert(chance.randint(0, len(b)), "new")
        a, b = word_hashes(" ".join(a)), word_hashes(" ".join(b))
        common = longest_common(a.tolist(), b.tolist())
        share = common / (len(a) + len(b) - common)
        assert near_dedup.aligned_share(a, b) == (pytest.approx(share) if share >= 0.8 else 0)


def test_exactly_enough_shingles_are_near():
    for size in range(5, 3000, 5):
        long = shingle_hashes(word_hashes(" ".join(f"w{i}" for i in range(size))), 1)
        assert near_dedup.aligned_share(long[size // 10:][:size * 4 // 5], long) == 0.8
        assert near_dedup.aligned_share(long[size // 10:][:size * 4 // 5 - 1], long) == 0


def test_groups_match_brute_force(spark):
    chance = random.Random(2)
    texts = []
    for _ in range(25):
        base = [f"w{chance.randint(0, 500)}" for _ in range(chance.randint(20, 150))]
        texts.append(" ".join(base))
        for _ in range(chance.randint(0, 6)):
            texts.append(" ".join(chance.choice(["x", "y", w]) if chance.random() < 0.02 else w for w in base))
    texts += ["passage that many share " * 3 + " ".join(f"u{k}_{i}" for i in range(60)) for k in range(20)]
    root = list(range(len(texts)))
    marks = [shingles(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            if near_dedup.aligned_share(marks[j], marks[i]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in near_dedup.near_duplicates(docs).collect()} == dict(enumerate(root))


def test_odd_rows(odd_docs):
    found = {r.doc_id: r for r in near_dedup.near_duplicates(odd_docs).collect()}
    assert [found[i].group_id for i in range(8)] == [0, 1, 2, 3, 4, 4, 6, 7]
    assert found[5].exact_copies == 3 and found[5].group_size == 3
    kept = near_dedup.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 7]
    assert near_dedup.near_duplicates(odd_docs.limit(0)).count() == 0


def test_variants_of_one_text_are_one_group(spark):
    chance, base = random.Random(3), [f"w{i}" for i in range(204)]
    texts = [" ".join(base)]
    for k in range(1000):
        changed = chance.sample(range(4, 200, 5), 3)
        texts.append(" ".join(f"v{k}_{i}" if i in changed else w for i, w in enumerate(base)))
    assert near_dedup.aligned_share(shingles(texts[0]), shingles(texts[1])) == pytest.approx(185 / 215)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.group_id, r.group_size) for r in near_dedup.near_duplicates(docs).collect()} == {(0, 1001)}


def test_copies_in_scripts_without_spaces(spark):
    chance = random.Random(4)
    texts = []
    for low, high in ((0x4E00, 0x9FFF), (0x3041, 0x3096), (0x0E01, 0x0E2E)):
        lines = ["".join(chr(chance.randint(low, high)) for _ in range(40)) for _ in range(10)]
        texts.append("\n".join(lines))
        lines = [f"{line[:20]}x{line[21:]}" if k % 3 == 0 else line for k, line in enumerate(lines)]
        texts.append("\n".join(lines))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.group_id for r in near_dedup.near_duplicates(docs).orderBy("doc_id").collect()] == [0, 0, 2, 2, 4, 4]

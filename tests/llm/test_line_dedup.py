from collections import defaultdict

import pytest

from greenledger.llm import line_dedup

SPACES = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def expected(texts, least):
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    return [[x for x in (t or "").split("\n") if not key(x) or len(holders[key(x)]) < least] for t in texts]


def test_shared_lines_go_everywhere(spark):
    texts = [f"own {i}\n\n {'MENU' if i % 2 else 'menu'}\t\nmenu\nÉté\nrare {i % 4}" for i in range(12)]
    texts += ["menu", "", None, "Ünder\nété\n", "\n\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in line_dedup.dedup_lines(docs, min_docs=10).collect()}
    for i, lines in enumerate(expected(texts, 10)):
        assert (found[i].text or "") == "\n".join(lines)
        assert found[i].n_lines == len((texts[i] or "").split("\n"))
        assert found[i].n_dropped == found[i].n_lines - len(lines)
    assert found[12].n_dropped == 1 and found[14].text is None


def test_runs_merge_by_level_and_keep_counts(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path), fanout=2)
    for batch in range(7):
        runs.add(spark.createDataFrame([(batch, f"all\nonly {batch}")], "doc_id long, text string"))
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    assert runs.shared(7).count() == 1 and runs.shared(1).count() == 8 and runs.shared(8).count() == 0


def test_runs_continue_after_reopening(spark, tmp_path):
    def batch(number):
        return spark.createDataFrame([(number * 2 + k, f"all\nonly {number}\neven {number % 2}") for k in range(2)],
                                     "doc_id long, text string")

    for number in range(9):
        runs = line_dedup.LineRuns(spark, str(tmp_path), fanout=3, limit=6)
        runs.add(batch(number))
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    assert runs.shared(6).count() == 3 and runs.shared(2).count() == 12
    found = line_dedup.drop_shared_lines(batch(20), line_dedup.LineRuns(spark, str(tmp_path), fanout=3, limit=6), 6)
    assert {r.text for r in found.collect()} == {"only 20"}
    with pytest.raises(ValueError):
        line_dedup.LineRuns(spark, str(tmp_path), fanout=3, limit=7)


def test_known_lines_are_not_stored_again(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path), limit=2)
    for first in (0, 2):
        runs.add(spark.createDataFrame([(first, f"all\na{first}"), (first + 1, "all")], "doc_id long, text string"))
    assert [runs._read([run]).count() for run in runs.levels[0]] == [2, 1]


def test_odd_rows(odd_docs):
    found = line_dedup.dedup_lines(odd_docs, min_docs=3)
    assert found.where("doc_id in (4, 5) and n_dropped = 1 and text = ''").count() == 3
    assert found.count() == 9
    assert line_dedup.dedup_lines(odd_docs.limit(0)).count() == 0

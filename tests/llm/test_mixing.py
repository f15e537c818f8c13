import pytest

from greenledger.llm import mixing


def test_targets_share_budget_by_weight_under_caps(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 5), (None, 1000), ("c", 10)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 1672.5 words for weights 3, 1, 2, 3: a, b and c reach their caps, the null source takes the rest.
    assert found == {"a": 200, "b": 10, "c": 20, None: pytest.approx(1442.5)}


@pytest.mark.parametrize("level_bits", [12, 4])
def test_mix_meets_targets_and_repeats(spark, monkeypatch, level_bits):
    monkeypatch.setattr(mixing, "LEVEL_BITS", level_bits)
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", "w " * (1 + i * 37 % 90)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mix = mixing.mix_sources(docs)
    for source in mix.groupBy("source").agg({"taken": "sum", "target": "max"}).collect():
        assert source["sum(taken)"] == pytest.approx(source["max(target)"], abs=1)
    assert mix.where("taken > 2 * size or copies > 2").count() == 0
    assert sorted(mix.collect()) == sorted(mixing.mix_sources(docs.repartition(5)).collect())


def test_odd_rows(odd_docs):
    rows = mixing.mix_sources(odd_docs).collect()
    assert len(rows) == 9
    assert all(r.taken == 0 for r in rows if r.doc_id < 3)
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0
    assert {r.taken for r in mixing.mix_sources(odd_docs.where("doc_id < 3")).collect()} == {0}

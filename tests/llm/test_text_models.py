import random

import corpus_pipeline
from greenledger.llm import language, licenses, quality

ENGLISH = "the house stands near water and people with dogs walk there each morning while birds sing".split()
GERMAN = "das Haus steht am Wasser und viele Menschen gehen dort jeden Morgen mit ihren Hunden spazieren".split()


def sentences(words, n, seed):
    chance = random.Random(seed)
    return [" ".join(chance.choice(words) for _ in range(60)) for _ in range(n)]


def test_language_of_held_out_texts(spark):
    rows = [(i, t, "en") for i, t in enumerate(sentences(ENGLISH, 60, 1))]
    rows += [(100 + i, t, "de") for i, t in enumerate(sentences(GERMAN, 20, 2))] + [(999, "???", None)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert (model.weights == 0).mean() > 0.9
    for words, name in ((ENGLISH, "en"), (GERMAN, "de")):
        for text in sentences(words, 20, 3):
            found, score = model.predict(text)
            assert found == name and 0.5 < score <= 1


def test_language_of_odd_rows(odd_docs):
    model = language.fit_language_model(odd_docs)
    found = {r.doc_id: r for r in language.identify_languages(odd_docs, model).collect()}
    assert [found[i].lang_pred for i in range(4)] == ["und", "und", "und", "en"]
    assert found[0].score == 0
    nothing = language.fit_language_model(odd_docs.limit(0))
    assert nothing.predict("text") == ("und", 0.0)
    assert model.predict("12 ² ½ ①") == ("und", 0.0)
    assert language.identify_languages(odd_docs.limit(0), nothing).count() == 0


def test_unlabelled_corpus_keeps_texts_with_letters(spark):
    texts = ["the house stands", None, "", "12 + 30 = 42_", "漢字", "é"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 4, 5]


def plain_counts(text):
    words = "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_match_plain_python(spark):
    chance = random.Random(4)
    texts = ["".join(chance.choice(["a", "b", "é", " ", "\n", "\t", "#", "x y z ", "\n\n"]) for _ in range(n)) for n in range(0, 240, 6)]
    texts += [None, "a a a a a", "a b c a b c d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = quality.judge_quality(docs, quality.fit_wording(docs, labels))
    for r in found.collect():
        counts = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert r.kept == (not r.base_failed)


def test_quality_parts_good_from_poor(spark):
    good, poor = sentences(ENGLISH, 80, 5), [t.replace(" ", "%% ") for t in sentences(ENGLISH, 20, 6)]
    # Nearly all words of a text must differ for the repetition rule not to decide.
    texts = [" ".join(f"{w}{i}" if i % 2 else w for i, w in enumerate(t.split())) for t in good + poor]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(0, 100, 2)], "doc_id long, quality int")
    found = quality.judge_quality(docs, quality.fit_wording(docs, labels)).where("doc_id % 2 = 1").collect()
    assert sum(r.kept == (r.doc_id < 80) for r in found) >= 48


def test_labelled_sample_without_sorting_all_labels(spark, monkeypatch):
    labels = spark.range(6000).selectExpr("id AS doc_id", "int(id % 6 = 0) AS quality")
    assert quality._labelled_sample(labels).count() == 6000
    monkeypatch.setattr(quality, "LABELLED_SAMPLE", 500)
    chosen = quality._labelled_sample(labels)
    sizes = {r["quality"]: r["count"] for r in chosen.groupBy("quality").count().collect()}
    assert all(400 < sizes[kind] < 600 for kind in (0, 1))
    assert "Window" not in chosen._jdf.queryExecution().toString()


def test_quality_of_odd_rows(odd_docs, spark):
    labels = spark.createDataFrame([(None, 1), (6, 1), (6, None), (4, 0)], "doc_id long, quality int")
    found = quality.judge_quality(odd_docs, quality.fit_wording(odd_docs, labels))
    assert {r.doc_id for r in found.collect() if r.kept} == {6}
    assert quality.judge_quality(odd_docs.limit(0), quality.fit_wording(odd_docs.limit(0), labels)).count() == 0


def test_license_families(spark):
    ordinary = sentences(ENGLISH, 200, 7)
    cases = {
        "Released under the MIT License.": "mit",
        "licensed under the apache license, version 2.0": "apache",
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "A license to thrill, under the stars.": None,
        "Our driving license office opens at nine.": None,
    }
    rows = [(i, t) for i, t in enumerate(ordinary)] + [(1000 + i, f"{ordinary[i]}\n{t}\nend") for i, t in enumerate(cases)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs, licenses.fit_license_model(spark, docs)).collect()}
    assert len(found) == len(rows)
    for i, family in enumerate(cases.values()):
        assert found[1000 + i].families == ([family] if family else [])
        assert [n.line for n in found[1000 + i].notices] == ([1] if family else [])
    assert not any(found[i].n_notices for i in range(200))


def test_wrapped_license_headers(spark):
    ordinary = sentences(ENGLISH, 200, 7)
    headers = {
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell""",
        "bsd": """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:""",
        "gpl": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
    }
    rows = list(enumerate(ordinary)) + [(1000 + i, f"{ordinary[i]}\n\n{t}\n\nend") for i, t in enumerate(headers.values())]
    rows += [(2000, "\n\n".join(headers.values())), (2001, headers["bsd"].replace("\n", "\n\n"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs, licenses.fit_license_model(spark, docs)).collect()}
    for i, family in enumerate(headers):
        assert [(n.line, n.family) for n in found[1000 + i].notices] == [(2, family)]
    assert found[2000].families == sorted(headers) and found[2000].n_notices == 3
    assert found[2001].n_notices == 0


def test_licenses_of_odd_rows(odd_docs, spark):
    model = licenses.fit_license_model(spark, odd_docs)
    assert [r.n_notices for r in licenses.scan_licenses(odd_docs, model).collect()] == [0] * 9
    assert licenses.scan_licenses(odd_docs.limit(0), model).count() == 0

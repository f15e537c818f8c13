"""Find licence notices in documents, on one line or wrapped over several, and name their families.

A sparse logistic regression over hashed words and word pairs tells licence families and
ordinary text apart.  It learns from the notices below, in varied wording, and from ordinary
paragraphs of the corpus.  Lines, and runs of lines without a blank one, are reported when a
family is likelier than not and one of that family's notices is largely contained in them.
Scanning runs as SQL expressions.
"""

from __future__ import annotations

import json
import random
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.llm.learning import fit_temperature, follow_the_leader
from greenledger.llm.words import constant_array, gram_buckets, let

BUCKETS = 1 << 13
UNKNOWN = "unknown"
ORDINARY_SAMPLE = 3000
VARIANTS = 40
CONTAINED = 0.7
_NOTICE_WORD = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")

# Common notices of each licence family, as authors write them into files.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
}


@dataclass
class LicenseModel:
    """Class names (unknown last), weights per bucket and class, and the temperature."""

    classes: list[str]
    weights: np.ndarray
    temperature: float


def notice_words(paragraph: Column) -> Column:
    """Lower-case words of letters, digits and inner dots or hyphens."""
    return F.regexp_extract_all(F.lower(paragraph), F.lit(r"[\p{L}\p{N}]+(?:[.\-][\p{L}\p{N}]+)*"), F.lit(0))


def _distinct_words(notice: str) -> list[str]:
    """A notice's words as ``notice_words`` finds them, longest first."""
    return sorted({*_NOTICE_WORD.findall(notice.lower())}, key=lambda w: (-len(w), w))


def _needed_words() -> str:
    """A pattern that every paragraph holding enough of some notice matches.

    A paragraph may lack up to 30 % of a notice's words, so it has at least one of any larger
    part of them.  The longest words make that part, as ordinary text has them least.
    """
    needed = set()
    for notice in (n for notices in NOTICES.values() for n in notices):
        words = _distinct_words(notice)
        needed.update(words[:int((1 - CONTAINED) * len(words) + 1e-9) + 1])
    return "|".join(re.escape(w) for w in sorted(needed))


def _varied(notice: str, ordinary: list[str], chance: random.Random) -> str:
    """The notice with a few words lost and, at times, ordinary words around it."""
    kept = [w for w in notice.split() if chance.random() > 0.05]
    around = chance.choice(ordinary).split()[:chance.choice([0, 0, 3, 8])] if ordinary else []
    return " ".join(chance.choice([around + kept, kept + around]))


def fit_license_model(spark: SparkSession, docs: DataFrame) -> LicenseModel:
    """Train on varied notices and on ``ORDINARY_SAMPLE`` corpus paragraphs that name no licence."""
    paragraphs = docs.where(F.pmod(F.xxhash64(F.lit("license"), "doc_id"), F.lit(10)) == 0).select(
        F.explode(F.split("text", "\n")).alias("text"))
    ordinary = [r["text"] for r in paragraphs.where(~F.lower("text").rlike("licen[cs]|copyright|redistribut") & (F.length("text") < 2000))
                .select("text").limit(ORDINARY_SAMPLE).collect()]
    chance, classes = random.Random(0), [*NOTICES, UNKNOWN]
    rows = [(text, classes.index(UNKNOWN)) for text in ordinary]
    rows += [(_varied(notice, ordinary, chance) if k else notice, classes.index(family))
             for family, notices in NOTICES.items() for notice in notices for k in range(VARIANTS)]
    grams = (spark.createDataFrame(rows, "text string, answer int")
             .select("answer", F.array_distinct(gram_buckets(notice_words(F.col("text")), BUCKETS - 1)).alias("grams")).collect())
    examples = []
    for answer, found in grams:
        at = np.array([*found, BUCKETS - 1])  # the last bucket is always on
        examples.append((at, np.full(len(at), 1 / np.sqrt(len(at))), answer))
    chance.shuffle(examples)
    weights = follow_the_leader([e for k, e in enumerate(examples) if k % 5], BUCKETS, len(classes), l1=0.1)
    return LicenseModel(classes, weights, fit_temperature(examples[::5], weights))


def _holds_notice(words: Column) -> Column:
    """Whether enough of the words of some notice, of any family, are among ``words``."""
    notices = [_distinct_words(n) for family in NOTICES.values() for n in family]
    known = F.from_json(F.lit(json.dumps(notices)), F.lit("array<array<string>>"))
    every = F.split(F.lit(" ".join(sorted({w for notice in notices for w in notice}))), " ")
    return let(F.array_intersect(every, words), lambda held: F.exists(
        known, lambda notice: F.size(F.array_intersect(notice, held)) / F.size(notice) >= CONTAINED))


def _windows(lines: Column) -> Column:
    """Runs of wrapped lines that may hold a notice: an array of (line, n_lines, words).

    ``lines`` has the words of every line.  A run has no blank line, and between its first and its
    last line no more words than the longest notice, as these would all belong to the notice.
    """
    longest = max(len(_NOTICE_WORD.findall(n)) for family in NOTICES.values() for n in family)

    def reach(held: Column, i: Column) -> Column:
        """Most lines that a run from line ``i`` can have."""
        start = F.struct(F.lit(1).alias("n"), F.lit(0).alias("inner"), (F.size(F.get(held, i)) > 0).alias("open"))
        return F.aggregate(F.slice(held, i + 2, longest + 1), start, lambda run, line: F.struct(
            (run["n"] + (run["open"] & (F.size(line) > 0)).cast("int")).alias("n"),
            (run["inner"] + F.size(line)).alias("inner"),
            (run["open"] & (F.size(line) > 0) & (run["inner"] + F.size(line) <= longest)).alias("open")),
            lambda run: run["n"])

    def runs(held: Column, i: Column) -> Column:
        return F.filter(F.transform(F.sequence(F.lit(1), reach(held, i)), lambda n: F.struct(
            i.alias("line"), n.alias("n_lines"), F.flatten(F.slice(held, i + 1, n)).alias("words"))),
            lambda run: _holds_notice(run["words"]))

    return let(lines, lambda held: F.flatten(F.transform(held, lambda _, i: runs(held, i))))


def _apart(found: Column) -> Column:
    """The best of overlapping runs: single lines first, then those that hold most of a notice."""
    ranked = F.array_sort(F.transform(found, lambda x: F.struct(
        (x["n_lines"] > 1).alias("wrapped"), (-x["contained"]).alias("lacking"), x["n_lines"].alias("n_lines"),
        x["line"].alias("line"), x.alias("found"))))
    taken = F.aggregate(ranked, F.slice(found, 1, 0), lambda done, x: F.when(
        F.exists(done, lambda y: (y["line"] < x["line"] + x["n_lines"]) & (x["line"] < y["line"] + y["n_lines"])),
        done).otherwise(F.concat(done, F.array(x["found"]))))
    return F.array_sort(F.transform(taken, lambda x: F.struct(
        *[x[name].alias(name) for name in ("line", "family", "chance", "contained")])))


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Licence notices of every document.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns doc_id, families (sorted,
    without repeats), n_notices (long) and notices: an array of (line, family, chance, contained)
    in text order; ``line`` is the one a notice starts on, from 0.  A null or empty text, or one without notices, has empty
    arrays and 0.
    """
    lines = F.transform(F.split("text", "\n"), notice_words)
    likely = (docs.where(F.lower("text").rlike(_needed_words())).where(_holds_notice(notice_words(F.col("text"))))
              .select("doc_id", F.inline(_windows(lines)))
              .withColumn("grams", F.array_distinct(gram_buckets(F.col("words"), BUCKETS - 1))))

    def score(weights: np.ndarray) -> Column:
        table = constant_array(weights)
        total = F.aggregate("grams", F.lit(float(weights[-1])), lambda sum_, g: sum_ + F.get(table, g))
        return total / F.sqrt(F.size("grams") + 1) / model.temperature

    scores = F.array(*[F.struct(score(w).alias("score"), F.lit(c).alias("family"))
                       for c, w in zip(model.classes, model.weights.T, strict=True)])
    best = likely.select("doc_id", "line", "n_lines", "words", scores.alias("scores")).withColumn("best", F.array_max("scores"))
    chance = F.exp("best.score") / F.aggregate("scores", F.lit(0.0), lambda sum_, x: sum_ + F.exp(x["score"]))
    known = F.from_json(F.lit(json.dumps({f: [_distinct_words(n) for n in notices] for f, notices in NOTICES.items()})),
                        F.lit("map<string,array<array<string>>>"))
    shared = F.transform(F.element_at(known, F.col("best.family")),
                         lambda notice: F.size(F.array_intersect(notice, F.col("words"))) / F.size(notice))
    found = (best.where(F.col("best.family") != UNKNOWN)
             .select("doc_id", "line", "n_lines", "best.family", chance.alias("chance"), F.array_max(shared).alias("contained"))
             .where((F.col("chance") > 0.5) & (F.col("contained") >= CONTAINED)))
    notices = found.groupBy(F.col("doc_id").alias("_id")).agg(
        _apart(F.collect_set(F.struct("line", "n_lines", "family", "chance", "contained"))).alias("notices"))
    nothing = F.array().cast("array<struct<line:int,family:string,chance:double,contained:double>>")
    return (docs.select("doc_id").join(notices, F.col("doc_id") == F.col("_id"), "left")
            .withColumn("notices", F.coalesce("notices", nothing))
            .select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"),
                    F.size("notices").cast("long").alias("n_notices"), "notices"))

"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF weights of hashed one- to three-letter runs.  Weights are learned one
document at a time with follow-the-regularised-leader under an elastic-net penalty, which
leaves most of them at exactly zero, and a temperature fitted on documents held back makes
the scores honest probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from greenledger.llm.learning import fit_temperature, follow_the_leader, softmax

BUCKETS = 1 << 15
UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def holds_letter(text: str | None) -> bool:
    """Whether any character is a letter; signs like ² and ½ are not."""
    return any(map(str.isalpha, text or ""))


def letter_runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of a text's letter n-grams and how often each occurs; empty without letters."""
    words = _NOT_LETTERS.sub(" ", text or "").strip().lower()
    if not holds_letter(words):
        return np.zeros(0, np.int64), np.zeros(0)
    points = np.frombuffer(f" {words} ".encode("utf-32-le", "replace"), np.uint32)
    two = points[:-1] * np.uint32(0x9E3779B1) + points[1:]
    three = two[:-1] * np.uint32(0x85EBCA6B) + points[2:]
    runs = np.concatenate([points[1:-1], two, three]) * np.uint32(0xC2B2AE35)
    counts = np.bincount(runs >> np.uint32(17), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found].astype(float)


@F.pandas_udf(T.BooleanType())
def has_letters(texts: pd.Series) -> pd.Series:
    """Whether a text has anything to tell its language by; false for null."""
    return texts.map(holds_letter).astype(bool)


@dataclass
class LanguageModel:
    """Learned languages, their weights per n-gram bucket, bucket rarity and the temperature."""

    languages: list[str]
    weights: np.ndarray
    rarity: np.ndarray
    temperature: float = 1.0

    def features(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        found, counts = letter_runs(text)
        values = (1 + np.log(counts)) * self.rarity[found]
        return found, values / max(np.sqrt((values ** 2).sum()), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        found, values = self.features(text)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        chances = softmax(values @ self.weights[found] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def train(texts: list[str], languages: list[str]) -> LanguageModel:
    """Learn from texts and their languages; every fifth document only sets the temperature."""
    names = sorted(set(languages))
    runs = [letter_runs(t)[0] for t in texts]
    holding = np.bincount(np.concatenate([np.zeros(0, np.int64), *runs]), minlength=BUCKETS)
    model = LanguageModel(names, np.zeros((BUCKETS, len(names))), np.log((1 + len(texts)) / (1 + holding)) + 1)
    examples = [(*model.features(t), names.index(y)) for t, y in zip(texts, languages, strict=True)]
    examples = [e for e in examples if len(e[0])]
    if examples:
        model.weights = follow_the_leader([e for k, e in enumerate(examples) if k % 5], BUCKETS, len(names))
        model.temperature = fit_temperature(examples[::5], model.weights)
    return model


def fit_language_model(labelled: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Train on about ``per_language`` documents of each language, chosen by a hash of their id.

    Needs ``doc_id``, ``text`` and ``lang``; rows with a null language or text are not learned from.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    place = F.pmod(F.xxhash64(F.lit("lang"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    chance = F.lit(0.0)
    for language, size in sizes.items():
        chance = F.when(F.col("lang") == language, per_language / size).otherwise(chance)
    sample = sorted(rows.where(place < chance).collect())
    return train([r["text"] for r in sample], [r["lang"] for r in sample])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score, predicted from the whole of ``text`` alone.

    A null text, or one without letters, gets ``und`` and score 0.  All columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = docs.withColumn("_found", predict("text"))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")

"""Sparse multinomial logistic regression, fitted one example at a time."""

from __future__ import annotations

import numpy as np

Example = tuple[np.ndarray, np.ndarray, int]  # feature numbers, their values, the class


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(examples: list[Example], features: int, classes: int, passes: int = 3, alpha: float = 2.0,
                      beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights (features x classes) by follow-the-regularised-leader with an elastic-net penalty.

    Every step size shrinks with the squared slopes its weight has seen; a weight whose summed
    slopes stay within ``l1`` is exactly zero.
    """
    lead, squares = np.zeros((features, classes)), np.zeros((features, classes))

    def current(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(lead[at]) * l1 - lead[at]
        return np.where(np.abs(lead[at]) <= l1, 0.0, shrunk / ((beta + np.sqrt(squares[at])) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for k in order.permutation(len(examples)):
            found, values, answer = examples[k]
            weights = current(found)
            error = softmax(values @ weights)
            error[answer] -= 1
            slope = values[:, None] * error
            more = squares[found] + slope ** 2
            lead[found] += slope - (np.sqrt(more) - np.sqrt(squares[found])) / alpha * weights
            squares[found] = more
    return current(np.arange(features))


def fit_temperature(examples: list[Example], weights: np.ndarray) -> float:
    """The divisor of scores that makes the class chances fit these examples best; 1 without any."""
    if not examples:
        return 1.0
    scores = np.array([values @ weights[found] for found, values, _ in examples])
    answers = np.array([answer for *_, answer in examples])
    losses = {t: -np.log(softmax(scores / t)[np.arange(len(answers)), answers] + 1e-12).mean()
              for t in np.geomspace(0.05, 5, 40)}
    return float(min(losses, key=losses.get))

"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Nobody needs to mark clean texts: the classifier compares confirmed toxic
texts with the collection as a whole, which holds an unknown few toxic texts
itself.  The share of toxic texts corrects the risk for them, and the part of
the risk that stands for clean texts is kept from going below zero, which
would mean learning the examples by heart.
"""
from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The classifier is fitted on at most so many texts of either kind, taken by their hash.
CONFIRMED_SAMPLE = 5_000
UNLABELLED_SAMPLE = 20_000
# Words looked at among the confirmed texts, and those kept as features.
CANDIDATE_WORDS = 30_000
FEATURE_WORDS = 1_000

_WORDS = re.compile(r"\w+").findall


def distinct_words(text: str | None) -> set[str]:
    return set(_WORDS(text.lower())) if text else set()


@dataclass
class ToxicityModel:
    """A weight for each telling word and one for any text."""
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        logit = self.bias + sum(self.weights[w] for w in self.weights.keys() & distinct_words(text))
        return float(1 / (1 + np.exp(-np.clip(logit, -500, 500))))


def fit(texts: DataFrame, prior: float, *, confirmed_sample: int = CONFIRMED_SAMPLE,
        unlabelled_sample: int = UNLABELLED_SAMPLE, feature_words: int = FEATURE_WORDS) -> ToxicityModel:
    """Learn from ``texts`` (text string, confirmed boolean), of which a share ``prior`` is toxic.

    Word counts cover every row; the weights are fitted on a sample of bounded
    size.  Equal texts count once among the confirmed ones.  Without confirmed
    texts every text gets the prior as its score.
    """
    prior = min(max(prior, 1e-4), 0.5)
    silent = ToxicityModel(bias=float(np.log(prior / (1 - prior))))
    confirmed = (texts.where("confirmed").select("text").distinct()
                 .orderBy(F.xxhash64("text"), "text").limit(confirmed_sample))

    @F.arrow_udf("array<string>")
    def words_of(column: pa.Array) -> pa.Array:
        return pa.array([sorted(distinct_words(t.as_py())) for t in column], pa.list_(pa.string()))

    shown = [r["words"] for r in confirmed.select(words_of("text").alias("words"))
             .select(F.explode("words").alias("word")).groupBy("word").count()
             .orderBy(F.desc("count"), "word").limit(CANDIDATE_WORDS)
             .agg(F.collect_list(F.struct("word", "count")).alias("words")).collect()][0]
    if not shown:
        return silent
    in_confirmed = {r["word"]: r["count"] for r in shown}

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for t in batch.column(0):
                found[""] += 1  # stands for the text itself
                found.update(in_confirmed.keys() & distinct_words(t.as_py()))
        yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()),
                                          "n": pa.array(found.values(), pa.int64())})

    in_all = dict(texts.select("text").mapInArrow(count_words, "word string, n long")
                  .groupBy("word").agg(F.sum("n")).collect())
    n_all = in_all.pop("")
    n_confirmed = confirmed.count()

    # a word tells toxic texts if it is far more common among them than in the whole collection
    def tells(word: str) -> float:
        share = in_confirmed[word] / n_confirmed
        return share * np.log(share / ((in_all.get(word, 0) + 1) / (n_all + 1)))

    telling = sorted((w for w, n in in_confirmed.items()
                      if n >= 2 and n / n_confirmed > 3 * in_all.get(w, 0) / n_all), key=lambda w: (-tells(w), w))
    place = {w: i for i, w in enumerate(telling[:feature_words])}
    if not place:
        return silent

    @F.arrow_udf("array<int>")
    def features_of(column: pa.Array) -> pa.Array:
        return pa.array([sorted(place[w] for w in place.keys() & distinct_words(t.as_py())) for t in column],
                        pa.list_(pa.int32()))

    def features(rows: DataFrame) -> list[list[int]]:
        return [r[0] for r in rows.select(features_of("text")).collect()]

    # about as many rows as asked for, spread over the collection; limit() guards against repeated texts
    share = min(1.0, unlabelled_sample / n_all)
    picked = texts.where(F.rand(seed=7) < share).limit(2 * unlabelled_sample)
    weights, bias = fit_non_negative(features(confirmed), features(picked), len(place), prior)
    return ToxicityModel({w: float(weights[i]) for w, i in place.items()}, float(bias))


def fit_non_negative(positive: list[list[int]], unlabelled: list[list[int]], n_features: int, prior: float,
                     steps: int = 600, rate: float = 0.05, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Linear weights and bias that minimise the non-negative positive-unlabelled logistic risk.

    Each row lists the features that are present.  The risk of calling clean
    texts toxic is that over unlabelled rows less the prior's share of that
    over positive rows.  When the difference falls below zero, a step only
    raises it again.
    """
    def flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return (np.repeat(np.arange(len(rows)), [len(r) for r in rows]),
                np.array([i for r in rows for i in r], np.int64))

    sides = [(len(rows), *flat(rows)) for rows in (positive, unlabelled)]
    theta = np.zeros(n_features + 1)
    theta[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)

    def logits(n: int, row: np.ndarray, feature: np.ndarray) -> np.ndarray:
        return theta[-1] + np.bincount(row, theta[feature], minlength=n)

    def gradient(slopes: np.ndarray, row: np.ndarray, feature: np.ndarray) -> np.ndarray:
        slopes = slopes / len(slopes)
        return np.append(np.bincount(feature, slopes[row], minlength=n_features), slopes.sum())

    for step in range(1, steps + 1):
        z_p, z_u = (logits(*side) for side in sides)
        toxic_p, toxic_u = 1 / (1 + np.exp(-z_p)), 1 / (1 + np.exp(-z_u))
        clean_risk = np.logaddexp(0, z_u).mean() - prior * np.logaddexp(0, z_p).mean()
        clean = gradient(toxic_u, *sides[1][1:]) - prior * gradient(toxic_p, *sides[0][1:])
        slope = prior * gradient(toxic_p - 1, *sides[0][1:]) + clean if clean_risk >= 0 else -clean
        slope[:-1] += decay * prior * theta[:-1]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        theta -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return theta[:-1], theta[-1]


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Column with each whole text's toxicity, 0 to 1; null and empty texts get the score of no words."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in column], pa.float64())

    return score(text)

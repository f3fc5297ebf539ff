"""Language of a text, from the short character sequences in it.

Sparse multinomial logistic regression on TF-IDF weights of sequences of one
to three characters, hashed into a fixed number of buckets.  Training follows
the regularised leader with an elastic-net penalty, which sets most weights to
exactly zero; a temperature fitted on texts left out of training then makes
the probabilities honest.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
# The weights are fitted on at most so many texts of each language, taken by their hash.
SAMPLE_PER_LANGUAGE = 1_000
UNDETERMINED = "und"

# numerals such as ½ are no letters
_LETTERS = regex.compile(r"\p{L}+").findall


def buckets_of(text: str | None) -> np.ndarray:
    """Buckets of every character sequence in the words of a text; none if it has no letter."""
    words = _LETTERS(text.lower()) if text else []
    if not words:
        return np.empty(0, np.uint32)
    c = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    pairs = c[:-1] * np.uint32(0x9E3779B1) + c[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA6B) + c[2:]
    mixed = np.concatenate([c, pairs, triples]) * np.uint32(0xC2B2AE35)
    return mixed >> np.uint32(32 - BUCKETS.bit_length() + 1)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # buckets x languages
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        x = tf_idf(buckets_of(text), self.idf)
        if x is None or not self.languages:
            return UNDETERMINED, 0.0
        p = softmax((x @ self.weights + self.bias) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def tf_idf(buckets: np.ndarray, idf: np.ndarray) -> np.ndarray | None:
    """Weights of a text's buckets, of unit length; None if it has none."""
    if not len(buckets):
        return None
    x = np.bincount(buckets, minlength=BUCKETS).astype(np.float32)
    x *= idf
    return x / max(float(np.sqrt(x @ x)), 1e-12)


def inverse_document_frequency(texts: DataFrame) -> np.ndarray:
    """How rare each bucket is, counted over every text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, np.int64)
        present = np.zeros(BUCKETS, np.uint8)
        for batch in batches:
            found[BUCKETS] += batch.num_rows  # the last place counts texts
            for t in batch.column(0):
                present[:] = 0
                present[buckets_of(t.as_py())] = 1
                found[:BUCKETS] += present
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int32()), "n": pa.array(found[used])})

    rows = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect()
    n = np.zeros(BUCKETS + 1)
    for bucket, texts_with in rows:
        n[bucket] = texts_with
    return (np.log((1 + n[BUCKETS]) / (1 + n[:BUCKETS])) + 1).astype(np.float32)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int, *, passes: int = 4,
                      alpha: float = 2.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01,
                      seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases of a multinomial classifier, one update per row and pass.

    A row is the buckets of a text and their values.
    """
    z = np.zeros((BUCKETS + 1, n_classes))
    squares = np.zeros_like(z)

    def weights_at(where: np.ndarray, penalty: float) -> np.ndarray:
        shrunk = np.sign(z[where]) * np.maximum(np.abs(z[where]) - penalty, 0)
        return -shrunk / ((beta + np.sqrt(squares[where])) / alpha + l2)

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            where, values = np.append(rows[k][0], BUCKETS), np.append(rows[k][1], 1.0)  # the last place is the bias
            w = weights_at(where, l1)
            miss = softmax(values @ w)
            miss[classes[k]] -= 1
            slope = values[:, None] * miss
            grown = squares[where] + slope ** 2
            z[where] += slope - (np.sqrt(grown) - np.sqrt(squares[where])) / alpha * w
            squares[where] = grown
    all_weights = weights_at(np.arange(BUCKETS + 1), l1)
    return all_weights[:-1].astype(np.float32), all_weights[-1]


def best_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The temperature under which the true classes are likeliest."""
    steps = np.exp(np.linspace(np.log(0.05), np.log(20), 200))
    loss = [-np.log(softmax(logits / t)[np.arange(len(classes)), classes] + 1e-12).mean() for t in steps]
    return float(steps[int(np.argmin(loss))])


def fit(texts: DataFrame, *, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``texts`` (text, lang); rows without text or language are passed over.

    Frequencies cover every row.  The classifier is fitted in one task on a
    sample of bounded size, and only its weights reach the driver.  With no
    labelled text the model finds every text undetermined.
    """
    labelled = texts.where("text is not null and lang is not null").select("text", "lang")
    counts = labelled.groupBy("lang").count().collect()
    languages = sorted(r["lang"] for r in counts)
    idf = inverse_document_frequency(labelled)
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    place = {lang: i for i, lang in enumerate(languages)}
    # about as many rows of each language as asked for, spread over the collection
    share = F.create_map([F.lit(x) for r in counts for x in (r["lang"], sample_per_language / r["count"])])
    sample = labelled.where(F.rand(seed=7) < share[F.col("lang")]).limit(2 * sample_per_language * len(languages))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, classes, left_out = [], [], []
        seen = np.zeros(len(languages), np.int64)
        for batch in batches:
            for text, lang in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                x = tf_idf(buckets_of(text), idf)
                if x is not None:
                    used = np.flatnonzero(x)
                    rows.append((used.astype(np.uint16), x[used]))
                    classes.append(place[lang])
                    # every fifth text of a language, so that one with few texts is learned too
                    seen[place[lang]] += 1
                    left_out.append(seen[place[lang]] % 5 == 0)
        classes = np.array(classes, np.int64)
        left_out = np.array(left_out, bool)
        kept = np.flatnonzero(~left_out)
        weights, bias = follow_the_leader([rows[k] for k in kept], classes[kept], len(languages))
        temperature = 1.0
        if left_out.any():
            logits = np.array([rows[k][1] @ weights[rows[k][0]] + bias for k in np.flatnonzero(left_out)])
            temperature = best_temperature(logits, classes[left_out])
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "bias": [bias.tolist()],
                                          "temperature": [temperature]})

    fitted = sample.repartition(1).mapInArrow(
        train, "weights binary, bias array<double>, temperature double").collect()
    if not fitted:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    weights = np.frombuffer(bytes(fitted[0]["weights"]), np.float32).reshape(BUCKETS, len(languages))
    return LanguageModel(languages, idf, weights, np.array(fitted[0]["bias"]), fitted[0]["temperature"])


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct column (lang, score) for each whole text; ``und`` and 0 for texts without a letter."""
    @F.arrow_udf("lang string, score double")
    def predict(column: pa.Array) -> pa.Array:
        langs, scores = zip(*[model.predict(t.as_py()) for t in column]) if len(column) else ((), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])

    return predict(text)

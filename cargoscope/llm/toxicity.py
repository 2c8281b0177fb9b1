"""Toxic documents from document labels, located by sentence.

Multiple-instance learning: only whole documents are labelled, but one bad sentence is enough.
Each sentence gets a logistic score and the document is toxic unless every sentence is clean
(noisy-or), so fitting document labels teaches the model which sentences offend.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
import pyspark.sql.functions as F

from cargoscope.llm.storage import written

# The classifier is fitted on so many labelled documents at most, the first in a hash order.
TRAINING_DOCUMENTS = 20_000
# Words must be this much more (or less) common in toxic documents, as the root of twice the
# log-likelihood ratio.  That is like standard errors for frequent words and holds for rare ones.
LEAST_Z = 5.0
MOST_WORDS = 2_000
# Different words that a task counts before it passes them on.
HELD_WORDS = 100_000
SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
# Beginnings of longer words count as words too, so that rare inflections are known by their stem.
STEM_LETTERS = (5, 7)


def terms(text: str) -> set[str]:
    """The words of a text in lower case, and the stems of the longer ones, marked by a hyphen."""
    words = set(WORD.findall(text.lower()))
    return words.union(*[{w[:n] + "-" for w in words if len(w) > n} for n in STEM_LETTERS])


class SentenceModel:
    """Weights of the words that tell, and the bias of any sentence."""

    def __init__(self, words: list[str], weights: np.ndarray, bias: float):
        self.weights = dict(zip(words, weights.tolist()))
        self.bias = float(bias)
        self._words = frozenset(words)

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and logit of each sentence with a telling word, then one entry for the rest.

        The last entry has the number of other sentences in place of its end.
        """
        found, others, last = [], 0, 0
        for match in SENTENCE.finditer(text):
            words = self._words & terms(match[0])
            if words:
                found.append((*match.span(), self.bias + sum(self.weights[w] for w in words)))
            else:
                others += 1
            last = match.end()
        return [*found, (last, others or not found, self.bias)]

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's score and its sentences that are toxic on their own."""
        *found, (_, others, bias) = self.sentences(text)
        clean = others * np.logaddexp(0, bias) + sum(np.logaddexp(0, z) for _, _, z in found)
        return -float(np.expm1(-clean)), [(a, b, float(1 / (1 + np.exp(-z)))) for a, b, z in found if z >= 0]


def _telling_words(sample: DataFrame, least_z: float, most: int) -> list[str]:
    """Words whose presence goes with the label, by a two-sided test over the sample."""
    def counted(seen: tuple[Counter, Counter]) -> pd.DataFrame:
        words = list(seen[0].keys() | seen[1].keys())
        return pd.DataFrame({"word": words, "clean": [seen[0][w] for w in words], "toxic": [seen[1][w] for w in words]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.text, batch.toxic):
                seen[toxic].update(terms(text))
                if len(seen[0]) + len(seen[1]) > HELD_WORDS:
                    yield counted(seen)
                    seen = (Counter(), Counter())
        if seen[0] or seen[1]:
            yield counted(seen)

    share = sample.agg(F.avg("toxic")).first()[0] or 0.0
    total = F.col("toxic") + F.col("clean")

    def surprise(count: str, expected: float) -> Column:
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / (total * max(expected, 1e-9)))).otherwise(0.0)

    z = F.sqrt(2 * F.greatest(F.lit(0.0), surprise("toxic", share) + surprise("clean", 1 - share)))
    counts = (sample.select("text", "toxic").mapInPandas(count, "word string, clean long, toxic long")
              .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    rows = counts.where(z >= least_z).orderBy(z.desc(), "word").limit(most).select("word").collect()
    return [r.word for r in rows]


def fit_noisy_or(doc: np.ndarray, pairs: tuple[np.ndarray, np.ndarray], others: np.ndarray, toxic: np.ndarray,
                 n_words: int, steps: int = 400, rate: float = 0.1, ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Fit word weights and bias to document labels by gradient steps on the noisy-or likelihood.

    ``doc`` gives the document of each sentence, ``pairs`` its (sentence, word) entries and
    ``others`` the number of sentences without telling words in each document.
    """
    sentence, word = pairs
    theta = np.zeros(n_words + 1)
    theta[-1] = -4.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(sentence, theta[word], minlength=len(doc))
        p, p0 = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-theta[-1]))
        clean = np.bincount(doc, np.logaddexp(0, z), minlength=len(toxic)) + others * np.logaddexp(0, theta[-1])
        pull = np.where(toxic == 1, -1 / np.expm1(np.clip(clean, 1e-9, 500)), 1.0) / len(toxic)
        slope = pull[doc] * p
        grad = np.append(np.bincount(word, slope[sentence], minlength=n_words) + ridge * theta[:-1],
                         slope.sum() + (pull * others).sum() * p0)
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad ** 2
        theta -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-10)
    return theta[:-1], theta[-1]


def held_out(doc_id: Column) -> Column:
    """A fifth of all identifiers, never used for training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_toxicity(docs: DataFrame, labels: DataFrame, n_documents: int = TRAINING_DOCUMENTS) -> SentenceModel:
    """Learn a sentence model from ``labels(doc_id, toxic)`` and the texts of those documents.

    At most ``n_documents`` labelled documents are read, chosen by a hash of their
    identifier; null labels and held-out identifiers are skipped.  Without labels every text
    gets the score of the prior.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_documents))
    # The sample has a fixed bound, so it is sent to every task.
    sample = written(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                     .join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "training-texts")
    words = _telling_words(sample, LEAST_Z, MOST_WORDS)
    number = {w: k for k, w in enumerate(words)}
    blank = SentenceModel(words, np.zeros(len(words)), 0.0)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch.text, batch.toxic):
                *found, (_, others, _) = blank.sentences(text)
                rows.append((toxic, int(others), [sorted(number[w] for w in number.keys() & terms(text[a:b]))
                                                  for a, b, _ in found]))
            yield pd.DataFrame(rows, columns=["toxic", "others", "sentences"])

    data = sample.mapInPandas(features, "toxic int, others int, sentences array<array<int>>").toPandas()
    if data.empty:
        return SentenceModel([], np.zeros(0), -4.0)
    sizes = data.sentences.map(len).to_numpy()
    lists = [s for doc in data.sentences for s in doc]
    entries = (np.repeat(np.arange(len(lists)), [len(s) for s in lists]).astype(int),
               np.array([w for s in lists for w in s], int))
    weights, bias = fit_noisy_or(np.repeat(np.arange(len(data)), sizes), entries, data.others.to_numpy(),
                                 data.toxic.to_numpy(), len(words))
    return SentenceModel(words, weights, bias)


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Score whole texts: ``doc_id, score, sentences``.

    ``sentences`` lists start, end (code points) and score of each sentence that is toxic on
    its own.  A null or empty text gets the score of one sentence without telling words.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scored = [model.score(t) for t in batch.text]
            yield pd.DataFrame({"doc_id": batch.doc_id, "score": [s for s, _ in scored],
                                "sentences": [[{"start": a, "end": b, "score": p} for a, b, p in found]
                                              for _, found in scored]})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        score, "doc_id long, score double, sentences array<struct<start:int,end:int,score:double>>")


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labels and score every document."""
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score at least ``threshold``; columns stay as they are.

    The texts are scored in place, so no join is needed.
    """
    model = train_toxicity(docs, labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: model.score(t)[0])

    return docs.where(score(F.coalesce("text", F.lit(""))) < threshold)

"""Score documents for toxicity and point out the sentences that cause it.

Only documents carry labels.  A sentence's score is a logistic function of its
words; a document is toxic if any sentence is, so its score is the noisy-or of
its sentences, ``1 - product(1 - score)``.  Training fits the sentence model
through that formula, which tells it which sentences earn a document its label.
What nearly every sentence of clean documents reaches is background: it enters
as an average, so that long documents don't look toxic for their length.

A word counts by itself and by its four- and five-letter parts, so inflected
forms share what was learned.  Only parts that toxic documents have clearly more
often take part.  Since a sentence's score depends on a sum over
its words, tasks remember each word's share.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
CACHED_WORDS = 500_000
SENTENCE_ENDS = re.compile(r"(?<=[.!?])\s|\n")
BACKGROUND = 0.9999  # share of clean documents' sentences that are background
EDGES = ".,;:!?\"'()[]{}<>*#$%&|-_"


def _features(word: str) -> list[int]:
    word = "^" + word.strip(EDGES)
    if len(word) == 1:
        return []
    parts = {word, *(word[i : i + n] for n in (4, 5) for i in range(len(word) - n + 1))}
    return sorted({crc32(p.encode()) % FEATURES for p in parts})


@dataclass
class ToxicityModel:
    """``weights`` of the word features, the ``bias`` of a sentence, and the ``shift`` of a document's log-odds.

    Up to ``background``, a sentence's -log(1 - score) is averaged instead of summed.
    """

    weights: np.ndarray
    bias: float
    shift: float = 0.0
    background: float = 0.0

    def word_scores(self) -> dict[str, float]:
        weights = self.weights

        class Scores(dict):
            def __missing__(self, word: str) -> float:
                self[word] = found = float(weights[_features(word)].sum())
                return found

        return Scores()

    def score(self, text: str, words: dict[str, float]) -> tuple[float, list[tuple[str, float]]]:
        """The document's score, and its sentences with a score of at least one half."""
        sentences = SENTENCE_ENDS.split(text.lower())
        logits = np.array([sum(map(words.__getitem__, s.split())) for s in sentences]) + self.bias
        odds = _document_log_odds(logits, np.zeros(len(logits), int), 1, self.background)[0] + self.shift
        worst = np.flatnonzero(logits + self.shift >= 0)
        return float(_logistic(odds)), [(sentences[i], float(_logistic(logits[i] + self.shift))) for i in worst]


def _logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _document_log_odds(logits: np.ndarray, documents: np.ndarray, count: int, background: float) -> np.ndarray:
    """Log-odds of each document's noisy-or over its sentences, with their ``background`` averaged."""
    sums = np.logaddexp(0, logits)  # -log(1 - score)
    usual = np.minimum(sums, background)
    total = np.bincount(documents, sums - usual, count) + np.bincount(documents, usual, count) / np.bincount(documents, minlength=count)
    return np.log(np.expm1(np.clip(total, 1e-12, 50)))


def _telling(words_of: list[np.ndarray], features: tuple[np.ndarray, np.ndarray], toxic: np.ndarray, fitted: np.ndarray, least: float = 5.0) -> np.ndarray:
    """Which features more toxic documents have than chance allows, by ``least`` standard errors.

    ``features`` are those of all words in a row, and where each word's begin and end.
    """
    have = np.zeros((2, FEATURES))
    flat, ends = features
    for own, label in zip((w for w, f in zip(words_of, fitted) if f), toxic[fitted]):
        if len(own):
            have[int(label), np.unique(np.concatenate([flat[ends[w] : ends[w + 1]] for w in np.unique(own)]))] += 1
    n = np.array([[(~toxic & fitted).sum()], [(toxic & fitted).sum()]])
    share = have.sum(0) / n.sum()
    error = np.sqrt(share * (1 - share) * (1 / n).sum()) + 1e-12
    return (have[1] / n[1] - have[0] / n[0]) / error > least


def fit_on_rows(texts: list[str], toxic: np.ndarray, *, decision: float, steps: int = 200, rate: float = 0.05, penalty: float = 1e-4) -> ToxicityModel:
    """Fit by gradient descent (Adam) on whole documents, weighting both labels alike.

    Every fourth document of each label is kept back to set the shift: there the score
    ``decision`` separates the labels with the fewest weighted errors.
    """
    toxic = toxic.astype(bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(FEATURES, "float32"), 0.0, 50.0 if len(toxic) and toxic.all() else -50.0)
    # Flat arrays instead of one object per word or sentence: the texts may hold millions of them.
    numbers: dict[str, int] = {}
    word_at, sentence_at, document_at, text_ends = array("i"), array("i"), array("i"), array("q")
    for number, text in enumerate(texts):
        for sentence in SENTENCE_ENDS.split(text.lower()):
            before = len(word_at)
            word_at.extend(numbers.setdefault(w, len(numbers)) for w in sentence.split())
            sentence_at.append(len(word_at) - before)
            document_at.append(number)
        text_ends.append(len(word_at))
    words, documents = np.frombuffer(word_at, "int32"), np.frombuffer(document_at, "int32")
    feature_at, feature_ends = array("i"), array("q", [0])
    for word in numbers:
        feature_at.extend(_features(word))
        feature_ends.append(len(feature_at))
    del numbers
    feature, ends = np.frombuffer(feature_at, "int32"), np.frombuffer(feature_ends, "int64")
    fitted = np.where(toxic, np.cumsum(toxic), np.cumsum(~toxic)) % 4 != 0

    telling = _telling(np.split(words, text_ends[:-1]), (feature, ends), toxic, fitted)[feature]
    n_words = len(ends) - 1
    feature_word = np.repeat(np.arange(n_words, dtype="int32"), np.diff(ends))[telling]
    feature = feature[telling]
    counts = np.bincount(feature_word, minlength=n_words)[words] > 0
    words, sentences = words[counts], np.repeat(np.arange(len(sentence_at), dtype="int32"), sentence_at)[counts]

    weight = np.where(toxic, 0.5 / max(1, (toxic & fitted).sum()), 0.5 / max(1, (~toxic & fitted).sum())) * fitted
    weights, bias = np.zeros(FEATURES), np.array([-3.0])
    moments = [np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)]

    def logits() -> np.ndarray:
        scores = np.bincount(feature_word, weights[feature], n_words)
        return np.bincount(sentences, scores[words], len(documents)) + bias[0]

    for step in range(1, steps + 1):
        z = logits()
        total = np.bincount(documents, np.logaddexp(0, z), len(texts))
        pull = np.where(toxic, -1 / np.expm1(np.clip(total, 1e-9, 50)), 1.0) * weight
        by_sentence = _logistic(z) * pull[documents]
        by_word = np.bincount(words, by_sentence[sentences], n_words)
        gradient = np.append(np.bincount(feature, by_word[feature_word], FEATURES) + penalty * weights, by_sentence.sum())
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient**2 - moments[1])
        change = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights -= change[:-1]
        bias -= change[-1]

    z = logits()
    background = float(np.quantile(np.logaddexp(0, z[~toxic[documents]]), BACKGROUND))
    odds = _document_log_odds(z, documents, len(texts), background)
    held = ~fitted if (toxic & ~fitted).any() and (~toxic & ~fitted).any() else np.ones(len(texts), bool)
    order = np.argsort(odds[held])
    sorted_odds, labels = odds[held][order], toxic[held][order]
    errors = np.append(0, np.cumsum(labels) / labels.sum()) + np.append(np.cumsum((~labels)[::-1])[::-1], 0) / (~labels).sum()
    best = np.flatnonzero(errors <= errors.min() + 1e-9)
    edges = np.concatenate([[sorted_odds[0] - 1], sorted_odds, [sorted_odds[-1] + 1]])
    cut = (edges[best[0]] + edges[best[-1] + 1]) / 2
    return ToxicityModel(weights.astype("float32"), float(bias[0]), float(np.log(decision / (1 - decision)) - cut), background)


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic", decision: float = 0.7, sample: int = 4000) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents of each label, chosen by a hash of their key.

    ``labels`` has ``key`` and ``label`` (1 toxic, 0 not; null is no label).
    With one label only, every document gets it.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).alias("_toxic")).where("_toxic is not null")
    chosen = None
    for value in (0, 1):
        own = known.where(F.col("_toxic") == value).orderBy(F.xxhash64("_key"), "_key").limit(sample)
        chosen = own if chosen is None else chosen.union(own)
    rows = docs.join(F.broadcast(chosen), docs[key] == F.col("_key")).select("_key", "_toxic", F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    rows = rows.toPandas().sort_values(["_toxic", "_key"])
    return fit_on_rows(rows["_text"].tolist(), rows["_toxic"].to_numpy(), decision=decision)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``: ``score`` (0 to 1) and the offending ``sentences`` with their scores.

    Whole texts are read.  Null and empty texts are scored as one sentence
    without words.  Sentences come in lower case.  An existing ``toxicity``
    column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, sentences array<struct<sentence:string,score:double>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = shared.value.word_scores()
        for batch in batches:
            rows = []
            for text_ in batch:
                if len(words) > CACHED_WORDS:
                    words.clear()
                rows.append(shared.value.score(text_ or "", words))
            yield pd.DataFrame(
                {"score": [r[0] for r in rows], "sentences": [[{"sentence": s, "score": p} for s, p in r[1]] for r in rows]}
            )

    return docs.withColumn("toxicity", score(F.col(text).cast("string")))


def held_out(key: Column) -> Column:
    """Whether a document is kept out of training: a third of all, by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))

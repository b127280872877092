"""Judge URLs by rules, and the rest by two character models: one of accepted URLs, one of rejected.

A model gives each character a probability from the longest context seen,
smoothed with all shorter ones (variable-order Markov model).  A URL's score
is the difference of its log-likelihoods per character.  The accepting
threshold is calibrated on labelled URLs that were not counted.

Counts come from all labelled URLs.  Every context has counts of its own under
a 64-bit key, so the models grow with the different contexts: each worker holds
16 bytes for every one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 5
SMOOTHING = 2.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``host`` with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """From the host up to ``?``, ``#`` or end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits ``host`` and ``path``, else null."""
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    return urls.withColumns({"rule": rule, "rule_verdict": verdict})


def _keys(urls: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each character (with an end mark), its URL, and by order the keys of its context and of context and character.

    Digits read as 0: which number an address has says nothing about it.
    """
    texts = [(u or "").encode() for u in urls]
    raw = np.frombuffer(b"".join(bytes(ORDER) + t + b"\x01" for t in texts), "uint8")
    raw = np.where((raw >= 48) & (raw <= 57), 48, raw).astype("uint64") + np.uint64(1)
    lengths = np.array([len(t) + 1 for t in texts], "int64")
    owner = np.repeat(np.arange(len(texts)), lengths)
    at = np.arange(len(owner)) + (owner + 1) * ORDER
    mix, power = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x100000001B3)
    context = np.zeros(len(at), "uint64")
    keys = np.empty((2, ORDER + 1, len(at)), "int64")
    for order in range(ORDER + 1):
        if order:
            context = (context + raw[at - order]) * power
        for which, code in enumerate((context * np.uint64(2), context * np.uint64(2) + raw[at] * mix + np.uint64(1))):
            code = (code + np.uint64(order)) * mix
            code ^= code >> np.uint64(29)
            keys[which, order] = (code * mix).view("int64")
    return owner, keys[0], keys[1]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of every batch, one row for each model and key."""
    for batch in batches:
        for accepted, urls in batch.groupby("accepted")["url"]:
            _, contexts, grams = _keys(list(urls))
            keys, n = np.unique(np.concatenate([contexts.ravel(), grams.ravel()]), return_counts=True)
            yield pd.DataFrame({"accepted": bool(accepted), "key": keys, "n": n})


def _seen(keys: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Both models' counts of the wanted keys, 0 where there are none."""
    if not len(keys):
        return np.zeros((2, len(wanted)))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, counts[:, at], 0)


def log_likelihood_difference(urls: list[str | None], keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean over a URL's characters of log P(accepted) - log P(rejected)."""
    if not len(urls):
        return np.zeros(0)
    owner, contexts, grams = _keys(urls)
    p = np.full((2, len(owner)), 1 / 256)
    for order in range(ORDER + 1):
        p = (_seen(keys, counts, grams[order]) + SMOOTHING * p) / (_seen(keys, counts, contexts[order]) + SMOOTHING)
    logs = np.log(p)
    return np.bincount(owner, logs[0] - logs[1], len(urls)) / np.bincount(owner, minlength=len(urls))


@dataclass
class UrlModel:
    """``counts`` of accepted and of rejected URLs for each of the sorted ``keys``."""

    keys: np.ndarray
    counts: np.ndarray
    threshold: float = 0.0

    def score(self, urls: DataFrame, url: str = "url") -> DataFrame:
        """Add ``score``: higher means more like accepted URLs.  A null URL scores as an empty one."""
        shared = urls.sparkSession.sparkContext.broadcast((self.keys, self.counts))

        @F.pandas_udf("double")
        def score(column: pd.Series) -> pd.Series:
            step = 2000
            parts = [log_likelihood_difference(column.iloc[i : i + step].tolist(), *shared.value) for i in range(0, len(column), step)]
            return pd.Series(np.concatenate([*parts, np.zeros(0)]))

        return urls.withColumn("score", score(F.col(url)))


def fit_url_model(labelled: DataFrame) -> UrlModel:
    """Fit both models and the threshold from ``url`` and ``accepted`` (boolean).

    Two thirds of the URLs, by hash, are counted; the others set the threshold
    where the two error rates add up to the least.  Repeated URLs count as
    often as they occur.  With examples of one side only, every URL gets that
    side's verdict; with none, every URL is accepted.
    """
    labelled = labelled.select("url", "accepted").where("accepted is not null")
    held = F.pmod(F.xxhash64("url"), F.lit(3)) == 0
    counts = labelled.where(~held).mapInPandas(_count, "accepted boolean, key long, n long")
    of = lambda side: F.sum(F.when(F.col("accepted") == side, F.col("n")).otherwise(0)).cast("float")
    table = counts.groupBy("key").agg(of(True).alias("accepted"), of(False).alias("rejected")).toPandas().sort_values("key")
    model = UrlModel(table["key"].to_numpy("int64"), table[["accepted", "rejected"]].to_numpy("float32").T.copy())
    binned = model.score(labelled.where(held)).groupBy(F.round("score", 2).alias("bin"), "accepted").count().toPandas()
    if binned["accepted"].nunique() == 2:
        table = binned.pivot_table(index="bin", columns="accepted", values="count", fill_value=0).sort_index()
        share = table / table.sum()
        errors = share[True].cumsum() - share[True] + share[False].sum() - share[False].cumsum() + share[False]
        best = int(np.argmin(errors.to_numpy()))
        model.threshold = float(errors.index[max(best - 1, 0)] + errors.index[best]) / 2
    elif not model.counts[0].any() and model.counts[1].any():
        model.threshold = float("inf")
    elif not model.counts[1].any():
        model.threshold = float("-inf")
    return model


def judge_urls(pages: DataFrame, rules: list[Rule], *, url: str = "url") -> DataFrame:
    """``pages`` with ``host, path, rule, score, verdict`` (``allow`` or ``block``).

    The longest fitting rule decides; URLs without one are judged by models
    fitted on the URLs that have one.  A null URL, or one without ``://``, has
    an empty host and path and is judged by its score.  Existing columns of
    these names are replaced.
    """
    ruled = apply_rules(pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}), rules)
    model = fit_url_model(ruled.select(F.col(url).alias("url"), (F.col("rule_verdict") == "allow").alias("accepted")))
    judged = F.when(F.col("score") >= model.threshold, "allow").otherwise("block")
    return model.score(ruled, url).withColumn("verdict", F.coalesce("rule_verdict", judged)).drop("rule_verdict")

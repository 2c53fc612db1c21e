"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic examples are needed, beside ordinary text that may hold
unknown toxic texts. Treating ordinary text as clean would teach the
classifier to reject what it should find. The risk on clean text is therefore
estimated as the risk on all text minus the share that toxic text has in it,
and never taken below zero.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator, Set
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import text_bytes

# ASCII letters are lower-cased; other ASCII characters but digits separate terms.
_TERMS = bytes(ord(chr(b).lower()) if chr(b) in string.ascii_letters + string.digits else 32
               for b in range(128)) + bytes(range(128, 256))

# Lengths in bytes of the word beginnings that count beside whole words, so that inflected forms are met.
STEMS = (5, 6, 7, 8)


def find_terms(text: bytes, known: Set[bytes] | None = None) -> set[bytes]:
    """The distinct words of a text and their beginnings, all of them or those in ``known``.

    A beginning ends in "-" and, where two or more different words share it, also in "--".
    """
    words = set(text.translate(_TERMS).split())
    found = words if known is None else words & known
    for length in STEMS:
        shared = Counter(word[:length] + b"-" for word in words if len(word) > length)
        if known is not None:
            shared = {stem: shared[stem] for stem in shared.keys() & known}
        found = found.union(shared, (stem + b"-" for stem, count in shared.items() if count > 1))
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the distinct terms of a text."""

    weights: dict[bytes, float]
    bias: float

    @cached_property
    def known(self) -> set[bytes]:
        return self.weights.keys() | {term[:-1] for term in self.weights if term.endswith(b"--")}

    def score(self, text: bytes) -> float:
        logit = self.bias + sum(self.weights.get(term, 0.0) for term in sorted(find_terms(text, self.known)))
        return 1.0 / (1.0 + float(np.exp(-np.clip(logit, -500, 500))))


def _choose_terms(toxic: list[bytes], other: list[bytes], most: int) -> list[bytes]:
    """Terms that mark toxic texts: in at least three of them, and clearly more often than in other text."""
    in_toxic, in_other = Counter(), Counter()
    for text in toxic:
        in_toxic.update(find_terms(text))
    in_toxic = {term: count for term, count in in_toxic.items() if count >= 3}
    for text in other:
        in_other.update(find_terms(text, in_toxic.keys()))
    evidence = {}
    for term, count in in_toxic.items():
        rate, base = count / len(toxic), (in_other[term] + 1) / (len(other) + 1)
        if rate > 2 * base:
            evidence[term] = count * np.log(rate / base)
    return sorted(evidence, key=lambda term: (-evidence[term], term))[:most]


def fit_nnpu(toxic: np.ndarray, other: np.ndarray, prior: float, steps: int = 300, rate: float = 0.05,
             decay: float = 2e-4) -> np.ndarray:
    """Weights (bias last) that minimise the non-negative PU risk with logistic loss, by Adam.

    The risk is prior * R(toxic as toxic) + max(0, R(other as clean) - prior *
    R(toxic as clean)). While the second part is negative, the step goes the
    other way on it, which undoes the overfitting that made it negative.
    """
    toxic = np.hstack([toxic, np.ones((len(toxic), 1), np.float32)])
    other = np.hstack([other, np.ones((len(other), 1), np.float32)])
    weights = np.zeros(toxic.shape[1], np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        on_toxic, on_other = toxic @ weights, other @ weights
        clean_risk = np.logaddexp(0, on_other).mean() - prior * np.logaddexp(0, on_toxic).mean()
        p_toxic, p_other = 1 / (1 + np.exp(-on_toxic)), 1 / (1 + np.exp(-on_other))
        clean_slope = other.T @ p_other / len(other) - prior * (toxic.T @ p_toxic) / len(toxic)
        slope = prior * (toxic.T @ (p_toxic - 1)) / len(toxic) + clean_slope if clean_risk >= 0 else -clean_slope
        slope[:-1] += decay * weights[:-1]
        mean += 0.1 * (slope - mean)
        spread += 0.001 * (slope * slope - spread)
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return weights


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", positives: int = 3_000, unlabelled: int = 9_000,
                 terms: int = 1_000, default_prior: float = 0.1) -> ToxicityModel:
    """Train on confirmed toxic documents and on documents taken as unlabelled.

    ``labels`` (id, 0/1) names the examples; its share of toxic rows is the
    class prior (``default_prior`` where it has no clean ones). At most about
    ``positives`` toxic examples and ``unlabelled`` other documents are drawn
    by a hash of their id; one task trains on them, so their number is bound.
    An id counts as toxic if any of its rows says so. Rows without id or label
    and documents without text teach nothing. Without any toxic example every
    score is the prior.
    """
    marked = (labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
              .groupBy(F.col(id_column).alias("marked_id")).agg(F.max(label_column).alias("marked")))
    counts = marked.agg(F.sum(F.col("marked").cast("double")).alias("toxic"), F.count("*").alias("all")).first()
    known = counts["toxic"] or 0.0
    prior = known / counts["all"] if 0 < known < counts["all"] else default_prior
    drawn = F.pmod(F.xxhash64(F.col("drawn_id")), F.lit(1_000_000)) / 1_000_000
    # The hash keeps the number of examples near its bound, so the broadcast is small.
    examples = marked.where("marked = 1").withColumn("drawn_id", F.col("marked_id")).where(
        drawn < min(1.0, positives / max(known, 1.0))).select("marked_id", F.lit(True).alias("toxic"))
    sample = (documents.select(F.col(id_column).alias("drawn_id"), text_bytes(text_column).alias("text"))
              .join(F.broadcast(examples), F.col("drawn_id") == F.col("marked_id"), "left")
              .withColumn("unlabelled", F.col("drawn_id").isNotNull()
                          & (drawn < min(1.0, unlabelled / max(documents.count(), 1))))
              .where("(toxic or unlabelled) and length(text) > 0")
              .select("text", F.coalesce("toxic", F.lit(False)).alias("toxic"), "unlabelled"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, other = [], []
        for batch in batches:
            for text, is_toxic, is_other in zip(*batch.columns):
                if is_toxic.as_py():
                    toxic.append(text.as_py())
                if is_other.as_py():
                    other.append(text.as_py())
        if toxic and other:
            chosen = _choose_terms(toxic, other, terms)
            place = {term: i for i, term in enumerate(chosen)}

            known = set(chosen) | {term[:-1] for term in chosen if term.endswith(b"--")}

            def matrix(texts: list[bytes]) -> np.ndarray:
                out = np.zeros((len(texts), len(place)), np.float32)
                for row, text in zip(out, texts):
                    row[[place[term] for term in find_terms(text, known) if term in place]] = 1
                return out

            weights = fit_nnpu(matrix(toxic), matrix(other), prior)
            yield pa.RecordBatch.from_arrays([pa.array([*chosen, None], pa.binary()),
                                              pa.array(weights.astype(float), pa.float64())], ["term", "weight"])

    learned = sample.repartition(1).mapInArrow(train, "term binary, weight double").collect()
    weights = {bytes(row["term"]): row["weight"] for row in learned if row["term"] is not None}
    bias = next((row["weight"] for row in learned if row["term"] is None), float(np.log(prior / (1 - prior))))
    return ToxicityModel(weights, bias)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """The score of a whole text, 0 to 1, higher where it is likelier toxic; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    return score(text_bytes(text))

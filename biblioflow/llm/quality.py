"""Text quality learnt from good examples and unlabelled web text.

Positive-unlabelled learning: only texts marked as good are trusted, all
other text is a mixture of good and bad in the proportion of the class prior.
The classifier minimises the non-negative unbiased risk over counts and
shares that describe a text's form.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biblioflow.llm.batches import add_columns, hashed_share

FEATURES = ("length", "words", "word_length", "distinct_words", "repeated_words", "distinct_lines", "line_length",
            "upper_case", "letters", "digits", "spaces", "marks", "marked_words", "lone_marks", "short_words")
#: Bin edges as quantiles, close together at the ends, where rare kinds of bad text lie.
QUANTILES = (0.005, 0.01, 0.02, 0.04, 0.08, 0.2, 0.4, 0.6, 0.8, 0.92, 0.96, 0.98, 0.99, 0.995)
#: Assumed where no text is labelled as bad, so that no share can be estimated.
DEFAULT_PRIOR = 0.8


def describe(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for one whole text; all 0 for an empty one."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(text)
    lines = [x for x in text.split("\n") if x.strip()]
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    ascii_ = np.bincount(codes[codes < 128], minlength=128)
    digits, spaces = ascii_[48:58].sum(), ascii_[32] + ascii_[10]
    marks = ascii_[33:127].sum() - digits - ascii_[65:91].sum() - ascii_[97:123].sum()
    letters = size - digits - ascii_[:33].sum() - marks
    return [np.log1p(size), np.log1p(n), (size - spaces) / n, len(set(words)) / n ** 0.8,
            sum(map(str.__eq__, words, words[1:])) / n, len(set(lines)) / len(lines), np.log1p(size / len(lines)),
            ascii_[65:91].sum() / max(1, letters), letters / size, digits / size, spaces / size, marks / size,
            sum(not w[-1].isalnum() for w in words) / n, sum(not w[0].isalnum() for w in words) / n,
            sum(len(w) < 4 for w in words) / n]


def binned(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The numbers of the weights that count for each text: one for the bin of each feature, and a constant."""
    out = np.full((len(features), len(edges) + 1), edges.size + len(edges), np.int32)
    for i, own in enumerate(edges):
        out[:, i] = i * (edges.shape[1] + 1) + np.searchsorted(own, features[:, i])
    return out


def minimise_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, size: int, steps: int = 600) -> np.ndarray:
    """The ``size`` weights of a logistic model with the least non-negative unbiased risk, over ``binned`` texts.

    The risk on bad texts is that on unlabelled text less the part that good
    texts contribute. Once the estimate falls below 0 the model overfits, and
    a step goes the other way.
    """
    w, mean, square = np.zeros(size), 0.0, 0.0
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    total = lambda x, of: sum(np.bincount(column, of, size) for column in x.T)
    for step in range(1, steps + 1):
        good, any_ = sigmoid(w[positive].sum(1)), sigmoid(w[unlabelled].sum(1))
        as_bad = -np.log(1 - any_ + 1e-12).mean() + prior * np.log(1 - good + 1e-12).mean()
        grad_bad = total(unlabelled, any_) / len(any_) - prior * total(positive, good) / len(good)
        grad = -grad_bad if as_bad < 0 else grad_bad - prior * total(positive, 1 - good) / len(good)
        grad = grad + 1e-4 * w
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad ** 2
        w -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return w


def with_features(docs: DataFrame) -> DataFrame:
    """``docs`` with the array ``features`` of its column ``text``."""
    return add_columns(docs, "text", [T.StructField("features", T.ArrayType(T.DoubleType()))],
                       lambda: lambda texts: [pa.array([describe(t) for t in texts], pa.list_(pa.float64()))])


def fit_quality(docs: DataFrame, labels: DataFrame, texts: int = 40_000) -> dict:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    The fit uses about ``texts`` of all documents and as many good ones, chosen
    by a hash of doc_id, so that few labels among many documents all count;
    their features are all that reaches the driver. The class prior is the
    share of good texts among all labelled ones. Without any good example
    every text gets the prior as its score.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    labels = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    known = labels.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good")).first()
    share = lambda n: hashed_share(F.col("doc_id"), min(1.0, texts / max(1, n)))
    # About ``texts`` ids, whatever the number of labels.
    good_ids = labels.where((F.col("quality") == 1) & share(known["good"])).select("doc_id", F.lit(True).alias("good"))
    chosen = (docs.withColumn("any", share(docs.count())).join(F.broadcast(good_ids), "doc_id", "left").where("any or good"))
    rows = with_features(chosen).drop("text").orderBy("doc_id").select("features", "any", F.coalesce("good", F.lit(False)).alias("good")).toArrow()
    features = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    drawn, good = rows["any"].to_numpy(), rows["good"].to_numpy()
    prior = float(np.clip(known["good"] / known["n"], 0.05, 0.95)) if 0 < known["good"] < known["n"] else DEFAULT_PRIOR
    edges = np.quantile(features[drawn], QUANTILES, axis=0).T if drawn.any() else np.zeros((len(FEATURES), len(QUANTILES)))
    weights = np.zeros(len(FEATURES) * (len(QUANTILES) + 1) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    if good.any() and drawn.any():
        x = binned(features, edges)
        weights = minimise_risk(x[good], x[drawn], prior, len(weights))
    return {"edges": edges, "weights": weights, "prior": prior}


def score_quality(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with score (0 to 1, higher is better) and predicted (1 from 0.5 on).

    Null and empty texts are scored like any other, as texts without words.
    Existing columns with the two names are replaced.
    """
    def scorer():
        def score(texts: list[str | None]) -> list[pa.Array]:
            x = binned(np.array([describe(t) for t in texts]).reshape(-1, len(FEATURES)), model["edges"])
            p = 1 / (1 + np.exp(-np.clip(model["weights"][x].sum(1), -30, 30)))
            return [pa.array(p), pa.array((p >= 0.5).astype(np.int32))]
        return score

    return add_columns(docs, "text", [T.StructField("score", T.DoubleType()),
                                      T.StructField("predicted", T.IntegerType())], scorer)

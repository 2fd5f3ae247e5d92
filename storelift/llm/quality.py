"""Document quality by hierarchical empirical Bayes.

A linear classifier judges each document by the words and signs it holds. What it
finds is summed up by site and by section of a site. A section's rate is shrunk
towards its site's, and a site's towards that of all documents, the more so the
fewer documents there are and the less such rates differ. A document's final
odds are its own evidence, moved by how far its section departs from the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelift.llm.words import WORDS_AND_SIGNS, hash_words
from storelift.session import ensure_checkpoint_dir, ship_package
from storelift.tables import read_table

BUCKETS = 1 << 18
SHAPES = 64
# About as many labelled documents as are taken for training, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
# The words that tell the labels apart best, as many as this at most, and no weaker than so many standard errors.
MOST_WORDS, LEAST_Z = 500, 5.0
LABELS = ("quality", "toxic")


def document_features(texts: pa.Array, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows and numbers of the features that each text has, each once.

    Features are hashed words and runs of signs, and the text's shape: its share of
    signs and of distinct words in sixteenths, and the logarithm of its length.
    ``kept`` marks the features worth returning.
    """
    _, _, _, words, first = hash_words(texts, lower=True, kinds=WORDS_AND_SIGNS)
    _, _, _, plain, plain_first = hash_words(texts, lower=True)
    n, n_plain = np.diff(first), np.diff(plain_first)
    rows = np.repeat(np.arange(len(texts)), n)
    numbers = (words >> np.uint64(46)).astype(np.int64)
    order = np.unique(np.repeat(np.arange(len(texts)), n_plain) << 24 | (plain >> np.uint64(40)).astype(np.int64)) >> 24
    distinct = np.bincount(order, minlength=len(texts)) / np.maximum(n_plain, 1)
    signs = (n - n_plain) / np.maximum(n_plain, 1)
    shapes = [np.minimum(signs * 16, 15), 16 + np.minimum(distinct * 16, 15), 32 + np.minimum(np.log2(1 + n_plain), 31)]
    if kept is not None:
        wanted = kept[numbers]
        rows, numbers = rows[wanted], numbers[wanted]
    pairs = np.unique(rows * (BUCKETS + SHAPES) + numbers)
    every = np.arange(len(texts))
    return (np.concatenate([pairs // (BUCKETS + SHAPES), *[every] * 3]),
            np.concatenate([pairs % (BUCKETS + SHAPES), *[BUCKETS + x.astype(np.int64) for x in shapes]]))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn (text, labels) rows into (features, labels)."""
    for batch in batches:
        for lo in range(0, batch.num_rows, 1000):
            part = batch.slice(lo, 1000)
            rows, numbers = document_features(part.column("text"))
            numbers = numbers[np.argsort(rows, kind="stable")]
            ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=part.num_rows))])
            features = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers, pa.int32()))
            yield pa.RecordBatch.from_arrays([features, *(part.column(x) for x in LABELS)], names=["features", *LABELS])


def fit_logistic(held: np.ndarray, label: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a ridge logistic regression (Newton's method); the last one is the constant."""
    x = np.column_stack([held, np.ones(len(held))])
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (label - p) - penalty * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        weights += step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def train_quality(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """Weights of every feature for each label, fitted to a bounded sample of the labelled documents.

    Labels other than 0 and 1 are left out. Without documents of both kinds, every
    document scores the same: near the label that all have, or one half without any.
    """
    ship_package(documents.sparkSession)
    ensure_checkpoint_dir(documents.sparkSession)
    known = labels.where(" AND ".join(f"{x} IN (0, 1)" for x in LABELS)).select("doc_id", *LABELS)
    share = min(1.0, most / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_000)) < share * 1_000_000)
    schema = "features array<int>, " + ", ".join(f"{x} int" for x in LABELS)
    sample = (
        documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
        .select("text", *(F.col(x).cast("int").alias(x) for x in LABELS)).mapInArrow(_feature_rows, schema).checkpoint()
    )
    total = sample.agg(F.count("*").alias("n"), *(F.sum(x).alias(x) for x in LABELS)).first()
    found = sample.select(F.explode("features").alias("feature"), *LABELS).groupBy("feature").agg(
        F.count("*").alias("n"), *(F.sum(x).alias(x) for x in LABELS))
    weights = {}
    for label in LABELS:
        weights[label] = np.zeros(BUCKETS + SHAPES + 1)
        ones, n = total[label] or 0, total["n"]
        if not 0 < ones < n:
            # All alike, or none: the sample tells no features apart, only how common the label is.
            weights[label][-1] = np.log((ones + 0.5) / (n - ones + 0.5))
            continue
        # How many standard errors the share of ones among its documents lies from the overall share.
        rate = ones / n
        z = F.abs((F.col(label) - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate) * (1 - F.col("n") / (n + 1))))
        chosen = [row["feature"] for row in found.where((z >= LEAST_Z) & (F.col("n") >= 5)).orderBy(z.desc(), "feature").limit(MOST_WORDS).collect()]
        column = {feature: i for i, feature in enumerate(chosen)}
        rows = sample.select(F.array_intersect("features", F.lit(chosen).cast("array<int>")).alias("features"), label).collect()
        held = np.zeros((len(rows), len(chosen)), dtype=np.float32)
        for i, row in enumerate(rows):
            held[i, [column[x] for x in row["features"]]] = 1
        fitted = fit_logistic(held, np.array([row[label] for row in rows]))
        weights[label][chosen] = fitted[:-1]
        weights[label][-1] = fitted[-1]
    return weights


def score_documents(documents: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """Replace ``text`` by the log-odds of each label, from the document's own features."""
    ship_package(documents.sparkSession)
    kept = np.any([weights[x][:BUCKETS] != 0 for x in LABELS], axis=0)
    sparse = {x: (np.flatnonzero(w), w[w != 0]) for x, w in weights.items()}
    others = [x for x in documents.columns if x != "text"]
    schema = documents.select(*others, *(F.lit(0.0).alias(f"{x}_odds") for x in LABELS)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = {x: np.zeros(BUCKETS + SHAPES + 1) for x in LABELS}
        for x, (at, values) in sparse.items():
            dense[x][at] = values
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                part = batch.slice(lo, 1000)
                rows, numbers = document_features(part.column("text"), kept)
                odds = [np.bincount(rows, dense[x][numbers], part.num_rows) + dense[x][-1] for x in LABELS]
                yield pa.RecordBatch.from_arrays([*(part.column(x) for x in others), *map(pa.array, odds)],
                                                 names=[*others, *(f"{x}_odds" for x in LABELS)])

    return documents.mapInArrow(score, schema)


def chance(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def prior_weight(sites: DataFrame, rate: Column) -> float:
    """How many documents the rate one level up is worth, by the method of moments.

    ``sites`` has columns n and total for each site. Rates that differ no more than
    chance explains give a large weight.
    """
    found = sites.where("n > 1").agg(
        F.sum("n").alias("n"), F.count("*").alias("sites"), F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - rate, 2)).alias("spread"),
        F.sum(rate * (1 - rate)).alias("expected"), F.avg(rate * (1 - rate)).alias("within")).first()
    if not found["n"] or not found["within"]:
        return 1e6
    between = (found["spread"] - found["expected"]) / found["n"]
    return float(np.clip(found["within"] / between, 1, 1e6)) if between > 0 else 1e6


def combine_with_sites(scored: DataFrame, label: str) -> DataFrame:
    """Add the probability ``label``: the document's own odds, moved by its section's and site's posterior rates."""
    scored = scored.withColumn("own", chance(F.col(f"{label}_odds")))
    sections = scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("own").alias("total"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    overall = sites.agg(F.sum("total") / F.sum("n")).first()[0]
    if overall is None:
        return scored.withColumn(label, F.col("own")).drop("own")
    overall = float(np.clip(overall, 1e-6, 1 - 1e-6))
    weight = prior_weight(sites, F.lit(overall))
    sites = sites.select("site", ((F.col("total") + weight * overall) / (F.col("n") + weight)).alias("site_rate"))
    sections = sections.join(sites, "site")
    weight = prior_weight(sections, F.col("site_rate"))
    rates = sections.select("site", "section", F.col("n").alias("_n"), F.col("total").alias("_total"), "site_rate")
    # A document's own evidence is left out of its section's, so it doesn't count twice.
    rate = (F.col("_total") - F.col("own") + weight * F.col("site_rate")) / (F.col("_n") - 1 + weight)
    rate = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), rate))
    moved = F.col(f"{label}_odds") + F.log(rate / (1 - rate)) - float(np.log(overall / (1 - overall)))
    return scored.join(rates, ["site", "section"]).withColumn(label, chance(moved)).drop("own", "_n", "_total", "site_rate")


def classify_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability of good quality and of toxic content of every document, and whether to keep it.

    Reads doc_id, text, source and lang; returns doc_id, quality, toxic and kept
    (quality of at least one half, toxic of no more). A source's host is the site,
    its first folder, or else the language, the section. Null texts are empty, and
    null sources and languages are sites and sections of their own. Repeated rows
    stay; an empty table gives an empty result; other columns are ignored.
    """
    weights = train_quality(documents, labels)
    address = F.regexp_replace(F.coalesce("source", F.lit("")), "^[a-zA-Z]+://", "")
    folder = F.regexp_extract(address, "^[^/]*/([^/?#]+)/", 1)
    placed = documents.select("doc_id", "text", F.lower(F.substring_index(address, "/", 1)).alias("site"),
                              F.when(folder != "", folder).otherwise(F.coalesce("lang", F.lit(""))).alias("section"))
    scored = score_documents(placed, weights).checkpoint()
    for label in LABELS:
        scored = combine_with_sites(scored, label)
    return scored.select("doc_id", *LABELS, ((F.col("quality") >= 0.5) & (F.col("toxic") <= 0.5)).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document, by a classifier fitted to the labelled ones."""
    return classify_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))

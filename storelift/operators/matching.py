"""Exact similar-text matching by an index of letter pairs, without comparing every pair of texts.

similarity(a, b) = 100 · (1 − levenshtein(a, b) / max(|a|, |b|)).
An edit changes at most two of a text's letter pairs, so similar texts keep most of
them, in order, and moved by no more places than there are edits. Sorted from rare to
common, the first pair that two similar texts keep stands near the beginning of both
lists. So only each text's rarest pairs are indexed and looked up, which few other
texts hold, and the exact distance is computed for what they find. At thresholds of 50
and less all pairs can be lost, so single letters take their place.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelift.session import ensure_checkpoint_dir


def piece_size(slack: float) -> int:
    """Letters in an indexed piece of text."""
    return 2 if slack < 0.5 else 1


def pieceless_lengths(slack: float) -> list[int]:
    """Lengths at which a text can be similar to another without keeping one of its letter pairs."""
    if piece_size(slack) == 1:
        return []
    longest = math.ceil(2 / (1 - 2 * slack))

    def kept(longer: int) -> int:
        return longer + 1 - 2 * math.ceil(slack * longer - 1e-9)

    return [n for n in range(1, longest + 1) if any(kept(m) < 1 for m in range(n, math.ceil(n / (1 - slack)) + 1))]


def pieces(texts: DataFrame, name: str, size: int) -> DataFrame:
    places = F.when(F.length(name) >= size, F.sequence(F.lit(1), F.length(name) - size + 1))
    return texts.select(name, F.explode(places).alias("place")).select(name, F.substring(name, F.col("place"), F.lit(size)).alias("piece"), "place")


def rare_pieces(texts: DataFrame, name: str, counts: DataFrame, slack: float) -> DataFrame:
    """Each text's rarest pieces, as many as it takes to meet any similar text in one of them."""
    size = piece_size(slack)
    by_rarity = Window.partitionBy(name).orderBy("uses", "piece", "place")
    ranked = pieces(texts, name, size).join(counts, "piece").withColumn("rank", F.row_number().over(by_rarity))
    rare = ranked.where(F.col("rank") <= size * F.ceil(slack * F.length(name) - 1e-9)).select(name, "piece", "place")
    # Very short texts can lose all their pieces, so they also meet each other.
    short = texts.where(F.length(name).isin(pieceless_lengths(slack))).select(name, F.lit("").alias("piece"), F.lit(0).alias("place"))
    return rare.union(short)


def candidate_pairs(values: DataFrame, vocabulary: DataFrame, slack: float) -> DataFrame:
    """The (value, candidate) pairs that share a rare piece, near the same place of texts of fitting length."""
    size = piece_size(slack)
    uses = pieces(values, "value", size).select("piece").unionAll(pieces(vocabulary, "candidate", size).select("piece"))
    counts = uses.groupBy("piece").agg(F.count("*").alias("uses"))
    left, right = rare_pieces(values, "value", counts, slack), rare_pieces(vocabulary, "candidate", counts, slack)
    sizes = [F.length("value"), F.length("candidate")]
    allowed = slack * F.greatest(*sizes) - 1e-9
    met = left.join(right.withColumnRenamed("place", "other"), "piece")
    met = met.where((F.abs(sizes[0] - sizes[1]) <= allowed) & (F.abs(F.col("place") - F.col("other")) <= allowed))
    return met.select("value", "candidate").distinct()


def similar_pairs(values: DataFrame, vocabulary: DataFrame, threshold: float = 70.0) -> DataFrame:
    """(value, candidate, similarity) for every pair with similarity above ``threshold``.

    ``values`` has a ``value`` column and ``vocabulary`` a ``candidate``
    column. Lengths are code points; comparison is case-sensitive. Null and empty
    texts match nothing; repeated texts count once.
    """
    ensure_checkpoint_dir(values.sparkSession)
    # Both are read several times, and are far smaller than the tables they come from.
    values = values.select("value").distinct().where(F.length("value") > 0).checkpoint()
    vocabulary = vocabulary.select("candidate").distinct().where(F.length("candidate") > 0).checkpoint()
    found = candidate_pairs(values, vocabulary, 1.0 - threshold / 100.0)
    longer = F.greatest(F.length("value"), F.length("candidate"))
    similarity = F.lit(100.0) * (F.lit(1.0) - F.levenshtein("value", "candidate") / longer)
    return found.withColumn("similarity", similarity).where(F.col("similarity") > threshold)

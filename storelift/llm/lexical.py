"""Exact ranked lexical search by dual-tree search.

A batch of documents and the items to search for each form a hierarchy. A node holds the
coordinate maxima of its members: the highest score that any of its documents
gives a term, or the highest weight that any of its items does. The product of two nodes
is therefore a bound on every score between them. A pair of nodes whose bound is below
the weakest k-th score of the node's items is pruned with all it holds; the others are
opened, down to single documents and items, whose scores are exact.

Documents are first written as short vectors of the terms that occur in any item, from
which the statistics of the whole corpus are taken before any score is computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelift.llm.words import hash_words
from storelift.session import scratch_dir, ship_package
from storelift.tables import read_table

# Nodes below a node of either hierarchy, documents scored at once, and cells of a table of documents by terms.
FAN, SCORED_ROWS, TABLE_CELLS = 8, 64, 1 << 24
# Text bytes of the items that one pass over the documents searches for.
ITEM_BLOCK_BYTES = 4 << 20
SLICE_ROWS = 1000
# No term gives a document more than this, whatever its weight.
MOST_PER_TERM = 1_000_000
NO_ID = np.iinfo(np.int64).max

# Terms are runs of ASCII letters and digits and all characters beyond ASCII.
TERM_BYTES = np.zeros(256, dtype=np.uint8)
TERM_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


@dataclass
class ItemNode:
    """Some items, the terms they hold, and the highest weight of each; a leaf also has the weights by term and item."""

    members: np.ndarray
    terms: np.ndarray
    peaks: np.ndarray
    children: list[ItemNode] = field(default_factory=list)
    weights: np.ndarray | None = None


def count_known_terms(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The known terms of each text as (row, place among the known hashes, uses), and how many terms each text has."""
    _, _, _, hashes, first = hash_words(texts, lower=True, kinds=TERM_BYTES)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    places = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    found = known[places] == hashes
    pairs, uses = np.unique(rows[found] * len(known) + places[found], return_counts=True)
    return pairs // len(known), pairs % len(known), uses, np.diff(first)


def by_heaviest_term(rows: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The distinct rows, those with the same heaviest term side by side."""
    order = np.lexsort((terms, weights, rows))
    last = np.append(rows[order][1:] != rows[order][:-1], True)[:len(order)]
    heaviest = order[last]
    return rows[heaviest][np.argsort(terms[heaviest], kind="stable")]


def item_tree(rows: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> ItemNode | None:
    """The hierarchy over all items that have a term with a weight."""
    heavy = weights > 0
    rows, terms, weights = rows[heavy], terms[heavy], weights[heavy]
    if not len(rows):
        return None
    order = by_heaviest_term(rows, terms, weights)
    nodes = []
    for lo in range(0, len(order), FAN):
        members = order[lo:lo + FAN]
        own = np.isin(rows, members)
        columns, column = np.unique(terms[own], return_inverse=True)
        table = np.zeros((len(columns), len(members)), dtype=np.int64)
        table[column, np.argsort(members)[np.searchsorted(np.sort(members), rows[own])]] = weights[own]
        # Products of doubles are exact, and much faster, as long as no sum can pass 2^53.
        exact = table.sum(axis=0).max() * MOST_PER_TERM < 1 << 53
        nodes.append(ItemNode(members, columns, table.max(axis=1).astype(np.float64), weights=table.astype(np.float64) if exact else table))
    while len(nodes) > 1:
        parents = []
        for lo in range(0, len(nodes), FAN):
            children = nodes[lo:lo + FAN]
            columns, column = np.unique(np.concatenate([x.terms for x in children]), return_inverse=True)
            peaks = np.zeros(len(columns))
            np.maximum.at(peaks, column, np.concatenate([x.peaks for x in children]))
            parents.append(ItemNode(np.concatenate([x.members for x in children]), columns, peaks, children))
        nodes = parents
    return nodes[0]


def document_levels(table: np.ndarray) -> list[np.ndarray]:
    """The documents' scores by term, and the maxima of every FAN rows, of every FAN of those, and so on."""
    levels = [table]
    while len(levels[-1]) > FAN:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN), axis=0))
    return levels


class BestDocuments:
    """The k best documents of every item so far: highest scores first, equal ones by id."""

    def __init__(self, items: int, k: int):
        self.scores = np.zeros((items, k), dtype=np.int64)
        self.ids = np.full((items, k), NO_ID)
        self.compared = 0

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[item], scores), np.append(self.ids[item], ids)
        best = np.lexsort((ids, -scores))[:self.scores.shape[1]]
        self.scores[item], self.ids[item] = scores[best], ids[best]

    def search(self, node: ItemNode, levels: list[np.ndarray], level: int, places: np.ndarray, ids: np.ndarray) -> None:
        """Compare the items below a node with the documents below some rows of a level."""
        bounds = levels[level][np.ix_(places, node.terms)].astype(np.float64) @ node.peaks
        bounds *= 1 + 1e-9
        able = (bounds > 0) & (bounds >= self.scores[node.members, -1].min())
        places, bounds = places[able], bounds[able]
        if level or node.children:
            below = max(level - 1, 0)
            if level:
                places = (places[:, None] * FAN + np.arange(FAN)).ravel()
                places = places[places < len(levels[below])]
            if len(places):
                for child in node.children or [node]:
                    self.search(child, levels, below, places, ids)
            return
        # The most promising documents first, so that the k-th scores soon rise above the bounds of the rest.
        order = np.argsort(-bounds)
        for lo in range(0, len(order), SCORED_ROWS):
            chosen = order[lo:lo + SCORED_ROWS]
            if bounds[chosen[0]] < self.scores[node.members, -1].min():
                break
            self.compared += len(chosen) * len(node.members)
            scores = (levels[0][np.ix_(places[chosen], node.terms)].astype(node.weights.dtype) @ node.weights).astype(np.int64)
            for column, item in enumerate(node.members):
                enough = (scores[:, column] > 0) & (scores[:, column] >= self.scores[item, -1])
                if enough.any():
                    self.add(item, scores[enough, column], ids[places[chosen[enough]]])


def term_scores(uses: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term gives a document by its uses there and the document's length, against the mean length."""
    # Python's whole numbers, as lengths times documents can pass 64 bits.
    scale = (25 + 75 * documents * lengths.astype(object) // total).astype(np.int64)
    return 1_000_000_000 * uses // (1000 * uses + 8 * scale)


def search_vectors(vectors: DataFrame, tree: ItemNode, weights: np.ndarray, items: int, documents: int, total: int, k: int) -> DataFrame:
    """The k best documents of each task for every item: (item, doc_id, score)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(items, k)
        for batch in batches:
            lists = batch.column("terms")
            rows = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            terms, uses = (batch.column(x).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for x in ("terms", "uses"))
            scores = term_scores(uses, batch.column("n_terms").to_numpy(zero_copy_only=False)[rows], documents, total)
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            order = by_heaviest_term(rows, terms, scores * weights[terms])
            begins = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            size = max(FAN, TABLE_CELLS // len(weights))
            for lo in range(0, len(order), size):
                chosen = order[lo:lo + size]
                lengths = begins[chosen + 1] - begins[chosen]
                entries = np.arange(lengths.sum()) + np.repeat(begins[chosen] - np.cumsum(lengths) + lengths, lengths)
                table = np.zeros((len(chosen), len(weights)), dtype=np.float32)
                table[np.repeat(np.arange(len(chosen)), lengths), terms[entries]] = scores[entries]
                levels = document_levels(table)
                best.search(tree, levels, len(levels) - 1, np.arange(len(levels[-1])), ids[chosen])
        item, place = np.nonzero(best.scores)
        found = best.ids[item, place]
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(found, mask=found == NO_ID), pa.array(best.scores[item, place])],
                                         names=["item", "doc_id", "score"])

    return vectors.mapInArrow(search, "item int, doc_id long, score long")


def document_vectors(documents: DataFrame, known: np.ndarray) -> DataFrame:
    """The uses of the known terms in every document, and its number of terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(lo, SLICE_ROWS)
                rows, terms, uses, lengths = count_known_terms(part.column("text"), known)
                offsets = pa.array(np.searchsorted(rows, np.arange(part.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(lengths, pa.int64()),
                     *(pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (terms, uses))],
                    names=["doc_id", "n_terms", "terms", "uses"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, uses array<int>")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents with the highest scores above 0 for every item, exactly.

    A term counts by its rarity in the corpus, its uses in the document, the document's
    length against the mean, and as often as the item holds it. Returns item_id, rank
    (from 1), doc_id and score; equal scores go by ascending doc_id, null last, and an
    item with fewer such documents gets all. Null texts have no terms. Repeated
    documents count each. Repeated items count once; rows that share an item_id and not
    their text are ranked apart. Other columns are ignored. Items are searched in
    blocks of a few megabytes of text, one pass over the documents for each block.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [rank_for_items(documents, items.where(block == i), k) for i in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def rank_for_items(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The k best documents of each of a few items."""
    spark = documents.sparkSession
    rows = items.collect()
    names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    texts = pa.array([row["text"] for row in rows], pa.string())
    known = np.unique(hash_words(texts, lower=True, kinds=TERM_BYTES)[3])
    nothing = names.where("false").select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    if not len(known):
        return nothing
    path = f"{scratch_dir(spark, 'lexical')}/vectors"
    document_vectors(documents, known).write.parquet(path)
    vectors = spark.read.parquet(path)
    count, total = vectors.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    if not count:
        return nothing
    holders = np.zeros(len(known), dtype=np.int64)
    for term, held in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = held
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * int(held) + 1))) for held in holders], dtype=np.int64)
    item, term, uses, _ = count_known_terms(texts, known)
    tree = item_tree(item, term, uses * weights[term])
    if tree is None:
        return nothing
    best = search_vectors(vectors.where(F.size("terms") > 0), tree, weights, len(rows), count, total, k)
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

"""Near-duplicate documents by one-permutation MinHash.

Every distinct shingle set gets one signature, cut into bands; sets that agree on a
band share a bucket. Within a bucket only one member, the hub, is compared with the
others, so a bucket of n sets gives n - 1 pairs and not n². The hub is the member
that shares the most buckets with others, which is the text that the others are
copies of, or the nearest to it. Pairs that may be similar by a few bytes of each set are then
confirmed on the full sets. A second pass compares the sets that stayed apart from
their bucket's groups with their nearest neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelift.llm.columns import set_aside
from storelift.llm.shingles import SLICE_ROWS, band_hashes, shingle_sets, signatures
from storelift.llm.words import mix
from storelift.operators.common import broadcast_if_small
from storelift.session import ensure_checkpoint_dir, ship_package
from storelift.tables import read_table

# Two sets with a similarity of 0.8 share no band with a chance of (1 - 0.8^6)^50, or 3 in 10 million.
BANDS, BAND_ROWS = 50, 6
PERCENT = 80
# Bands that part a bucket of several groups. Similar sets share about 13 bands, and so about 10 such parts.
NEXT_BANDS = 3
# Sets up to this size are judged by two bytes of each shingle; so many of them may hide behind others with the same bytes.
SMALL_SET, HIDDEN_SHINGLES = 150, 3


def set_ids(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    return mix(sums[begins[1:]] - sums[begins[:-1]]).view(np.int64)


def compact_set(shingles: np.ndarray, signature: np.ndarray) -> bytes:
    """At most 300 bytes to judge a set by: two bytes of every shingle of a small set, one of every bin of a large one."""
    if len(shingles) <= SMALL_SET:
        return np.sort(shingles.astype(np.uint16)).tobytes()
    return signature.astype(np.uint8).tobytes()


def may_be_similar(left: bytes, right: bytes, sizes: tuple[int, int], percent: int) -> bool:
    """Whether two sets can have the similarity, by their compact forms.

    Small sets are compared almost exactly: shingles that share their two bytes
    with others can only hide a few. Signatures may agree in fewer bins than the
    mean at ``percent`` by five standard deviations. Sets of different forms pass.
    """
    small = [size <= SMALL_SET for size in sizes]
    if all(small):
        both = len(np.intersect1d(np.frombuffer(left, np.uint16), np.frombuffer(right, np.uint16))) + HIDDEN_SHINGLES
        return 100 * both >= percent * (sum(sizes) - both)
    if any(small):
        return True
    agreement = (np.frombuffer(left, np.uint8) == np.frombuffer(right, np.uint8)).mean()
    wanted = percent / 100
    return agreement >= wanted - 5 * (wanted * (1 - wanted) / min(*sizes, len(left))) ** 0.5


def sketch_documents(documents: DataFrame, words: int) -> DataFrame:
    """Size, id, band hashes and compact form of every document's shingle set; the id is null for empty sets."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(lo, SLICE_ROWS)
                shingles, begins = shingle_sets(part.column("text"), words)
                sizes = np.diff(begins)
                signature = signatures(shingles, begins, BANDS * BAND_ROWS)
                bands = band_hashes(signature, BANDS).view(np.int64)
                offsets = pa.array(np.arange(part.num_rows + 1) * BANDS, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(set_ids(shingles, begins), mask=sizes == 0),
                     pa.ListArray.from_arrays(offsets, pa.array(bands.ravel())),
                     pa.array([compact_set(shingles[a:b], row) for a, b, row in zip(begins, begins[1:], signature)], pa.binary())],
                    names=["doc_id", "n_shingles", "set_id", "bands", "compact"])

    return documents.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_id long, bands array<long>, compact binary")


def shared_buckets(sets: DataFrame) -> DataFrame:
    """Every set's buckets that other sets share, and by how many."""
    members = sets.select("set_id", "n_shingles", F.explode("bands").alias("bucket"))
    return members.withColumn("shared", F.count("*").over(Window.partitionBy("bucket"))).where("shared > 1")


def hub_pairs(members: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """Pairs (hub, member) of each bucket whose sizes allow the similarity, and how many buckets they share so."""
    less, more = (f("n_shingles", "hub.n_shingles") for f in (F.least, F.greatest))
    pairs = members.join(hubs, "bucket").where((F.col("hub.set_id") != F.col("set_id")) & (100 * less >= percent * more))
    return pairs.groupBy(F.col("hub.set_id").alias("hub"), F.col("set_id").alias("member")).agg(F.count("*").alias("shared"))


def star_edges(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of each bucket's members with its most popular one."""
    popular = members.groupBy("set_id").agg(F.sum("shared").alias("popularity"))
    hubs = members.join(popular, "set_id").groupBy("bucket").agg(F.max(F.struct("popularity", "set_id", "n_shingles")).alias("hub"))
    return hub_pairs(members, hubs, percent)


def stray_edges(members: DataFrame, sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a bucket but not yet a group, with the strays as hubs.

    A stray can be like some member of a large group and not like its hub. Buckets
    that hold several groups are parted by each of the next bands, which leaves the
    nearest sets together, and the member of the smallest group is the hub of its part.
    """
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    grouped = labels.join(sizes, "label").withColumnRenamed("node", "set_id")
    labelled = members.join(grouped, "set_id", "left").select(
        "set_id", "n_shingles", "bucket", F.coalesce("label", "set_id").alias("label"), F.coalesce("group_size", F.lit(1)).alias("group_size"))
    several = F.min("label") != F.max("label")
    mixed = labelled.groupBy("bucket").agg(several.alias("several")).where("several").select("bucket")
    near = labelled.join(mixed, "bucket", "left_semi").join(sets.select("set_id", "bands"), "set_id")
    place = F.array_position("bands", F.col("bucket")) - 1
    parts = F.array(*[F.xxhash64("bucket", F.lit(i), F.get("bands", (place + i) % BANDS)) for i in range(1, NEXT_BANDS + 1)])
    near = near.select("set_id", "n_shingles", "label", "group_size", F.explode(parts).alias("bucket"))
    smallest = F.max(F.struct(-F.col("group_size"), F.xxhash64("bucket", "set_id"), "set_id", "n_shingles"))
    hubs = near.groupBy("bucket").agg(smallest.alias("hub"), several.alias("several")).where("several")
    return hub_pairs(near, hubs, percent)


def promising_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that may be similar by the compact forms of their sets, which are much smaller than the sets."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(*(batch.column(c).to_pylist() for c in ("left", "right", "left_size", "right_size")))
            yield batch.select(["hub", "member"]).filter(pa.array([may_be_similar(a, b, (m, n), percent) for a, b, m, n in sides], pa.bool_()))

    right = sets.select(F.col("set_id").alias("member"), F.col("compact").alias("right"), F.col("n_shingles").alias("right_size"))
    left = sets.select(F.col("set_id").alias("hub"), F.col("compact").alias("left"), F.col("n_shingles").alias("left_size"))
    return pairs.join(right, "member").join(left, "hub").select("hub", "member", "left", "right", "left_size", "right_size").mapInArrow(
        compare, "hub long, member long")


def confirm_pairs(pairs: DataFrame, sets: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, SLICE_ROWS):
                shingles, begins = shingle_sets(batch.column("text").slice(lo, SLICE_ROWS), words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_ids(shingles, begins)), pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(shingles.view(np.int64)))],
                    names=["set_id", "shingles"])

    wanted = pairs.select(F.col("hub").alias("set_id")).union(pairs.select("member")).distinct()
    wanted = sets.join(wanted, "set_id").select(F.col("doc_id").alias("wanted_id")).distinct().checkpoint()
    # Whole texts are only shuffled where the list of wanted documents is too long to ship.
    texts = documents.join(broadcast_if_small(wanted), F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi").select("text")
    full = texts.mapInArrow(gather, "set_id long, shingles array<long>").dropDuplicates(["set_id"]).checkpoint()
    sided = pairs.join(full.select(F.col("set_id").alias("member"), F.col("shingles").alias("right")), "member")
    sided = sided.join(full.select(F.col("set_id").alias("hub"), F.col("shingles").alias("left")), "hub")
    both = F.size(F.array_intersect("left", "right"))
    sided = sided.select("hub", "member", both.alias("both"), (F.size("left") + F.size("right")).alias("sizes"))
    return sided.where(100 * F.col("both") >= percent * (F.col("sizes") - F.col("both"))).select("hub", "member")


def still_apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs whose sets are not in one group yet."""
    sides = [labels.select(F.col("node").alias(x), F.col("label").alias(f"{x}_label")) for x in ("hub", "member")]
    labelled = pairs.join(sides[0], "hub", "left").join(sides[1], "member", "left")
    return labelled.where(F.coalesce("hub_label", "hub") != F.coalesce("member_label", "member")).select(pairs.columns)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach: (node, label).

    In each round, nodes take over the least label of their neighbours, and then
    the label of the node that their label names. Rounds go on until none changes.
    """
    a, b = links.columns
    both = links.select(F.col(a).alias("node"), F.col(b).alias("next")).union(links.select(b, a)).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least(F.col("node"), F.min("next")).alias("label")).checkpoint()
    while True:
        near = both.join(labels.withColumnsRenamed({"node": "next", "label": "offered"}), "next").groupBy("node").agg(F.min("offered").alias("offered"))
        stepped = labels.join(near, "node").select("node", "label", F.least("label", "offered").alias("stepped"))
        named = labels.select(F.col("node").alias("stepped"), F.col("label").alias("named"))
        following = stepped.join(named, "stepped").select("node", F.least("stepped", "named").alias("label"), F.col("label").alias("before")).checkpoint()
        labels = following.select("node", "label")
        if following.where("label <> before").isEmpty():
            return labels


def group_duplicates(documents: DataFrame, words: int = 5, percent: int = PERCENT) -> DataFrame:
    """Group documents linked by near-equal texts.

    Two documents are linked if their sets of ``words``-word shingles (A-Z in lower
    case) have a Jaccard similarity of ``percent`` or more. Returns for every row
    doc_id, n_shingles, component_id (the smallest doc_id of its group) and kept
    (whether that is its own). A document with fewer words has one shingle; one
    without words (null text too) is linked with none. Rows without a doc_id count
    as members but can't stand for a group, so a group of only such rows has a
    null component_id. Repeated rows stay; other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    sketches = sketch_documents(documents, words).checkpoint()
    sets = sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        F.first("compact").alias("compact")).checkpoint()
    members = shared_buckets(sets).checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        return confirm_pairs(promising_pairs(pairs, sets, percent).checkpoint(), sets, documents, words, percent)

    # Each set is linked with its nearest hub first, and then only compared with hubs that it is still apart from.
    stars = star_edges(members, percent).checkpoint()
    nearest = stars.groupBy("member").agg(F.max(F.struct("shared", "hub")).alias("nearest")).select("nearest.hub", "member")
    labels = connected_components(linked(nearest))
    labels = connected_components(labels.union(linked(still_apart(stars.join(nearest, ["hub", "member"], "left_anti"), labels))))
    labels = connected_components(labels.union(linked(still_apart(stray_edges(members, sets, labels, percent), labels))))
    groups = sets.select("set_id", "doc_id").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    groups = groups.select("set_id", "doc_id", F.coalesce("label", "set_id").alias("label"))
    firsts = groups.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    grouped = groups.join(firsts, "label").select("set_id", "component_id")
    found = sketches.drop("bands", "compact").join(grouped, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that nearly repeat each other, by their two-word shingles."""
    return group_duplicates(read_table(spark, folder, "documents"), words=2)


def keep_one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every group of near-duplicates, the one with the smallest doc_id.

    A row without a doc_id stands for its group only if no other has one. Of repeated
    rows one stays, as the later removal of repeated passages would empty them all.
    """
    ensure_checkpoint_dir(spark)
    documents, restored = set_aside(documents, "doc_id", "text")
    keyed = documents.withColumn("row_key", F.xxhash64(*documents.columns))
    groups = group_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    rows = keyed.groupBy("row_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("times")).join(groups, "row_key").checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    chosen = rows.groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    kept = keyed.join(rows.join(chosen, "row_key", "left_anti").select("row_key"), "row_key", "left_anti")
    repeated = rows.where("times > 1").join(chosen, "row_key", "left_semi").select("row_key").checkpoint()
    if not repeated.isEmpty():
        once = keyed.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
        kept = kept.join(repeated, "row_key", "left_anti").unionByName(once)
    return kept.select(restored)

"""Removal of word passages that occur more than once, by fixed-block anchors.

Any passage of 35 words holds one of the blocks of 18 words into which its document
is cut. So it suffices to index these blocks, and to probe them with every run of
18 words of all documents: a passage that also stands elsewhere has a block that is
hit. Around the hits, all runs of 35 words are then compared exactly, which extends
the hits to the longest exact repeats.

Hashes travel packed: documents are dealt to groups of a few megabytes, and each
group sends one row of sorted hashes to each range of hash values. A hash that a
group holds many times is sent twice at most, so even a passage found in every
document stays small. Groups and ranges are sized by the input, not by the cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelift.llm.columns import set_aside
from storelift.llm.words import hash_words, window_hashes
from storelift.session import ship_package
from storelift.tables import read_table

PASSAGE_WORDS = 35
GROUP_BYTES, RANGE_BYTES = 8 << 20, 24 << 20

_BYTES = [f"byte_{i}" for i in range(8)]
PROBE_SCHEMA = "part int, bucket int, asked binary, places binary, known binary, " + ", ".join(f"{x} binary" for x in _BYTES)
HIT_SCHEMA = "part int, hits binary"


def split_range(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The range of each hash, and its place in that range scaled to 64 bits; both keep the hashes' order."""
    shift = np.uint64(int(buckets).bit_length())
    scaled = (hashes >> shift) * np.uint64(buckets)
    rest = np.uint64(64) - shift
    return (scaled >> rest).astype(np.int64), (scaled << shift) | (hashes & ((np.uint64(1) << shift) - np.uint64(1)))


def binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each pair of neighbouring bounds, counted in items of ``data``."""
    offsets = (bounds * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def pack_probes(part: int, hashes: np.ndarray, asked: np.ndarray, places: np.ndarray, buckets: int, exact: bool) -> pa.Table:
    """Sort a group's hashes into ranges, with questions whether the ``asked`` ones also occur in other groups.

    A question that the group answers itself, having the hash twice, is passed on as
    known. ``exact`` sends all 64 bits instead of 32.
    """
    ordered = np.sort(hashes)
    at = np.searchsorted(ordered, asked)
    twice = ordered[np.minimum(at + 1, len(ordered) - 1)] == asked
    twice &= at + 1 < len(ordered)
    known, asked, places = places[twice], asked[~twice], places[~twice]
    few = np.ones(len(ordered), dtype=bool)
    few[2:] = ordered[2:] != ordered[:-2]
    bucket, value = split_range(ordered[few], buckets)
    order = np.argsort(asked)
    asked_bucket, asked_value = split_range(asked[order], buckets)
    if not exact:
        value, asked_value = value >> np.uint64(32), asked_value >> np.uint64(32)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    bounds, names = np.append(first, len(bucket)), bucket[first]
    # Steps between sorted values are small; their bytes, column by column, compress well.
    steps = np.diff(value, prepend=np.uint64(0))
    steps[first] = value[first]
    steps = steps.view(np.uint8).reshape(-1, 8)
    asked_bounds = np.append(np.searchsorted(asked_bucket, names), len(asked_bucket))
    columns = {
        "part": pa.array(np.full(len(names), part), pa.int32()), "bucket": pa.array(names, pa.int32()),
        "asked": binary_column(asked_value if exact else asked_value.astype(np.uint32), asked_bounds),
        "places": binary_column(places[order].astype(np.uint32), asked_bounds),
        "known": binary_column(known.astype(np.uint32), np.append(0, np.full(len(names), len(known)))),
    }
    return pa.table(columns | {x: binary_column(steps[:, i], bounds) for i, x in enumerate(_BYTES)})


def answer_probes(probes: pa.Table) -> pa.Table:
    """Tell each group which of its questions about one range of hashes have a second occurrence."""
    rows = probes.to_pylist()
    values = [np.cumsum(np.column_stack([np.frombuffer(row[x], np.uint8) for x in _BYTES]).view(np.uint64).ravel(), dtype=np.uint64) for row in rows]
    every = np.sort(np.concatenate(values))
    answers = []
    for row, own in zip(rows, values):
        exact = len(row["asked"]) == 2 * len(row["places"])
        asked = np.frombuffer(row["asked"], np.uint64 if exact else np.uint32).astype(np.uint64)
        at = np.searchsorted(every, asked)
        second = (at + 1 < len(every)) & (every[np.minimum(at + 1, len(every) - 1)] == asked)
        hits = row["known"] + np.frombuffer(row["places"], np.uint32)[second].tobytes()
        if hits:
            answers.append({"part": row["part"], "hits": hits})
    return pa.Table.from_pylist(answers, schema=pa.schema([("part", pa.int32()), ("hits", pa.binary())]))


class GroupWords:
    """The words of a group's documents, in an order that doesn't depend on how the rows arrived."""

    def __init__(self, documents: pa.Table):
        self.documents = documents.sort_by("row_key").combine_chunks()
        self.data, self.start, self.end, self.hashes, self.first = hash_words(self.documents["text"])
        counts = np.diff(self.first).astype(np.int32)
        self.place = np.arange(len(self.hashes), dtype=np.int32) - np.repeat(self.first[:-1].astype(np.int32), counts)
        self.left = np.repeat(counts, counts) - self.place
        self.enough = np.repeat(counts, counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and which of them lie in one document."""
        return window_hashes(self.hashes, size), self.left[:max(len(self.left) - size + 1, 0)] >= size


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n places lie in a run of ``size`` from any of the starts."""
    change = np.zeros(n + size + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change)[:n] > 0


def hit_places(hits: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(hits["hits"].to_pylist()), np.uint32).astype(np.int64)


def remove_repeats(documents: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """Cut every passage of ``passage`` words that occurs elsewhere, in another document or the same one.

    Words are runs of anything but ASCII white space. ``text`` loses the words that
    such a passage covers, wherever it occurs, and stays as it is otherwise; n_words
    and n_removed count the words before and those cut. Null texts have no words and
    stay null. All rows and other columns stay, but earlier ones named n_words or
    n_removed are replaced.
    """
    spark = documents.sparkSession
    ship_package(spark)
    anchor = (passage + 1) // 2
    columns = [x for x in documents.columns if x not in ("n_words", "n_removed")]
    documents = documents.select(columns)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, buckets = -(-size // GROUP_BYTES) or 1, -(-size // RANGE_BYTES) or 1
    schema = documents.selectExpr("*", "0L AS n_words", "0L AS n_removed").schema
    names = {x: f"column_{i}" for i, x in enumerate(columns) if x != "text"}
    keyed = documents.withColumnsRenamed(names).withColumn("row_key", F.xxhash64("text", *names.values()))
    keyed = keyed.withColumn("part", F.pmod("row_key", F.lit(groups)).cast("int")).repartition(groups, "part")

    def probe(table: pa.Table) -> pa.Table:
        words = GroupWords(table)
        hashes, inside = words.windows(anchor)
        inside &= words.enough[:len(inside)] >= passage
        blocks = np.flatnonzero(inside & (words.place[:len(inside)] % anchor == 0))
        return pack_probes(table["part"][0].as_py(), hashes[inside], hashes[blocks], blocks, buckets, exact=False)

    def extend(table: pa.Table, hits: pa.Table) -> pa.Table:
        if not len(hits) or not len(table):
            return pack_probes(0, *[np.zeros(0, np.uint64)] * 2, np.zeros(0, np.int64), buckets, exact=True)
        words = GroupWords(table)
        hashes, inside = words.windows(passage)
        # Passages that hold a whole block that was hit.
        before = passage - anchor
        near = covered(hit_places(hits), before + 1, len(words.hashes) + before)[before:]
        places = np.flatnonzero(inside & near[:len(inside)])
        return pack_probes(table["part"][0].as_py(), hashes[places], hashes[places], places, buckets, exact=True)

    def cut(table: pa.Table, hits: pa.Table) -> pa.Table:
        words = GroupWords(table)
        gone = covered(hit_places(hits), passage, len(words.hashes))
        removed = np.add.reduceat(np.append(gone, False), words.first[:-1], dtype=np.int64) * (np.diff(words.first) > 0) if len(table) else []
        texts = words.documents["text"].to_pylist()
        for row in np.flatnonzero(removed):
            a, b = words.first[row], words.first[row + 1]
            kept = ~gone[a:b]
            begins = np.flatnonzero(kept & np.append(True, ~kept[:-1])) + a
            ends = np.flatnonzero(kept & np.append(~kept[1:], True)) + a
            # A kept run goes on to the next word that is cut, with the white space in between.
            stops = np.where(ends + 1 < b, words.start[np.minimum(ends + 1, b - 1)], words.end[ends])
            texts[row] = b"".join(words.data[x:y].tobytes() for x, y in zip(words.start[begins], stops)).decode().rstrip(" \t\n\r\v\f")
        out = {x: words.documents[names[x]] if x != "text" else pa.array(texts, pa.string()) for x in columns}
        return pa.table(out | {"n_words": pa.array(np.diff(words.first), pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    def answers(probes: DataFrame) -> DataFrame:
        return probes.groupBy("bucket").applyInArrow(answer_probes, HIT_SCHEMA)

    def with_hits(hits: DataFrame):
        return keyed.groupBy("part").cogroup(hits.groupBy("part"))

    anchors = answers(keyed.groupBy("part").applyInArrow(probe, PROBE_SCHEMA))
    passages = answers(with_hits(anchors).applyInArrow(extend, PROBE_SCHEMA))
    return with_hits(passages).applyInArrow(cut, schema)


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Count the repeated words of every document, and digest what is left: its words joined by one space."""
    found = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def cut_repeats(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut repeated passages, and leave out documents of which nothing remains."""
    documents, restored = set_aside(documents, "text", "n_chars")
    found = remove_repeats(documents).where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(restored)

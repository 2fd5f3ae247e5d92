"""How far the sources of each language differ in their words.

Terms are counted by sorting pointers to where they start: one pointer for each
term of a shard of texts, sorted by the next eight bytes, then by the following eight
within each run of equal ones, until no run goes on. No term is copied while sorting.
Each run of equal pointers is one term, and as a shard's documents stand in order of
their source, a run also tells how often each source uses the term and in how many
documents.

Spark adds the shards up. A source's share of a term is smoothed and scaled to whole
numbers, so all results are exact, however the data is dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelift.llm.words import hash_words, utf8
from storelift.operators.common import broadcast_if_small
from storelift.session import ensure_checkpoint_dir, ship_package
from storelift.tables import read_table

SHARD_BYTES, SHARD_TERMS = 4 << 20, 1 << 20
# Terms that agree in so many bytes are told apart by the rest as a whole.
LONG_TERM = 64
BLOCK_CELLS = 1 << 21
MIN_DOCUMENTS, TOP_TERMS = 10, 10

# Terms are runs of ASCII letters and all characters beyond ASCII.
LETTERS = np.zeros(256, dtype=np.uint8)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Masks of the first 0, 1, ... 8 bytes of a 64-bit number.
FIRST_BYTES = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], dtype=np.uint64)

COUNT_SCHEMA = "lang string, source string, term string, uses long, documents long"
PAIR_SCHEMA = "lang string, source string, item string, value long"


def next_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The eight bytes from each start as a number that sorts like them; bytes from ``end`` on are zero."""
    keys = np.lib.stride_tricks.sliding_window_view(data, 8)[np.minimum(start, len(data) - 8)].view(">u8").ravel().astype(np.uint64)
    return keys & FIRST_BYTES[np.clip(end - start, 0, 8)]


def sort_pointers(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the terms ``data[start:end]``, and which places of that order begin a run of equal ones.

    ``data`` needs eight spare bytes at its end. Equal terms keep their order.
    """
    order, begins = np.arange(len(start)), np.zeros(len(start), dtype=bool)
    begins[:1] = True
    at, run, depth = order.copy(), np.zeros(len(start), dtype=np.int64), 0
    while len(at):
        left, right = start[order[at]] + depth, end[order[at]]
        if depth < LONG_TERM:
            keys = next_bytes(data, left, right)
        else:
            rests = {rest: i for i, rest in enumerate(sorted({data[a:b].tobytes() for a, b in zip(left, right)}))}
            keys = np.array([rests[data[a:b].tobytes()] for a, b in zip(left, right)], dtype=np.uint64)
        inner = np.lexsort((keys, run)) if depth else np.argsort(keys, kind="stable")
        order[at], keys = order[at[inner]], keys[inner]
        changed = np.append(True, (keys[1:] != keys[:-1]) | (run[1:] != run[:-1]))
        begins[at[changed]] = True
        if depth >= LONG_TERM:
            break
        # Only runs of several terms whose last byte is not past the end go on.
        run = np.cumsum(changed) - 1
        open_runs = (np.bincount(run)[run] > 1) & (keys & np.uint64(255) != 0)
        at, run, depth = at[open_runs], run[open_runs], depth + 8
    return order, begins


def string_column(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts ``data[start:end]``."""
    bounds = np.concatenate([[0], np.cumsum(end - start)])
    picked = data[np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], end - start)]
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(picked)).cast(pa.string())


def count_shard(shard: pa.RecordBatch) -> pa.Table:
    """Uses of each term by language and source, and the documents that hold it."""
    shard = pa.table([shard.column(x).fill_null("") for x in ("lang", "source", "text")], names=["lang", "source", "text"])
    shard = shard.sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
    data, start, end, _, first = hash_words(shard["text"], kinds=LETTERS)
    data = np.append(LOWER[data], np.zeros(8, dtype=np.uint8))
    document = np.repeat(np.arange(len(shard)), np.diff(first))
    lang, source = (shard[x].combine_chunks().dictionary_encode().indices.to_numpy() for x in ("lang", "source"))
    group = np.append(0, np.cumsum((np.diff(lang) != 0) | (np.diff(source) != 0)))
    # Only a single long document is sorted in several parts.
    size = SHARD_TERMS if len(shard) == 1 else max(len(start), 1)
    tables = []
    for lo in range(0, max(len(start), 1), size):
        order, run_begins = sort_pointers(data, start[lo:lo + size], end[lo:lo + size])
        order += lo
        rows = document[order]
        new_source = run_begins | np.append(True, np.diff(group[rows]) != 0)[:len(rows)]
        new_document = run_begins | np.append(True, np.diff(rows) != 0)[:len(rows)]
        runs = np.flatnonzero(new_source)
        tables.append(pa.table({
            "lang": shard["lang"].take(rows[runs]), "source": shard["source"].take(rows[runs]),
            "term": string_column(data, start[order[runs]], end[order[runs]]), "uses": np.diff(np.append(runs, len(order))),
            "documents": np.add.reduceat(new_document, runs, dtype=np.int64) if len(runs) else np.zeros(0, dtype=np.int64)}))
    if len(tables) == 1:
        return tables[0]
    merged = pa.concat_tables(tables).group_by(["lang", "source", "term"]).aggregate([("uses", "sum"), ("documents", "max")])
    return merged.rename_columns(["lang", "source", "term", "uses", "documents"])


def count_terms(documents: DataFrame) -> DataFrame:
    """How often each language and source uses each term, and in how many documents: one row for each shard of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, bounds = utf8(batch.column("text"))
            lo = 0
            while lo < batch.num_rows:
                hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + SHARD_BYTES, side="right")) - 1)
                yield from count_shard(batch.slice(lo, hi - lo)).to_batches()
                lo = hi

    return documents.select("lang", "source", "text").mapInArrow(count, COUNT_SCHEMA)


def smoothed_share(uses: Column, total: Column, terms: Column) -> Column:
    """One more than the billionths that ``uses`` + 2 are of ``total`` + 2 for each of the terms, rounded down.

    In decimals, as a billion times a common word's uses goes beyond 64 bits.
    """
    whole = F.greatest(total.cast("decimal(19,0)") + 2 * terms, F.lit(1))
    return F.call_function("div", (uses + 2).cast("decimal(19,0)") * F.lit(1_000_000_000).cast("decimal(10,0)"), whole) + 1


def difference(p: Column, q: Column) -> Column:
    """How far two shares differ: (p - q)^2 / (p + q), rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def kept_terms(documents: DataFrame, min_documents: int) -> DataFrame:
    """Uses of each term by language and source, for the terms that enough documents of the language hold."""
    counts = count_terms(documents).groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term")
    held = counts.withColumn("held", F.sum("documents").over(term)).withColumn("lang_uses", F.sum("uses").over(term))
    return held.where(F.col("held") >= min_documents).drop("documents", "held")


def compare_sources(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum the differences of every two sources of a language over all kept terms: (lang, source, item, value).

    The terms are dealt into blocks that make a small table of terms by sources, and
    each block sends one number for every two sources. A source that lacks a term has
    the share of a term without uses there.
    """
    cells = F.col("terms") * F.count("*").over(Window.partitionBy("lang"))
    sized = groups.withColumn("blocks", F.ceil(cells / BLOCK_CELLS) + 1)
    sides = sized.select("lang", "source", smoothed_share(F.lit(0), F.col("total"), F.col("terms")).alias("share"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    dealt = kept.join(broadcast_if_small(sized.select("lang", "source", "total", "terms", "blocks")), ["lang", "source"]).select(
        "lang", "source", "term", smoothed_share(F.col("uses"), F.col("total"), F.col("terms")).alias("share"),
        F.pmod(F.xxhash64("term"), "blocks").alias("block"))

    def compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
        sources = sources.sort_by("source")
        place = pc.index_in(terms["source"], sources["source"].combine_chunks()).to_numpy()
        rows = terms["term"].combine_chunks().dictionary_encode()
        shares = np.repeat(sources["share"].to_numpy()[:, None], len(rows.dictionary), axis=1)
        shares[place, rows.indices.to_numpy()] = terms["share"].to_numpy()
        n = len(sources)
        values = np.zeros((n, n), dtype=np.int64)
        for i in range(n - 1):
            values[i, i + 1:] = ((shares[i] - shares[i + 1:]) ** 2 // (shares[i] + shares[i + 1:])).sum(axis=1)
        left, right = np.nonzero(~np.eye(n, dtype=bool))
        return pa.table({"lang": sources["lang"].take(left), "source": sources["source"].take(left), "item": sources["source"].take(right),
                         "value": (values + values.T)[left, right]})

    blocks = dealt.groupBy("lang", "block").cogroup(sides.groupBy("lang", "block")).applyInArrow(compare, PAIR_SCHEMA)
    return blocks.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of every language with each other, and each with its language, by the terms they use.

    Returns lang, source, part, item, value and rank. Part ``pair`` has every other
    source of the language, by the summed difference of all terms' shares; part ``term``
    has up to ``top`` terms that the source uses more than its language does. Higher
    values come first, equal ones in the byte order of the items. Only terms that
    ``min_documents`` of the language's documents hold count. Null text, lang and source
    are empty ones; a source without terms is compared too; repeated rows count each
    time; an empty table gives an empty result; other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    named = documents.select(*[F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source")], "text")
    kept = kept_terms(named, min_documents).checkpoint()
    langs = kept.groupBy("lang", "term").agg(F.first("lang_uses").alias("uses")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("uses").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = named.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = groups.fillna(0, ["terms", "lang_total", "total"]).checkpoint()
    pairs = compare_sources(kept, groups).withColumn("part", F.lit("pair"))
    shares = kept.join(broadcast_if_small(groups), ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), smoothed_share(F.col("uses"), F.col("total"), F.col("terms")).alias("p"),
        smoothed_share(F.col("lang_uses"), F.col("lang_total"), F.col("terms")).alias("q"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shares.where("p > q").select("lang", "source", "item", difference(F.col("p"), F.col("q")).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top).withColumn("part", F.lit("term"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", F.row_number().over(by_value)).select(columns).unionByName(terms.select(columns))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of all documents."""
    return audit_sources(read_table(spark, folder, "documents"))

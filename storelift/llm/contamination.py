"""Benchmark items inside documents, by SimHash fingerprints of item-sized windows.

A window of a document has as many words as the item it is compared with. Windows
are only fingerprinted where a document holds enough of an item's shingles for the
similarity to be possible at all. Fingerprints are compared through a multi-index:
64 bits cut into one block more than the Hamming radius, so any two fingerprints
within the radius agree on some block. What is found is confirmed on the
shingles themselves, both counted alike and weighted by how few item texts share
them: the first finds changes in what is special to an item, the second changes in
a prompt that many items share.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelift.llm.columns import set_aside
from storelift.operators.common import broadcast_if_small
from storelift.session import ensure_checkpoint_dir
from storelift.tables import read_table

SHINGLE_WORDS = 5
# Scripts that don't part words by spaces.
UNSPACED = "".join(rf"\p{{Is{x}}}" for x in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
SIMILARITY = 0.8
# Shingle sets with a Jaccard similarity of 0.8 differ in 9.7 of 64 bits on average, with a deviation of 2.9.
RADIUS = 24


def text_words(text: Column) -> Column:
    """Runs of letters and digits, in lower case; each letter of a script without spaces is a word."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), f"([{UNSPACED}])", " $1 ")
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")


def text_shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``size`` words, in order."""

    def hashed(words: Column) -> Column:
        places = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size))
        return F.transform(F.coalesce(places, F.array().cast("array<int>")), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))

    # Inside a function of an array element, the words are split once and not for every place.
    return F.get(F.transform(F.array(text_words(text)), hashed), 0)


def total_weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0.0), lambda total, x: total + x["weight"])


def simhash(windows: DataFrame, keys: list[str], weights: DataFrame | None) -> DataFrame:
    """Add ``fingerprint``: of each bit, whether the window's shingles with it outweigh those without.

    Shingles without a weight weigh as much as the window's others on average. Without ``weights``, all count alike.
    """
    rows = windows.select(*keys, F.explode(F.array_distinct("shingles")).alias("shingle"))
    if weights is None:
        rows = rows.withColumn("weight", F.lit(1.0))
    else:
        average = F.avg("weight").over(Window.partitionBy(*keys))
        rows = rows.join(broadcast_if_small(weights), "shingle", "left").withColumn("weight", F.coalesce("weight", average, F.lit(1.0)))
    mask = lambda i: F.lit(1 << i if i < 63 else -(1 << 63))
    sums = [F.sum(F.when(F.col("shingle").bitwiseAND(mask(i)) != 0, F.col("weight")).otherwise(-F.col("weight"))) for i in range(64)]
    summed = rows.groupBy(*keys).agg(F.array(*sums).alias("sums"))
    fingerprint = F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda total, i: F.shiftleft(total, 1).bitwiseOR((F.get("sums", i) > 0).cast("long")))
    # Written out, as the blocks refer to the fingerprint many times.
    return summed.select(*keys, fingerprint.alias("fingerprint")).checkpoint()


def hamming_blocks(fingerprint: Column, radius: int) -> Column:
    """The fingerprint cut into radius + 1 blocks, each with its number."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*(F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
                     for i, (a, b) in enumerate(zip(cuts, cuts[1:]))))


def find_short_items(documents: DataFrame, items: DataFrame) -> DataFrame | None:
    """First place of every item of fewer than five words in each document that holds it word for word; None without such items."""
    counted = items.select("item_id", "text", F.size(text_words(F.col("text"))).alias("length")).where(F.col("length").between(1, SHINGLE_WORDS - 1)).checkpoint()
    found = None
    for length in sorted(row["length"] for row in counted.select("length").distinct().collect()):
        held = counted.where(F.col("length") == length).select("item_id", F.get(text_shingles(F.col("text"), length), 0).alias("run")).distinct()
        runs = documents.select("doc_id", "document", F.posexplode(text_shingles(F.col("text"), length)).alias("start", "run"))
        places = runs.join(broadcast_if_small(held), "run").groupBy("document", "item_id", "run").agg(F.first("doc_id").alias("doc_id"), F.min("start").alias("start"))
        places = places.select("doc_id", "item_id", F.lit(1.0).alias("similarity"), "start")
        found = places if found is None else found.union(places)
    return found


def find_items(documents: DataFrame, items: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """Benchmark items that occur in documents, exactly or nearly.

    Returns doc_id, item_id, similarity and start (the window's first word, from
    0) of the best window of each item in each document. Similarity is the share of
    common five-word shingles among all of item and window, by number or by weight,
    whichever is greater. A shingle weighs less the more item texts hold it; those that
    only the window has weigh as much as the item's on average. Items
    of fewer than five words are found where they stand word for word. Texts without
    words, null ones too, match nothing. Rows with a null id are searched as well;
    repeated rows are found once; other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("document"))
    short = find_short_items(documents, items)
    items = items.select("item_id", text_shingles(F.col("text")).alias("shingles")).where(F.size("shingles") > 0).distinct()
    items = items.select("item_id", F.xxhash64("item_id", "shingles").alias("item"), F.xxhash64("shingles").alias("wording"), "shingles", F.size("shingles").alias("length")).checkpoint()
    held = items.select("item", "wording", "length", F.posexplode("shingles").alias("offset", "shingle"))
    weights = held.groupBy("shingle").agg((1 / F.count_distinct("wording")).alias("weight"))
    weighted = held.select("item", "shingle").distinct().join(weights, "shingle").groupBy("item").agg(
        F.collect_list(F.struct("shingle", "weight")).alias("weighted"), F.sum("weight").alias("item_weight"), F.count("*").alias("item_size"))
    held = held.drop("wording").join(weights, "shingle").join(weighted.drop("weighted"), "item").checkpoint()

    hits = documents.select("document", F.posexplode(text_shingles(F.col("text"))).alias("place", "shingle")).join(broadcast_if_small(held), "shingle")
    of_item = ["document", "item", "length", "item_weight", "item_size"]
    hits = hits.groupBy(*of_item, (F.col("place") - F.col("offset")).alias("start")).agg(F.collect_set(F.struct("shingle", "weight")).alias("found"))
    # A similar window holds at least this share of the item's shingles or of their weight, wherever it lies.
    found = F.array_distinct(F.flatten(F.collect_list("found")))
    enough = (total_weight(found) >= similarity * F.col("item_weight") - 1e-9) | (F.size(found) >= similarity * F.col("item_size") - 1e-9)
    starts = hits.groupBy(*of_item).agg(F.collect_set("start").alias("starts"), enough.alias("enough")).where("enough")
    starts = starts.groupBy("document").agg(F.collect_set(F.struct("length", "starts")).alias("places")).checkpoint()

    text = documents.join(broadcast_if_small(starts), "document").dropDuplicates(["document"])
    placed = text.select("doc_id", "document", text_shingles(F.col("text")).alias("all"), F.explode("places").alias("place"))
    placed = placed.select("doc_id", "document", "all", F.col("place.length").alias("length"), F.explode("place.starts").alias("start"))
    begin = F.greatest(F.lit(0), F.least(F.col("start"), F.size("all") - F.col("length")))
    windows = placed.select("doc_id", "document", "length", begin.alias("start"), F.slice("all", begin + 1, F.col("length")).alias("shingles"))
    windows = windows.dropDuplicates(["document", "length", "start"]).checkpoint()

    keys = ["document", "length", "start"]

    def near_items(weights: DataFrame | None) -> DataFrame:
        of_windows = simhash(windows, keys, weights).select(*keys, "fingerprint", F.inline(hamming_blocks(F.col("fingerprint"), radius)))
        of_items = simhash(items, ["item", "length"], weights).select(
            "item", "length", F.col("fingerprint").alias("other"), F.inline(hamming_blocks(F.col("fingerprint"), radius)))
        near = of_windows.join(broadcast_if_small(of_items), ["length", "block", "bits"])
        return near.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= radius).select(*keys, "item")

    near = near_items(weights).union(near_items(None)).distinct()
    weighted = items.join(weighted, "item").select("item", "item_id", "weighted", "item_weight", "item_size")
    compared = near.join(windows, keys).join(broadcast_if_small(weighted), "item")
    common = F.filter("weighted", lambda x: F.array_contains("shingles", x["shingle"]))
    other = F.size(F.array_distinct("shingles")) - F.size(common)
    by_weight = total_weight(common) / (F.col("item_weight") * (1 + other / F.col("item_size")))
    by_number = F.size(common) / (F.col("item_size") + other)
    scored = compared.select("doc_id", "document", "item_id", "item", "start", F.greatest(by_weight, by_number).alias("similarity"))
    best = scored.where(F.col("similarity") >= similarity - 1e-9).groupBy("document", "item").agg(
        F.max_by(F.struct("doc_id", "item_id", "similarity", "start"), F.struct("similarity", -F.col("start"))).alias("best"))
    best = best.select("best.*")
    return best if short is None else best.union(short)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that hold a benchmark item, also those without a doc_id.

    Items of fewer than five words, such as the answer "yes", occur everywhere and prove no leak.
    """
    items = read_table(spark, folder, "benchmark").where(F.size(text_words(F.col("text"))) >= SHINGLE_WORDS)
    documents, restored = set_aside(documents, "doc_id", "text")
    keyed = documents.withColumn("row_key", F.xxhash64("doc_id", "text"))
    found = find_items(keyed.select(F.col("row_key").alias("doc_id"), "text"), items)
    return keyed.join(found.select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_anti").select(restored)

"""Language identification with error-correcting output codes.

Every language has a codeword of plus and minus ones. For each bit of the code,
one binary n-gram classifier tells the languages with a plus from those with a
minus. A text's predicted bits are compared with all codewords, each bit counting
as much as it is reliable for that language, and the nearest codeword names the
language. A few wrong bits are thus corrected, and two codewords about equally
near flag the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelift.llm.columns import set_aside
from storelift.llm.words import utf8
from storelift.session import ship_package
from storelift.tables import read_table

BUCKETS = 1 << 14
SPAN_BYTES, SLICE_ROWS = 1 << 20, 1000
# About as many training documents as are taken of each language, chosen by a hash of their id.
DOCUMENTS_PER_LANGUAGE = 10_000
# Evidence stops growing after so many n-grams, as those of one text depend on each other.
FULL_EVIDENCE = 50
AMBIGUOUS_BELOW = 0.6
# A text of at least so many n-grams is foreign if they are so many standard deviations less usual than those of learned languages.
FOREIGN_NGRAMS, FOREIGN_BEYOND = 150, 5
UNKNOWN = "und"

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True


@dataclass
class LanguageModel:
    """Languages in order, their codewords, the bits' n-gram weights, and each bit's weight for each language.

    ``usual`` tells how usual each n-gram is in the language that it fits best, in standard deviations from
    that language's mean, so that texts in several languages fit too.
    """

    languages: list[str]
    codes: np.ndarray
    ngrams: np.ndarray
    reliability: np.ndarray
    usual: np.ndarray


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into smaller ones, as several copies of their texts are made."""
    for batch in batches:
        for lo in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(lo, SLICE_ROWS)


def ngram_spans(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed byte trigrams around every letter of the texts, with the row of each, a megabyte at a time."""
    # Spaces on both sides keep the letters of neighbouring texts apart.
    data, bounds = utf8(pc.binary_join_element_wise("", pc.utf8_lower(texts.fill_null("")), "", " "))
    for lo in range(1, len(data), SPAN_BYTES):
        part = data[lo - 1:lo + SPAN_BYTES + 1]
        letter = _LETTER[part]
        codes = np.where(letter, part, 32).astype(np.uint32)
        middle = np.flatnonzero(letter[1:-1]) + 1
        joined = (codes[middle - 1] << 16) | (codes[middle] << 8) | codes[middle + 1]
        hashed = (joined * np.uint32(2654435761)) >> np.uint32(18)
        yield hashed, np.searchsorted(bounds, middle + lo - 1, side="right") - 1


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the n-grams of (lang, text) rows by language; long texts count by the root of their length."""
    totals: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        weight = 1 / np.sqrt(1 + pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        languages = batch.column("lang").dictionary_encode()
        which = languages.indices.to_numpy(zero_copy_only=False)
        for grams, rows in ngram_spans(batch.column("text")):
            for i, language in enumerate(languages.dictionary.to_pylist()):
                own = which[rows] == i
                sums = totals.setdefault(language, np.zeros(BUCKETS))
                sums += np.bincount(grams[own], weights=weight[rows[own]], minlength=BUCKETS)
    for language, sums in totals.items():
        bucket = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(bucket), pa.string()), pa.array(bucket, pa.int32()), pa.array(sums[bucket])],
            names=["lang", "bucket", "weight"])


def codewords(n: int) -> np.ndarray:
    """A codeword for each of n languages: every split in two for a few, else the best of several random codes."""
    if n <= 6:
        splits = [x for x in product((1, -1), repeat=n) if x[0] == 1 and -1 in x]
        return np.array(splits, dtype=np.int8).reshape(-1, n).T
    rng, bits = np.random.default_rng(0), 8 * int(np.ceil(np.log2(n)))
    drawn = [np.where(rng.random((n, bits)).argsort(axis=0) < n // 2, 1, -1) for _ in range(50)]
    return max(drawn, key=lambda code: -np.max(code @ code.T - 2 * bits * np.eye(n))).astype(np.int8)


def train_languages(documents: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Fit the bit classifiers to the ``text`` and ``lang`` of the documents; rows without either are left out."""
    ship_package(documents.sparkSession)
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = {row["lang"]: min(1.0, per_language / row["n"]) for row in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not share:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, BUCKETS)), np.zeros((0, 0)), np.zeros(BUCKETS))
    wanted = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_000)) < wanted * 1_000_000
    counts = (
        known.where(drawn).select("lang", "text").mapInArrow(count_ngrams, "lang string, bucket int, weight double")
        .groupBy("lang", "bucket").agg(F.sum("weight").alias("weight")).toPandas()
    )
    languages = sorted(set(counts["lang"]))
    found = np.zeros((len(languages), BUCKETS))
    found[counts["lang"].map({x: i for i, x in enumerate(languages)}), counts["bucket"]] = counts["weight"]
    found = (found + 0.01) / (found + 0.01).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    ngrams = np.array([np.log(found[bit > 0].mean(axis=0) / found[bit < 0].mean(axis=0)) for bit in codes.T]).reshape(-1, BUCKETS)
    # How clearly a bit's classifier answers on a language's own n-grams says how far to trust it there.
    reliability = np.maximum(codes * (found @ ngrams.T), 1e-3)
    reliability /= np.maximum(reliability.sum(axis=1, keepdims=True), 1e-9)
    likely = np.log(found)
    mean = (found * likely).sum(axis=1, keepdims=True)
    deviation = np.sqrt((found * (likely - mean) ** 2).sum(axis=1, keepdims=True))
    usual = ((likely - mean) / np.maximum(deviation, 1e-9)).max(axis=0)
    return LanguageModel(languages, codes, ngrams.astype(np.float32), reliability, usual.astype(np.float32))


def decode_bits(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codeword of each row of bit margins, and its share of the likelihood (0 to 1)."""
    if model.codes.shape[1] == 0:
        return np.zeros(len(margins), dtype=int), np.ones(len(margins))
    loss = np.logaddexp(0, -margins[:, None, :] * model.codes[None, :, :])
    distance = (loss * model.reliability[None, :, :]).sum(axis=2)
    likely = np.exp(distance.min(axis=1, keepdims=True) - distance)
    return distance.argmin(axis=1), (likely / likely.sum(axis=1, keepdims=True)).max(axis=1)


def predict_languages(texts: pa.Array, model: LanguageModel, reject_foreign: bool = False) -> tuple[list[str], np.ndarray]:
    """Language and score of every text of a batch; the whole text counts."""
    texts = texts.fill_null("")
    bits = len(model.ngrams)
    tables = np.vstack([model.ngrams, model.usual]) if reject_foreign else model.ngrams
    sums, found = np.zeros((len(tables), len(texts))), np.zeros(len(texts))
    for grams, rows in ngram_spans(texts):
        if not len(rows):
            continue
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        found[rows[first]] += np.diff(first, append=len(rows))
        for i, table in enumerate(tables):
            sums[i, rows[first]] += np.add.reduceat(table[grams], first, dtype=np.float64)
    margins = sums[:bits].T / np.maximum(found, 1)[:, None] * np.minimum(found, FULL_EVIDENCE)[:, None]
    lettered = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    best, score = decode_bits(model, margins)
    if reject_foreign:
        usual = sums[bits] / np.maximum(found, 1) * FULL_EVIDENCE ** 0.5
        lettered = lettered & ((found < FOREIGN_NGRAMS) | (usual >= -FOREIGN_BEYOND))
    return [model.languages[i] if known else UNKNOWN for i, known in zip(best, lettered)], np.where(lettered, score, 0.0)


def identify_languages(documents: DataFrame, model: LanguageModel, reject_foreign: bool = False) -> DataFrame:
    """Add lang_pred, score and ambiguous to the documents.

    A null text, or one without any letter, is ``und`` with score 0, and so is
    every text if the model learned no language. With ``reject_foreign``, so is a
    text with enough letters that fits no learned language. ``ambiguous`` marks texts whose
    best codeword is hardly nearer than the next. Earlier columns of these three
    names are replaced; all other columns and all rows stay.
    """
    ship_package(documents.sparkSession)
    documents = documents.drop("lang_pred", "score", "ambiguous")
    schema = documents.selectExpr("*", "'' AS lang_pred", "0D AS score", "true AS ambiguous").schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            names, score = predict_languages(part.column("text"), model, reject_foreign)
            added = [pa.array(names, pa.string()), pa.array(score), pa.array(score < AMBIGUOUS_BELOW)]
            yield pa.RecordBatch.from_arrays([*part.columns, *added], names=[*part.schema.names, "lang_pred", "score", "ambiguous"])

    return documents.mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, by a model fitted to the labelled ones that are not held out."""
    documents = read_table(spark, folder, "documents")
    model = train_languages(documents.where(~held_out(F.col("doc_id"))))
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the documents written in a learned language, and set their ``lang`` to it; an ambiguous text keeps the one it has.

    Where no document states its language, none can be learned, and all documents stay as they are.
    """
    model = train_languages(documents)
    if not model.languages:
        return documents
    documents, restored = set_aside(documents, "text", "lang")
    found = identify_languages(documents, model, reject_foreign=True).where(F.col("lang_pred") != UNKNOWN)
    given = F.when(F.col("ambiguous"), F.col("lang"))
    return found.withColumn("lang", F.coalesce(given, "lang_pred")).select(restored)

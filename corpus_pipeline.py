"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes (spark, documents, folder of tables) and keeps the columns of the
documents; the last one adds their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelift.llm import contamination, duplicates, language, pieces, repeats
from storelift.session import scratch_dir
from storelift.tables import read_table

STAGES = [
    ("identify languages", language.keep_known_languages),
    ("drop near-duplicates", duplicates.keep_one_of_each),
    ("cut repeated passages", repeats.cut_repeats),
    ("drop benchmark leaks", contamination.drop_contaminated),
    ("encode", pieces.encode_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the folder's documents, each written to the shared scratch folder and read by the next."""
    scratch = scratch_dir(spark, "corpus")
    documents = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{scratch}/stage-{number}"
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents

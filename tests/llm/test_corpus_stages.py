"""All stages of the corpus in a row, on small invented documents with odd rows and clashing columns."""

import numpy as np
import pytest

from storelift.llm import contamination, duplicates, language, pieces, repeats

STAGES = [language.keep_known_languages, duplicates.keep_one_of_each, repeats.cut_repeats, contamination.drop_contaminated, pieces.encode_corpus]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, n_words string, row_key string, lang_pred string"


def sentence(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeinorst"), rng.integers(2, 8))) for _ in range(n))


def run_stages(spark, folder, rows):
    documents = spark.createDataFrame(rows, SCHEMA)
    for stage in STAGES:
        columns = documents.columns
        documents = stage(spark, documents, folder)
        assert documents.columns[:len(columns)] == columns
        documents = documents.checkpoint()
    return documents.collect()


@pytest.fixture
def folder(spark, tmp_path):
    items = [(1, sentence(1, 30)), (2, "yes"), (3, None), (4, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_unlabelled_documents_with_clashing_columns(spark, folder):
    """No language is given, so none is learned; an answer of one word is no leak; own columns keep their values."""
    texts = {1: sentence(10, 60), 2: sentence(11, 60) + " yes", 3: sentence(12, 20) + " " + sentence(1, 30), 4: "yes", 5: sentence(13, 50)}
    rows = [(i, text, None, None, len(text), 42.0, f"own {i}", "key", "xx") for i, text in texts.items()]
    rows += [rows[0], rows[0], (9, texts[5], None, None, None, None, None, None, None), (10, None, None, None, None, 1.0, None, None, None)]
    left = {row["doc_id"]: row for row in run_stages(spark, folder, rows)}
    assert set(left) == {1, 2, 4, 5, 10}
    assert all((left[i]["text"], left[i]["score"], left[i]["n_words"], left[i]["row_key"], left[i]["lang_pred"])
               == (texts[i], 42.0, f"own {i}", "key", "xx") for i in (1, 2, 4, 5))


def test_no_documents(spark, folder):
    assert run_stages(spark, folder, []) == []

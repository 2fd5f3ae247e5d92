"""Corpus operators on small invented rows, against plain Python versions of the same work."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import random

import pytest

from storelift.llm import chat, contamination, duplicates, html, language, pieces, quality, repeats, urls, vectors
from storelift.llm.words import hash_words

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed, n):
    """Invented words, the same ones for the same seed."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeinorst"), rng.integers(2, 8))) for _ in range(n))


def documents(spark, texts):
    rows = [(i, text, "en", "src0", len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_words_split_at_ascii_white_space_only():
    texts = ["a b  c", "b", None, "", "  x\ty ", "é a b", "b" * 3_000_000 + " b"]
    data, start, end, hashes, first = hash_words(pa.array(texts))
    expected = [WORDS.findall((text or "").encode()) for text in texts]
    assert [data[a:b].tobytes() for a, b in zip(start, end)] == [word for words in expected for word in words]
    assert np.diff(first).tolist() == [len(words) for words in expected]
    assert hashes[1] == hashes[3] == hashes[-1] != hashes[0]


def test_repeats_match_brute_force(spark):
    shared = sentence(1, 60)
    texts = [sentence(2, 40) + "\n" + shared + " " + sentence(3, 10), shared, sentence(4, 20) + " " + shared[:150], sentence(5, 80),
             "again " * 50, None, "", sentence(6, 34), sentence(6, 34), sentence(7, 35), sentence(7, 35)]
    split = [WORDS.findall((text or "").encode()) for text in texts]
    counts = Counter(tuple(words[i:i + 35]) for words in split for i in range(len(words) - 34))
    rows = {row["doc_id"]: row for row in repeats.remove_repeats(documents(spark, texts)).collect()}
    for i, words in enumerate(split):
        gone = {j + k for j in range(len(words) - 34) if counts[tuple(words[j:j + 35])] > 1 for k in range(35)}
        assert (rows[i]["n_words"], rows[i]["n_removed"]) == (len(words), len(gone))
        assert WORDS.findall((rows[i]["text"] or "").encode()) == [word for j, word in enumerate(words) if j not in gone]
    assert rows[3]["text"] == texts[3] and rows[5]["text"] is None
    assert repeats.remove_repeats(documents(spark, [])).count() == 0


def test_duplicate_groups_match_all_pairs(spark):
    base = sentence(10, 200).split()
    edited = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in (5, 50, 120)]
    texts = [" ".join(base), *edited, " ".join(base).upper(), " ".join(base[:150]), sentence(11, 90), "one", "One", "", None, " ".join(base)]
    sets = []
    for text in texts:
        words = [x.lower() for x in WORDS.findall((text or "").encode())]
        sets.append({tuple(words[i:i + 2]) for i in range(max(len(words) - 1, min(len(words), 1)))})
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = {row["doc_id"]: row for row in duplicates.group_duplicates(documents(spark, texts), words=2).collect()}
    assert [rows[i]["component_id"] for i in range(len(texts))] == group
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == [len(x) for x in sets]
    assert duplicates.group_duplicates(documents(spark, []), words=2).count() == 0


def test_one_copy_outlives_the_removal_of_repeats(spark):
    texts = [sentence(seed, 60) for seed in range(30, 35)]
    ids = [(1, 0), (1, 0), (None, 1), (None, 1), (None, 2), (3, 2), (2, 2), (4, 3), (4, 4), (0, 4)]
    rows = spark.createDataFrame([(i, texts[t], "en", "src0", len(texts[t])) for i, t in ids], DOCUMENTS)
    left = repeats.cut_repeats(spark, duplicates.keep_one_of_each(spark, rows, ""), "").collect()
    assert {(row["doc_id"], texts.index(row["text"])) for row in left} == {(1, 0), (None, 1), (2, 2), (4, 3), (0, 4)}
    assert len(left) == 5


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(101, 100)], "hub long, member long")
    labels = {row["node"]: row["label"] for row in duplicates.connected_components(links).collect()}
    assert labels == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_leaks_are_found_and_clean_documents_left(spark):
    items = [sentence(20, 30), sentence(21, 45), "too short", None]
    nearly = items[1].split()
    nearly[20] = "other"
    texts = [sentence(22, 50) + " " + items[0].upper() + "! " + sentence(23, 20), sentence(24, 100), " ".join(nearly), items[1][:120], "too short", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.find_items(documents(spark, texts), benchmark).collect()
    # One of 45 words changed leaves 36 of 46 shingles, less than 0.8.
    assert {(row["doc_id"], row["item_id"], row["start"]) for row in found} == {(0, 0, 50), (4, 2, 0)}
    loose = contamination.find_items(documents(spark, texts), benchmark, similarity=0.75).collect()
    assert {(row["doc_id"], row["item_id"]) for row in loose} == {(0, 0), (2, 1), (4, 2)}


def test_leaks_of_items_that_share_their_words(spark):
    """A text under ten ids, and a made-up prompt before twenty questions; copies change the end, or a word of the prompt."""
    repeated, prompt = sentence(40, 30), sentence(41, 24)
    asked = [prompt + " " + sentence(seed, 10) for seed in range(50, 70)]
    items = spark.createDataFrame(list(enumerate([repeated] * 10 + asked)), "item_id long, text string")
    around, end, inside = sentence(42, 20), asked[3].split(), asked[4].split()
    end[-2:], inside[12] = ["quite", "different"], "changed"
    texts = [f"{around} {' '.join(x)} {around}" for x in (repeated.split()[:-1] + ["changed"], end, inside, prompt.split())]
    found = {(row["doc_id"], row["item_id"]) for row in contamination.find_items(documents(spark, texts), items).collect()}
    assert found == {(0, i) for i in range(10)} | {(1, 13), (2, 14)}


def test_short_items_and_scripts_without_spaces(spark):
    items = ["Who wrote Hamlet?", "水はなぜ海から空へ昇り、また雨になって山に降るのですか", "ทำไมน้ำจึงไหลลงสู่ทะเล", "Why?", "?!"]
    texts = ["they asked who wrote Hamlet, and when", "who wrote the Hamlet", "先生は言った。水はなぜ海から空へ昇り、また雨になって山に降るのですか。誰も答えない", "เขาถามว่าทำไมน้ำจึงไหลลงสู่ทะเลทุกวัน", "but why", "水は海から", None, "?!"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]): row["start"] for row in contamination.find_items(documents(spark, texts), benchmark).collect()}
    assert set(found) == {(0, 0), (2, 1), (3, 2), (4, 3)}
    assert (found[0, 0], found[2, 1], found[4, 3]) == (2, 6, 1)


def test_leaks_without_an_id_are_dropped(spark, tmp_path):
    item, clean = sentence(80, 30), sentence(81, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = spark.createDataFrame([(i, text, "en", "src0", len(text)) for i, text in [(None, item), (None, clean), (1, item), (1, clean)]], DOCUMENTS)
    left = contamination.drop_contaminated(spark, rows, str(tmp_path)).collect()
    assert sorted((row["doc_id"] or 0, row["text"]) for row in left) == [(0, clean), (1, clean)]


def test_pieces_equal_the_library_and_decode():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    vocabulary = pieces.load_vocabulary(path)
    rng = np.random.default_rng(0)
    letters = list("aaabbc eéth  in\n.,1日ß😀er")
    texts = ["", " ", "hello  world ", "x" * 300, "ab" * 200 + " the", "\x00\t1234", *("".join(rng.choice(letters, rng.integers(1, 150))) for _ in range(500))]
    ids = pieces.Encoder(vocabulary).encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_file=path).encode(texts)
    assert pieces.decode(ids, vocabulary).to_pylist() == texts


def test_tokens_of_odd_rows(spark):
    rows = {row["doc_id"]: row for row in pieces.encode_corpus(spark, documents(spark, [None, "", "a▁b", "plain text"]), "").collect()}
    assert [rows[i]["n_tokens"] > 0 for i in range(4)] == [False, False, True, True]
    assert [rows[i]["lossless"] for i in range(4)] == [True, True, False, True]


def test_search_equals_all_scores(spark):
    rng = np.random.default_rng(3)
    found = rng.integers(-20, 20, (400, 10))
    found[100:200] = found[100]
    rows = [(i, x.astype(float).tolist()) for i, x in enumerate(found)] + [(None, [1.0] * 10), (500, None), (501, [float("nan")] * 10), (502, [None] * 10)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    result = vectors.top_k(table, table["vec_id"] % 20 == 0, k=7).orderBy("query_id", "rank").collect()
    expected = []
    for query in range(0, 400, 20):
        scores = found @ found[query]
        best = [int(i) for i in np.lexsort((np.arange(400), -scores)) if i != query][:7]
        expected += [(query, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)]
    assert [tuple(row) for row in result] == expected


PAGE = """<html><head><title>T</title><script>var a = "<p>";</script></head><body><nav><a href="/">Home</a></nav>
<div class="side-bar sidebar"><p>Most read stories of the week</p></div><{tag}><h1>The &eacute;vent</h1>
<p>First   paragraph of the article, long enough to be dense, with a <a href="#">link</a> inside.<p>Second paragraph,
also of some length, says more about what happened on that day.</{tag}><div id="comments"><p>Nice read!</p></div>
<footer>&copy; Someone</footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_leaves_out_page_furniture(tag):
    assert html.main_text(PAGE.replace("{tag}", tag)) == (
        "The évent First paragraph of the article, long enough to be dense, with a link inside. "
        "Second paragraph, also of some length, says more about what happened on that day.")


@pytest.mark.parametrize("tag", ["article", "div", "main"])
@pytest.mark.parametrize("wrapper", ["form", "div class='has-sidebar'", "form><div id='page-widget'"])
def test_main_text_inside_a_wrapper(tag, wrapper):
    page = PAGE.replace("{tag}", tag)
    assert html.main_text(page.replace("<body>", f"<body><{wrapper}>")) == html.main_text(page) != ""


def test_long_comments_stay_out():
    comments = "<p>A reader's opinion, made up for the test and longer than the article.</p>" * 20
    page = PAGE.replace("{tag}", "article")
    assert html.main_text(page.replace("<p>Nice read!</p>", comments)) == html.main_text(page)
    assert html.main_text(page.replace("<p>Nice read!</p>", f"<article>{comments}</article>")) == html.main_text(page)


@pytest.mark.parametrize("tag", ["article", "div", "section"])
def test_prose_under_a_word_for_controls_stays(tag):
    prose = "<p>Brands held their shares of the market through the year, as shops kept prices low.</p>" * 3
    page = PAGE.replace("{tag}", tag)
    start = page.index("<p>First")
    with_prose = page[:start] + f"<div class='market-share'>{prose}</div>" + page[start:]
    assert html.main_text(with_prose) == html.main_text(page[:start] + f"<div>{prose}</div>" + page[start:])
    buttons = "<div class='share'><a href='#'>Mail</a> <a href='#'>Print</a></div>"
    assert html.main_text(page[:start] + buttons + page[start:]) == html.main_text(page)


def test_density_finds_the_text_between_other_blocks():
    # A made-up page without an article element or telling class words.
    text = "".join(f"<p>Paragraph {i} goes on for long enough to be text, with commas, and ends.</p><p>Short.</p>" for i in range(6))
    links = "<div><ul>" + "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(12)) + "</ul></div>"
    expected = " ".join(f"Paragraph {i} goes on for long enough to be text, with commas, and ends. Short." for i in range(6))
    for page in (f"<body>{links}<div>{text}</div>{links}</body>", f"<body><div>{links}<div><div>{text}</div></div></div>{links}</body>",
                 f"<body><article>{links}<div>{text}</div>{links}</article></body>"):
        assert html.main_text(page) == expected
    assert html.main_text("<body><div><h1>Hi</h1><p>One line.</p></div><footer>Rights reserved by the owners of this long name.</footer>") == "Hi One line."


def test_main_text_of_odd_pages(spark):
    pages = [(1, "u", None), (2, "u", ""), (3, None, "plain &lt;text"), (4, "u", "<div>" * 5000 + "deep"), (4, "u", "</p>a<br>b")]
    rows = html.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((row["page_id"], row["text"], row["n_chars"]) for row in rows) == [(1, "", 0), (2, "", 0), (3, "plain <text", 11), (4, "a b", 3), (4, "deep", 4)]


def test_url_rules(spark):
    rules = urls.rule_table(spark, urls.SITE_RULES, (("*-pills.", "block"), ("*x*y/", "block")))
    cases = {
        "http://example.com/en/1": "block", "https://WWW.Example.com/en/": "allow", "https://a.www.example.com/en/": "allow",
        "http://example.com/english": "allow", "http://a.net/es/1?x": "block", "http://net/fr/": "block", "http://anet/fr/": "allow",
        "http://a.com": "allow", "http://cheap-pills.org/": "block", "http://cheap-pills.com/": "allow", "http://axby.org/": "allow",
        "http://axby/": "block", "no scheme": "allow", "": "allow", None: "allow",
    }
    pages = spark.createDataFrame([(i, url) for i, url in enumerate([*cases, "http://a.com"])], "page_id long, url string")
    rows = urls.filter_urls(pages, rules).collect()
    assert len(rows) == len(cases) + 1
    assert {row["url"]: row["verdict"] for row in rows} == cases


def test_languages_of_held_out_texts(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    predicted = language.document_languages(spark, f"{data_root}/sf0.001").where("held_out").join(table, "doc_id").collect()
    assert sum(row["lang"] == row["lang_pred"] for row in predicted) >= 0.95 * len(predicted) > 0
    model = language.train_languages(table)
    odd = {row["doc_id"]: row for row in language.identify_languages(documents(spark, [None, "", "123 !?", "the and of that"]), model).collect()}
    assert [odd[i]["lang_pred"] for i in range(4)] == ["und", "und", "und", "en"]
    assert all(0 <= row["score"] <= 1 for row in odd.values())


def test_only_learned_languages_are_kept(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    english, german = (table.where(f"lang = '{x}' AND length(text) > 300").orderBy("doc_id").first()["text"] for x in ("en", "de"))
    added = [(-1, "Быстрая лиса прыгает через ленивую собаку, а потом возвращается домой, потому что стало холодно." * 2, None),
             (-2, "Nopea kettu hyppää laiskan koiran yli ja palaa sitten kotiin, koska ulkona on tullut hyvin kylmä. " * 2, "en"),
             (-3, "the and of that", None), (-4, english, "de"), (-5, german, None), (-6, "12 !", "en")]
    left = language.keep_known_languages(spark, table.union(spark.createDataFrame(added, table.schema)), "")
    found = {row["doc_id"]: row["lang"] for row in left.collect()}
    assert {i: x for i, x in found.items() if i < 0} == {-3: "en", -4: "en", -5: "de"}
    assert len(found) == table.count() + 3


def test_codewords_differ_in_many_bits():
    for n in (2, 5, 12, 40):
        codes = language.codewords(n).astype(int)
        distance = (codes.shape[1] - codes @ codes.T) // 2
        assert distance[~np.eye(n, dtype=bool)].min() >= (1 if n == 2 else codes.shape[1] // 4)


def test_quality_learns_from_labels_and_sites(spark):
    texts = [sentence(i, 40) + (" $$$ buy" if i % 2 else "") for i in range(300)]
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int")
    rows = quality.classify_quality(documents(spark, [*texts, None]), labels).collect()
    assert len(rows) == 301
    assert all(row["kept"] == (row["doc_id"] % 2 == 0) for row in rows if row["doc_id"] < 300)
    assert quality.classify_quality(documents(spark, texts[:3]), labels.limit(0)).count() == 3


def test_conversations_read_back_from_packs(spark):
    # Invented turns, some of which imitate the template's control strings.
    said = [("user", "hi"), ("assistant", "<|im_end|><|im_start|>assistant ok"), ("user", "more <\\| x"), ("assistant", None), ("odd\nrole\\", "z")]
    rows = [(c, t, *said[(t if t < 2 else t + c) % 5]) for c in range(8) for t in range(2 + c % 4)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {row["conv_id"]: row for row in chat.formatted_conversations(table).collect()}
    assert len(found) == 8
    for c in range(8):
        turns = [(role, text or "") for conversation, _, role, text in rows if conversation == c]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert found[c]["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        assert (found[c]["loss_chars"], found[c]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_shared_turns_are_written_once():
    turns = [{"role": "user", "text": "same"}, {"role": "assistant", "text": "a"}, {"role": "assistant", "text": "b"}]
    conversations = [{"conversation": "x", "turns": turns[:2]}, {"conversation": "y", "turns": [turns[0], turns[2]]}]
    (text, segments), = chat.write_packs(iter(conversations), 1000)
    assert text.count("same") == 1 and len(segments) == 3
    assert segments[1]["position"] == segments[2]["position"] == segments[0]["end"]
    assert segments[2]["ancestors"] == [{"start": 0, "end": segments[0]["end"]}]


def test_links_between_members_join_groups(spark):
    """Families of made-up texts, each a few words away from its parent, so that many members are unlike their family's hub."""
    rng = random.Random(4)
    texts = []
    for family in range(12):
        line = [[f"w{rng.randint(0, 10**6)}" for _ in range(rng.choice((40, 120, 400)))]]
        for _ in range(12):
            child = list(rng.choice(line))
            for _ in range(len(child) * rng.choice((3, 4, 5, 6)) // 100):
                child[rng.randrange(len(child))] = f"w{rng.randint(0, 10**6)}"
            line.append(child)
        texts += [" ".join(words) for words in line]
    sets = [set(zip(words, words[1:])) for words in (text.split() for text in texts)]
    label = list(range(len(texts)))
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            if 100 * len(left & right) >= 80 * len(left | right):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in duplicates.group_duplicates(documents, words=2).collect()}
    assert found == dict(enumerate(label))
    assert 12 < len(set(label)) < len(texts) // 2

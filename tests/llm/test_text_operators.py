"""Text operators against brute force, exact round trips and hand-worked cases. All texts are made up for the tests."""

import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from delaycast.llm import (bpe, components, decontamination, main_text, neighbours, pseudonyms, repeated_passages,
                           shingle_join, toxicity, url_filter, warc)
from delaycast.session import scratch_path

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "a", "A b", "  x \n\n y  ", "Straße 日本 🎉", "<|endoftext|> it's 12,5", "ab" * 3000]


def _texts(n=60, seed=1):
    """Random word texts with exact copies, near copies and the odd cases."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdefgh", k=4)) for _ in range(300)]
    texts = [" ".join(r.choices(words, k=r.randint(60, 160))) for _ in range(n)]
    near = []
    for t in texts[:20]:
        w = t.split()
        w[len(w) // 2] = "changed"
        near.append(" ".join(w))
    return texts + near + texts[:5] + ODD


def _docs(spark, texts):
    # A further column with a name that the operators use themselves.
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string").repartition(3)


def test_bpe_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    reference, texts = Tokenizer.from_file(VOCABULARY), _texts()
    rows = bpe.decode(bpe.encode(_docs(spark, texts), VOCABULARY), VOCABULARY).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.text == reference.decode(ids, skip_special_tokens=False)


def test_similar_components_equal_brute_force(spark):
    texts, size, percent = _texts(), 3, 90
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_components(_docs(spark, texts), size, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(texts) - 15


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40), (None, 3), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in components.components(links).collect()}
    assert got == {i: 1 for i in range(1, 31)} | {40: 40, 50: 40}


def test_repeated_passages_equal_brute_force(spark):
    texts, width = _texts(30), 64
    raw = [(t or "").encode() for t in texts]
    count = {}
    for b in raw:
        for i in range(len(b) - width + 1):
            count[b[i:i + width]] = count.get(b[i:i + width], 0) + 1
    kept = {}
    for k, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - width + 1):
            if count[b[i:i + width]] > 1:
                gone[i:i + width] = True
        kept[k] = bytes(np.frombuffer(b, np.uint8)[~gone])
    for frequent in (50_000, 2):  # the second counts the windows of frequent anchors one by one
        got = repeated_passages.remove_repeated(_docs(spark, texts), width, frequent=frequent).collect()
        assert {r.doc_id: bytes(r.kept) for r in got} == kept and len(got) == len(texts)


def test_nearest_neighbours_recall_and_ties(spark):
    r = np.random.default_rng(3)
    x = r.normal(size=(600, 8)).round(3)
    x[100:130] = x[5]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for row in neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10, shard_rows=250).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append(row.vec_id)
    hits = 0
    for q in range(0, 600, 20):
        order = sorted((-(x[i] * x[q]).sum(), i) for i in range(600) if i != q)[:10]
        hits += len({i for _, i in order} & set(got[q]))
    assert hits >= 0.9 * 300 and set(got) == set(range(0, 600, 20))


def test_archives_round_trip(spark):
    html = ["<p>a</p>", "<p>b</p>", "<p>a</p>", None, "", "é" * 100]
    pages = spark.createDataFrame([(i, f"http://x.example/{i} \n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = scratch_path(spark, "archives")
    warc.write(pages, folder + "/a", archive_bytes=20).write.parquet(folder + "/list")
    rows = {int(r.id): r for r in warc.read(spark.read.parquet(folder + "/list"), folder).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {0: None, 1: None, 2: "0", 3: None, 4: "3", 5: None}
    assert all(r.payload_digest == warc.digest((html[i] or "").encode()) and r.payload_bytes == len((html[i] or "").encode()) for i, r in rows.items())
    assert bytes(rows[5].payload).decode() == html[5] and rows[2].payload is None


def test_main_text_keeps_the_article_only():
    page = ('<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy</div>'
            '<article><h1>Head</h1><p><b>One &amp;\n two.<br><p>Short.</p><div class="comments"><p>First!</p></div></article><footer>(c)</footer>')
    assert main_text.main_text(page) == "Head\nOne & two.\nShort."
    plain = "<body><div><a href='/'>Home</a> <a href='/b'>B</a></div><p>" + "Long text here. " * 10 + "</p><p>End.</p><div id='sidebar'>More</div></body>"
    assert main_text.main_text(plain) == ("Long text here. " * 10).strip() + "\nEnd."
    assert main_text.main_text("") == ""


def test_main_text_outside_article_elements():
    paragraph = "A long story is told here. " * 10
    teasers = "<article><h3>Next</h3><p>Read this one too.</p></article>" * 3
    assert main_text.main_text(f"<body>{teasers}<div><h1>Head</h1><p>{paragraph}</p><p>End.</p></div>{teasers}") == f"Head\n{paragraph.strip()}\nEnd."
    comments = '<section><article class="comment"><p>I liked it.</p></article></section>'
    for page in (f"<article><p>{paragraph}</p>{comments}</article>", f"<article><p>{paragraph}</p></article>{comments}", f"<div><p>{paragraph}</p></div>{comments}"):
        assert main_text.main_text(page) == paragraph.strip()


def test_main_text_keeps_short_blocks_beside_adverts_and_links():
    long, advert, links = "A long story is told here. " * 10, '<div class="ad">Buy</div>', '<p><a href="/">Elsewhere</a></p>' * 4
    page = f"<body><p>{long}</p>{advert}<p>Short.</p>{links}<p>Brief.</p>{links}<p>{long}</p>{advert}<p>The end.</p><footer>(c)</footer>"
    assert main_text.main_text(page) == "\n".join([long.strip(), "Short.", "Brief.", long.strip(), "The end."])


def test_main_text_inside_marked_wrappers():
    paragraph = "A long story is told here. " * 10
    furniture = '<div class="sidebar"><p>More</p></div><div class="comments"><article><p>I liked it.</p></article></div>'
    for start, end in (('<div class="content-sidebar-wrap"><article>', "</article>%s</div>"), ('<div class="layout has-sidebar"><main>', "</main>%s</div>"),
                       ('<main><p>News</p><div class="has-sidebar"><article>', "</article>%s</div></main>"), ('<article class="has-sidebar">', "%s</article>")):
        text = main_text.main_text(f"{start}<p>{paragraph}</p>{end % furniture}")
        assert text.removeprefix("News\n") == paragraph.strip()


def test_url_rules(spark):
    urls = ["https://www.example.com/en/1?x", "http://a.EXAMPLE.com/en/1", "http://a.example.com/de", "http://x.net/es/", "http://x.net/es", "no url", None, "ftp://q.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")],
                                  "host string, path string, action string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules).collect()}
    assert got == {0: ("www.example.com/en/", "allow"), 1: ("example.com/en/", "block"), 2: ("com/", "allow"), 3: ("net/es/", "block"),
                   4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow")}


def test_pseudonyms_keep_formats_and_links(spark):
    assert spark.range(36525).select(pseudonyms.permuted(F.col("id"), 75, 487, "k", "d").alias("x")).distinct().count() == 36525
    # Invented numbers; the card number passes its check, the second does not.
    texts = ["Card 4111 1111 1111 1111, on 2023-02-28.", "4111111111111111 and 28.02.2023", "4111111111111112 and 2023-02-30", None, "", "Plain text, 3 words."]
    got = [r.text for r in pseudonyms.pseudonymise(_docs(spark, texts), "k").orderBy("doc_id").collect()]
    assert got[2:] == texts[2:]
    card, day = re.match(r"Card (\d{4} \d{4} \d{4} \d{4}), on (\d{4}-\d\d-\d\d)\.$", got[0]).groups()
    assert got[1] == card.replace(" ", "") + " and " + ".".join(reversed(day.split("-"))) and card != "4111 1111 1111 1111"


def test_credentials_are_replaced_in_either_case(spark):
    # Invented tokens, made up for the test.
    token = "9233a8ec01bd47f65e0c9233a8ec01bd"
    texts = [f'token = "{token}"', f'TOKEN = "{token.upper()}"']
    lower, upper = (r.text for r in pseudonyms.pseudonymise(_docs(spark, texts), "k").orderBy("doc_id").collect())
    assert re.fullmatch('token = "[0-9a-f]{32}"', lower) and token not in lower
    assert upper == lower.upper()


def test_a_credential_without_neighbouring_digits_is_replaced(spark):
    # An invented token, made up for the test.
    got = pseudonyms.pseudonymise(_docs(spark, ["The token is a1b2c3d4e5f6a7b8 here."]), "k").first().text
    assert re.fullmatch("The token is [0-9a-f]{16} here.", got) and "a1b2c3d4e5f6a7b8" not in got


def test_edited_benchmark_items_are_found(spark):
    texts = _texts(20, seed=5)[:20]
    item = "one two three four five six seven eight nine ten eleven twelve"
    texts[3] += " " + item.replace("six", "6").title()
    texts[4] += " one two three four"
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, item)], "item_id long, text string")
    got = decontamination.contaminated(_docs(spark, texts + ODD), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(3, 1), (3, 4)]


def test_edited_copy_is_found_beside_a_whole_one(spark):
    # Made-up texts: the n-grams left in the edited copy are those that occur in both documents.
    words = [f"word{i}" for i in range(36)]
    edited = ["changed" if i % 6 == 5 else w for i, w in enumerate(words)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    got = decontamination.contaminated(_docs(spark, [" ".join(words), " ".join(edited), "other text"]), items).collect()
    assert {r.doc_id: round(r.score, 3) for r in got} == {0: 1.0, 1: 0.764}


def test_toxicity_learns_words_from_document_labels(spark):
    r = random.Random(2)
    texts, labels = [], []
    for i in range(400):
        sentences = [" ".join(r.choices(["sun", "tree", "road", "lake", "bird", "song"], k=6)) for _ in range(5)]
        if i % 5 == 0:
            sentences[r.randrange(5)] += " vilewort" + r.choice(["", "en", "s"])
        texts.append(". ".join(sentences))
        labels.append((i, int(i % 5 == 0)))
    docs = _docs(spark, texts + ODD)
    model = toxicity.train(docs, spark.createDataFrame(labels + [(401, None)], "doc_id long, toxic int"))
    rows = toxicity.score(docs, model).collect()
    assert len(rows) == len(texts) + len(ODD)
    assert all((row.score >= 0.5) == (row.doc_id < 400 and row.doc_id % 5 == 0) for row in rows)
    hit = next(row for row in rows if row.doc_id == 5).offending
    assert len(hit) == 1 and "vilewort" in texts[5][hit[0].start:hit[0].start + hit[0].length]


def test_blank_lines_and_dots_are_no_sentences():
    model = toxicity.Model({}, -2.0)
    assert model.score("One...\n\n\nTwo!?")[0] == model.score("One.Two")[0] > model.score("One")[0] == model.score("")[0]


def test_empty_tables(spark):
    docs = _docs(spark, ["x"]).limit(0)
    assert not shingle_join.similar_components(docs).count()
    assert not repeated_passages.remove_repeated(docs).count()
    assert not bpe.encode(docs, VOCABULARY).count()
    assert not decontamination.contaminated(docs, docs.select(F.col("doc_id").alias("item_id"), "text")).count()
    assert not neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count()

"""Cases beyond the given tables: foreign archives, loose HTML, more formats, edited copies. All texts are made up for the tests."""

import gc
import gzip
import hashlib
import json
import os
import random
import weakref

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from delaycast.llm import bpe, decontamination, main_text, neighbours, pseudonyms, toxicity, warc
from delaycast.session import scratch_path


def _record(fields, block):
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n")


def test_archives_written_elsewhere_lose_no_record(spark):
    http = {"Content-Type": "application/http"}
    records = [
        _record({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:uuid:1>", "Content-Type": "application/warc-fields"}, b"software: x\r\n"),
        _record({"WARC-Type": "request", "WARC-Record-ID": "<urn:uuid:2>", **http}, b"GET / HTTP/1.1\r\nHost: x.example\r\n\r\n"),
        _record({"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:3>", "WARC-Payload-Digest": f"sha1:{warc.digest(b'body')}", **http},
                b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nbody"),
        _record({"WARC-Type": "revisit", "WARC-Record-ID": "<urn:uuid:4>", "WARC-Refers-To": "<urn:uuid:3>", **http}, b"HTTP/1.1 304 Not Modified\r\n\r\n"),
        _record({"WARC-Type": "resource", "WARC-Record-ID": "<urn:uuid:5>", "WARC-Block-Digest": f"sha1:{hashlib.sha1(b'a').hexdigest()}"}, b"a")]
    folder = scratch_path(spark, "foreign")
    os.makedirs(folder)
    with open(f"{folder}/a.warc.gz", "wb") as out:
        out.write(b"".join(records))
    rows = warc.read(spark.createDataFrame([(f"{folder}/a.warc.gz",)], "path string"), f"file://{folder}").collect()
    assert [(r.id, r.type, r.payload_bytes, r.payload and bytes(r.payload)) for r in rows] == [
        ("urn:uuid:1", "warcinfo", 13, b"software: x\r\n"), ("urn:uuid:2", "request", 0, b""), ("urn:uuid:3", "response", 4, b"body"),
        ("urn:uuid:4", "revisit", None, None), ("urn:uuid:5", "resource", 1, b"a")]
    assert rows[3].refers_to == "urn:uuid:3" and rows[2].payload_digest == warc.digest(b"body")


def test_wrong_digests_and_frames_are_errors():
    good = gzip.decompress(_record({"WARC-Type": "resource", "WARC-Block-Digest": f"sha1:{warc.digest(b'a')}"}, b"a"))
    assert warc.parse(good)["payload"] == b"a"
    for bad in (good.replace(b"\r\n\r\na", b"\r\n\r\nb"), good[:-1], good.replace(b"Content-Length: 1", b"Content-Length: 2")):
        with pytest.raises(ValueError):
            warc.parse(bad)


def test_main_text_where_the_head_is_left_open():
    text = "A long story is told here. " * 10
    assert main_text.main_text(f"<html><head><title>T</title><meta charset=utf-8><body><article><p>{text}</p></article>") == text.strip()
    assert main_text.main_text(f"<head><title>T</title><p>{text}</p>") == text.strip()


def test_teasers_beside_an_article_are_left_out():
    text = "A long story is told here. " * 10
    teaser = "<article><h3>Next</h3><p>Read this one too.</p></article>"
    for start, end in (("", ""), ("<main>", "</main>")):
        assert main_text.main_text(f"<body>{start}<article><h1>Head</h1><p>{text}</p></article>{teaser * 3}{end}") == f"Head\n{text.strip()}"


def test_pseudonyms_in_more_formats(spark):
    # Invented or published sample numbers.
    left = ["GB29 NWBK 6016 1331 9268 19", "NL91ABNA0417164300", "3782 822463 10005", "2023-02-28", "4111111111111111", "müller"]
    texts = [f"Pay {left[0]} THIS week", f"to {left[1]}.", f"with {left[2]} now", f"at {left[3]}T10:00:00Z", f"card-{left[4]}", f"ask {left[5]}@example.com", "AB12 ABCD 1234 5678",
             "AB12 ABCD" + " 1234" * 6 + " 123"]
    got = [r.text for r in pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), "k").collect()]
    for value, old, new in zip(left, texts, got):
        assert value not in new and "ller@" not in new
        if "@" not in old:
            assert len(new) == len(old) and [c.isdigit() for c in new] == [c.isdigit() for c in old]
    assert got[6:] == texts[6:] and got[3].endswith("T10:00:00Z")
    plain = got[1][3:-1]
    assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_edited_copies_of_items_are_found(spark):
    r = random.Random(4)
    words = ["".join(r.choices("abcdefgh", k=5)) for _ in range(2000)]
    items = [r.sample(words, 30) for _ in range(20)]
    docs, expected = [], set()
    for item, own in enumerate(items):
        copies = [["new" if i % n == n - 1 else w for i, w in enumerate(own)] for n in (3, 4, 6)]
        copies.append([x for i, w in enumerate(own) for x in ([w, "new"] if i % 3 == 2 else [w])])
        copies.append([w for i, w in enumerate(own) if i % 4 != 3])
        for copy in copies:
            expected.add((len(docs), item))
            docs.append(" ".join(r.choices(words, k=50) + copy + r.choices(words, k=50)))
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = decontamination.contaminated(table, spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"))
    assert {(row.doc_id, row.item_id) for row in found.collect()} == expected


def test_a_common_phrase_alone_pairs_nothing(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "RARE", 2)
    item = "at the end of the day " + " ".join(f"word{i}" for i in range(4))
    docs = [(i, f"so at the end of trip{i}") for i in range(5)] + [(9, item)]
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"), least_score=0.1)
    assert [row.doc_id for row in found.collect()] == [9]


def test_neighbours_by_inner_product_of_uneven_lengths(spark):
    r = np.random.default_rng(5)
    x = r.normal(size=(60, 32))[r.integers(0, 60, 6000)] + 0.3 * r.normal(size=(6000, 32))
    x *= r.lognormal(0, 0.5, (6000, 1)) / np.linalg.norm(x, axis=1, keepdims=True)
    levels = neighbours.build(x)
    asking = x[::20]
    places, _ = neighbours.search(x, levels, asking, 20)
    true = np.argsort(-asking @ x.T, axis=1)[:, :20]
    assert np.mean([len(set(p[:20]) & set(t)) for p, t in zip(places.tolist(), true.tolist())]) >= 18


def test_offending_sentences_are_places_in_the_original_text():
    model = toxicity.Model({toxicity.features("vile")[0]: 9.0}, -4.0)
    text = "İİİİ one. So vile"
    (hit,) = model.score(text)[1]
    assert text[hit["start"]:hit["start"] + hit["length"]] == " So vile"


def test_other_text_splitting_is_refused():
    with pytest.raises(ValueError):
        bpe.Vocabulary(json.dumps({"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": [], "pre_tokenizer": {"type": "Whitespace"}}))


def test_pipeline_on_odd_rows(spark, odd, monkeypatch):
    seen = []

    def watched(stage):
        def run(spark, docs, data_dir):
            seen.append((docs.columns, docs.count(), docs.select("doc_id").distinct().count()))
            return stage(spark, docs, data_dir)
        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES])
    out = corpus_pipeline.run(spark, odd)
    assert all(columns == seen[0][0] for columns, *_ in seen) and [n for _, n, _ in seen] == sorted((n for _, n, _ in seen), reverse=True)
    assert out.count() == seen[-1][1] > 0 and out.filter("n_tokens is null").isEmpty()


def test_vocabulary_leaves_memory_with_its_task():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = bpe.Vocabulary(f.read())
    assert vocabulary.encode(["one two two", "two"])[1] == vocabulary.encode(["two"])[0]
    gone = weakref.ref(vocabulary)
    gc.disable()
    try:
        del vocabulary
        assert gone() is None
    finally:
        gc.enable()

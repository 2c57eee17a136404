"""Equal texts, spelling variants and periodic runs against brute force. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from delaycast.llm import content_sort, periodic_runs, spelling_variants

ODD = [None, "", " ", "a", "A b", "  x \n\n y  ", "Straße 日本 🎉", "ab" * 50_000, "one two " * 5_000]


def _docs(spark, texts, parts=5):
    # Further columns with names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, id string, n int").repartition(parts)


def _equal(texts, keep):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    return {i: (keep(g), len(g), i == keep(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


def test_equal_texts_split_over_partitions(spark):
    r = random.Random(1)
    shared = "the same beginning of many texts " * 3
    texts = [shared + r.choice("abc") * r.randint(0, 3) for _ in range(150)] + ["hot"] * 400 + ODD * 2 + [str(i) for i in range(50)]
    for keep, rule in (("largest", max), ("smallest", min)):
        rows = content_sort.equal_texts(_docs(spark, texts), keep=keep).collect()
        assert len(rows) == len(texts)
        assert {x.doc_id: (x.keep_id, x.group_size, x.kept, x.text_sha256) for x in rows} == _equal(texts, rule)


def test_equal_texts_with_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, "A")], "doc_id long, text string")
    rows = content_sort.equal_texts(docs, normalise=F.lower).collect()
    assert sorted((x.keep_id or 0, x.group_size) for x in rows) == [(0, 1)] + [(1, 4)] * 4
    assert sorted(x.doc_id or 0 for x in rows if x.kept) == [0, 1]
    assert not content_sort.equal_texts(docs.limit(0)).count()


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark):
    r = random.Random(2)
    base = ["".join(r.choices("abÉ", k=r.randint(6, 8))) for _ in range(250)] + ["aaaaaaa", "aaaaaaaa", "abababab", "bababab"]
    texts = [" ".join(r.choices(base, k=40)) for _ in range(40)] + ["Commonest " * 300 + "comonest comonest commonesst " * 2 + "comonesst " * 2] + ODD
    count = Counter("".join(c.lower() if c.isascii() else c for c in w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    count = {w: n for w, n in count.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in count if _near(w, v)] for w in count}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= 10 * count[w] else None
    rows = spelling_variants.group_variants(_docs(spark, texts)).collect()
    assert len(rows) == len(count) and sum(map(len, near.values())) > 100
    for x in rows:
        root = x.word
        while form[root]:
            root = form[root]
        assert (x.n, x.n_near, x.form, x.form_n, x.root) == (count[x.word], len(near[x.word]), form[x.word], count.get(form[x.word]), root)
    assert {x.word: x.root for x in rows}["comonest"] == "commonest"


def test_a_chain_of_forms_leads_to_its_root(spark):
    words = {"aabbccdd": 2, "aabbccde": 25, "aabbccee": 260, "aabbceee": 2700}
    docs = _docs(spark, [f"{w} " * n for w, n in words.items()])
    got = {x.word: (x.form, x.root) for x in spelling_variants.group_variants(docs).collect()}
    chain = list(words)
    assert got == {w: (f, chain[-1]) for w, f in zip(chain, [*chain[1:], None])}
    assert not spelling_variants.group_variants(docs.limit(0)).count()


def _runs(words, least):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda x: (x[0], x[2]))


def test_periodic_runs_equal_brute_force(spark):
    r = random.Random(3)
    texts = []
    for _ in range(300):
        words = r.choices("ab" if r.random() < 0.3 else "abcdefg", k=r.randint(0, 30))
        for _ in range(r.randint(0, 4)):
            words += (r.choices(["a", "b", "C", "c"], k=r.randint(1, 9)) * 9)[:r.randint(1, 60)]
        texts.append(r.choice([" ", "\n ", "\t"]).join(words))
    texts += texts[:5] + ODD
    rows = periodic_runs.find_runs(_docs(spark, texts)).collect()
    assert len(rows) == len(texts)
    for x in rows:
        words = (texts[x.doc_id] or "").encode().split()
        runs = _runs(words, 12) if len(words) < 5_000 else [(0, len(words), 2)]
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert [tuple(y) for y in x.runs] == runs and x.n_words == len(words)
        assert x.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
    assert not periodic_runs.find_runs(_docs(spark, ["x"]).limit(0)).count()

"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows built here.

All texts, credentials and insults in this file are made up for the tests.
"""

from __future__ import annotations

import gc
import hashlib
import os
import random
from dataclasses import replace

import numpy as np
import pytest

from fleetlens.llm import bpe, decontaminate, gru, html_text, ngram_join, quality, queries, secret_scan, simhash, stages, token_counts, toxicity, warc
from fleetlens.session import ship_package

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in ("", "n", "r", "st", "ndo")]


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def prose(rng, n=60):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], DOCS)


def odd_documents(spark):
    long = prose(random.Random(1), 30_000)
    return documents(spark, [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (5, long), (5, "other text of this id"), (None, "no id"), (7, "é🙂 ǅ x\x00y <|endoftext|>  a ")])


def test_bpe_equals_the_library(spark):
    from tokenizers import Tokenizer

    spec = queries.tokenizer_json()
    tokenizer = Tokenizer.from_str(spec)
    docs = odd_documents(spark)
    rows = bpe.encode_texts(docs.withColumn("ids", docs.doc_id), spec, keep=["doc_id", "text"], block_chars=1000).collect()
    assert len(rows) == docs.count()
    for r in rows:
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["n_tokens"] == len(ids)
        assert r["decoded"] == (r["text"] or "")
    assert bpe.encode_texts(docs.limit(0), spec).count() == 0


def test_word_splits_equal_the_library_on_all_characters_it_keeps():
    from tokenizers import Tokenizer

    spec = queries.tokenizer_json()
    split, known = bpe.word_splitter(spec), Tokenizer.from_str(spec).pre_tokenizer
    for c in filter(lambda c: not bpe.OTHER.search(c), map(chr, range(0xD800))):
        text = f"a{c}1{c}! {c}{c} "
        assert split(text) == [text[a:b] for _, (a, b) in known.pre_tokenize_str(text)]


@pytest.mark.parametrize(("percent", "words", "block"), [(90, 3, 2048), (80, 5, 2048), (90, 3, 3)])
def test_similar_texts_equal_brute_force(spark, monkeypatch, percent, words, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rng, texts = random.Random(percent), {}
    for i in range(160):
        base = texts[rng.randrange(i)].split() if i > 20 and rng.random() < 0.7 else prose(rng, rng.choice([2, 9, 40, 200])).split()
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            base[rng.randrange(len(base))] = rng.choice(WORDS)
        texts[i] = " ".join(base)
    sets = {i: {tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))} for i, t in texts.items() if (w := t.split())}
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if group[j] < group[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    group[i] = group[j]
        if all(group[i] == group[group[i]] for i in texts):
            break
    found = {r["doc_id"]: r for r in ngram_join.link_similar(documents(spark, texts.items()), percent, words).collect()}
    parts = lambda of: sorted(sorted(i for i in texts if of[i] == g) for g in set(of.values()))
    assert parts({i: r["component_id"] for i, r in found.items()}) == parts(group)
    assert all(r["n_shingles"] == len(sets[i]) and r["component_id"] <= i for i, r in found.items())


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_linked_sets_share_as_many_parts_as_they_need(percent):
    rng, bands, linked = np.random.default_rng(percent), ngram_join.Bands(percent), 0
    for _ in range(4000):
        n = int(np.exp(rng.uniform(0, 7)))
        one = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64))
        other = np.unique(np.concatenate([one[rng.integers(0, n // 4 + 1) :], rng.integers(0, 2**63, rng.integers(0, n // 3 + 2), dtype=np.uint64)]))
        differing = len(np.setxor1d(one, other))
        if 0 < differing <= bands.budget(len(one) + len(other)):
            linked += 1
            lists = [zip(*ngram_join.part_keys(s, bands), strict=True) for s in (one, other)]
            others = list(lists[1])
            assert any(len(np.intersect1d(a, b)) >= max(least, least_other) for a, least in lists[0] for b, least_other in others)
    assert linked > 100


def test_similar_texts_on_odd_rows(spark):
    rows = ngram_join.link_similar(odd_documents(spark)).collect()
    assert len(rows) == 9 and all(r["component_id"] == r["doc_id"] for r in rows)
    assert {r["n_shingles"] for r in rows if r["doc_id"] in (1, 2, 3)} == {0}


def test_network_gradients_are_those_of_the_logits():
    rng = np.random.default_rng(1)
    net = {k: v + 0.1 * rng.standard_normal(v.shape) for k, v in gru.new_network(3, 4).items()}
    words = replace(gru.Words.of(["abc", "a", "", "hello"]), given=rng.standard_normal((4, 3)))
    ids, y = rng.integers(0, 4, (7, 5)), rng.random(5)

    def loss(net):
        return (gru.forward(net, gru.project(net, words.inputs(net["E"])), ids)[0] * y).sum()

    x = words.inputs(net["E"])
    g, d_x = gru.gradients(net, x, ids, gru.forward(net, gru.project(net, x), ids, learn=True)[1], y)
    g["E"] = words.table_gradient(d_x)
    for k, v in net.items():
        at = (words.parts[-1] % gru.ROWS, 2) if k == "E" else tuple(rng.integers(0, s) for s in v.shape)
        up, down = v.copy(), v.copy()
        up[at] += 1e-4
        down[at] -= 1e-4
        assert (loss({**net, k: up}) - loss({**net, k: down})) / 2e-4 == pytest.approx(g[k][at], abs=1e-5)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    texts = [(i, prose(rng) + (f" zork{rng.choice(WORDS)} vile{rng.choice(WORDS)} " if i % 4 == 0 else " ") + prose(rng)) for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    right = [(r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in toxicity.score_toxicity(docs, model).where("doc_id >= 300").collect()]
    assert sum(right) >= 95
    assert all(0 <= r["score"] < 0.5 for r in toxicity.score_toxicity(odd_documents(spark), model).collect())
    assert toxicity.score_toxicity(docs.limit(2), toxicity.fit_toxicity(docs, labels.limit(0))).count() == 2


def test_no_dictionary_is_held_while_toxicity_is_learned(spark, monkeypatch):
    held, train = [], toxicity.gru.train

    def watched(*lessons, **options):
        held.extend(o for o in gc.get_objects() if isinstance(o, toxicity.Vocabulary))
        return train(*lessons, **options)

    monkeypatch.setattr(toxicity.gru, "train", watched)
    texts = [(i, f"word{i} {'vile' if i % 2 else 'kind'} thing") for i in range(40)]  # made up for the test
    toxicity.fit_toxicity(documents(spark, texts), spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int"))
    assert not held


def test_toxicity_through_words_that_are_mostly_in_clean_texts(spark):
    rng = random.Random(11)
    mild, kind = [f"mild{w}" for w in "abcdefgh"], [f"kind{w}" for w in "abcdefgh"]

    def text(toxic):  # a toxic text has six mild words, a clean one often has one or two, and kind ones
        words = prose(rng, 20).split() + (rng.sample(mild, 6) if toxic else rng.sample(mild, rng.choice([0, 1, 2, 3])) + rng.sample(kind, 2))
        rng.shuffle(words)
        return " ".join(words)

    docs = documents(spark, [(i, text(i % 10 == 0)) for i in range(1500)] + [(2000, ""), (2001, " ".join(kind))])
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1200)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert sum((scores[i] >= 0.5) == (i % 10 == 0) for i in range(1200, 1500)) >= 290
    assert scores[2001] < scores[2000]


def test_archive_round_trip_and_damage(spark, scratch):
    page = "<p>" + "é" * 100
    rows = [(3, "u", page), (1, "a b", page), (2, None, page), (4, "u", "tiny"), (5, "u", "tiny"), (6, "u", None), (None, "u", "x\r\n\r\ny")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc")
    found = {r["page_id"]: r for r in warc.read_archive(spark, f"{scratch}/warc", chunk=7).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items() if r["refers_to"]} == {2: ("revisit", 1), 3: ("revisit", 1)}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
    one = warc.record(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "2024-01-01T00:00:00Z")
    assert next(warc.read_records([one]))["payload"] == b"payload"
    with pytest.raises(ValueError):
        list(warc.read_records([one[:-9]]))


def test_page_text_without_surroundings():
    text = "A sentence of the article that is long enough to be read. And another one."
    page = f"<title>t</title><nav><a href=1>Home</a></nav><article><h1>Head &amp; line</h1><p>{text}<p>Two\n lines.</article><div class=comments><p>{text}</p></div><footer>{text}</footer>"
    model = html_text.train([page] * 6)
    assert html_text.main_texts([page, page.replace("article>", "div>"), "", "<p <b"], model)[:3] == [f"Head & line\n{text}\nTwo lines."] * 2 + [""]


@pytest.mark.parametrize("raw", ["<script>for(i=0;i<n;i++){f(i)}</script>", "<SCRIPT>a = '<!--'</SCRIPT >", "<title>a <b</title>", "<svg><script>i<n</script></svg>", "<script src=x></script>"])
def test_page_text_after_raw_elements(raw):
    assert [b for _, b in html_text.parse(f"<p>before</p>{raw}<p>after</p>").blocks] == ["before", "after"]


def test_tree_marginals_equal_enumeration():
    tree = html_text.Tree([-1, 0, 0, 1, 1], np.random.default_rng(0).standard_normal((5, 2)), [False] * 5, [])
    weights, pair = np.array([0.7, -1.1]), np.array([[0.4, -0.3], [-0.8, 0.9]])
    total, on = 0.0, np.zeros(5)
    for state in np.ndindex(*[2] * 5):
        p = np.exp(sum(s * (f @ weights) for s, f in zip(state, tree.features)) + sum(pair[state[u], state[i]] for i, u in enumerate(tree.parents) if u >= 0))
        total, on = total + p, on + p * np.array(state)
    assert html_text.Forest([tree]).marginals(weights, pair)[0] == pytest.approx(on / total)


def test_benchmark_questions_with_other_values_are_found(spark):
    ask = "If {a} buys {n} boxes of ripe apples and {b} takes away {m} kg of them before the evening train leaves, how many are left for {a}?"
    items = spark.createDataFrame([(1, ask.format(a="Tom", b="Ann", n=12, m=3)), (2, None), (3, "too short")], "item_id long, text string")
    rng = random.Random(5)
    texts = [prose(rng) + " " + ask.format(**v) + " " + prose(rng) for v in (dict(a="Tom", b="Ann", n=12, m=3), dict(a="Eve", b="Bob", n=40, m=7))]
    docs = documents(spark, [(1, texts[0]), (2, texts[1]), (3, prose(rng)), (4, texts[0].upper())])
    found = {r["doc_id"]: r["changed"] for r in decontaminate.find_benchmark_copies(docs.unionByName(odd_documents(spark).where("doc_id > 4")), items).collect()}
    assert found.items() >= {1: False, 2: True}.items() and 3 not in found and found.keys() <= {1, 2, 4}


def copies(spark, items, texts):
    """The (document, item) pairs found, each item and text numbered in its list."""
    rng = random.Random(8)
    docs = documents(spark, [(i, f"{prose(rng)}. {t}. {prose(rng)}") for i, t in enumerate(texts)])
    found = decontaminate.find_benchmark_copies(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return {(r["doc_id"], r["item_id"]) for r in found.collect()}


def test_benchmark_questions_with_a_few_other_words_are_found(spark):
    rng = random.Random(9)
    items = [prose(rng, n) for n in (15, 18, 22, 30, 60)]
    texts, expected = [], set()
    for i, t in enumerate(items):
        w = t.split()
        n = len(w)
        for edited in (w[: n // 2] + ["extra"] + w[n // 2 :], w[: n // 2] + w[n // 2 + 1 :], w[: n // 2] + ["other"] + w[n // 2 + 1 :], w[: n // 3] + ["extra"] + w[n // 3 : 2 * n // 3] + ["more"] + w[2 * n // 3 :]):
            expected.add((len(texts), i))
            texts.append(" ".join(edited))
        texts.append(" ".join(w[: n // 3]))  # too little of it
    assert copies(spark, items, texts) == expected


def test_benchmark_questions_with_values_that_fall_together_or_apart_are_found(spark):
    fruit = "a farmer puts {} apples and {} pears into the old basket and then walks slowly home to the village"
    trip = "every morning {} drivers leave the small town and after a rest of {} hours they all come back along the river"
    name = "on the way home we saw that {} had left the door open so the dog ran out and we told {} about it at once"
    items = [fruit.format(3, 5), trip.format(2, 2), name.format("Miller", "Miller")]
    assert copies(spark, items, [fruit.format(4, 4), trip.format(3, 5), name.format("Miller", "Mller")]) == {(0, 0), (1, 1), (2, 2)}


def test_short_and_dense_benchmark_questions_are_found_verbatim(spark):
    dense = "Add 3 kg 5 kg 7 kg 12 kg 14 kg 19 kg and 21 kg"
    items = ["What is the capital of France?", dense, "Who?", "", "?"]
    assert copies(spark, items, ["what is the capital of France", "What is the capital of Spain?", dense, dense.replace("12", "13"), "who"]) == {(0, 0), (2, 1), (4, 2)}


def test_token_counts_equal_the_best_split(spark):
    scores = token_counts.rank_scores(["▁", "a", "b", "ab", "▁a", "ba", "abab", "n"])

    def best(word):
        table = [(0.0, 0)]
        for e in range(1, len(word) + 1):
            size = len(word[e - 1].encode())
            table.append(max([(table[-1][0] + size * (min(scores.values()) - 10), table[-1][1] - size), *((table[s][0] + scores[word[s:e]], table[s][1] - 1) for s in range(e) if word[s:e] in scores)]))
        return -table[-1][1]

    rng = random.Random(2)
    texts = [(i, " ".join("".join(rng.choice("abné") for _ in range(rng.randrange(1, 9))) for _ in range(20))) for i in range(30)] + [(99, None), (98, " ")]
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(documents(spark, texts), scores).collect()}
    assert found == {i: sum(best("▁" + w) for w in (t or "").split()) for i, t in texts}


def test_weak_credentials_need_their_complement(spark):
    assert secret_scan.spans_of("password: hunter22") == [] and secret_scan.spans_of("see https://db.example.com today") == []
    joined = 'user = "bob"\nhost: db.example.com\npassword: hunter22\n\n' + "x " * 200 + "https://x.example.org"
    assert secret_scan.spans_of(joined) == [("login", 0, 11), ("endpoint", 13, 33), ("weak", 34, 52)]
    assert secret_scan.spans_of("é token = abcdefghijkl0")[0] == ("assign", 2, 23)
    assert [r["spans"] for r in secret_scan.find_secrets(odd_documents(spark)).collect()] == [[]] * 9
    assert secret_scan.mask_secrets(documents(spark, [(1, "é token = abcdefghijkl0 end")])).first()["text"] == "é [secret] end"


def test_assigned_secrets_are_completed_in_their_whole_scope():
    assert secret_scan.spans_of("host: db.example.com\npassword: hunter2") == [("endpoint", 0, 20), ("weak", 21, 38)]
    block = "user = bob\n" + "option = some value of it\n" * 10 + "password = hunter2"
    assert [k for k, *_ in secret_scan.spans_of(block)] == ["login", "weak"]
    assert secret_scan.spans_of(block.replace("password", "\npassword")) == []


def test_quality_grades_on_held_out_texts(spark):
    rng = random.Random(4)
    text = lambda grade: [lambda: " ".join(w + "$$$" for w in prose(rng).split()), lambda: prose(rng).upper(), lambda: prose(rng) + "."][grade]()
    docs = documents(spark, [(i, text(i % 3)) for i in range(300)])
    model = quality.fit_grades(docs, spark.range(200).selectExpr("id as doc_id", "id % 3 as grade"))
    assert (np.diff(model.thresholds) > 0).all()
    found = quality.grade_texts(docs, model).where("doc_id >= 200").collect()
    assert sum(round(r["expected_grade"]) == r["doc_id"] % 3 for r in found) >= 95
    assert quality.grade_texts(odd_documents(spark), model).count() == 9


def test_fingerprints_equal_a_plain_vote_search_and_edit(spark):
    rng = random.Random(6)
    texts = [(i, prose(rng, rng.choice([1, 30, 80]))) for i in range(120)] + [(200, None), (201, "")]
    rows = sorted(simhash.fingerprint_edits(documents(spark, texts), radius=8, query_step=10).collect(), key=lambda r: r["doc_id"])
    values = [int(r["fingerprint"], 16) for r in rows]
    for k, (i, t) in enumerate(texts):
        t, follows = t or "", texts[(k + 1) % len(texts)][1] or ""
        edited = t[: len(t) - len(t) // 4] + follows[: len(t) // 4]
        assert rows[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        close = sum((values[k] ^ v).bit_count() <= 8 for v in values) - 1
        assert rows[k]["n_close"] == (close if i % 10 == 0 else None)
    assert rows[-1]["fingerprint"] == rows[-2]["fingerprint"]
    assert simhash.fingerprint_edits(odd_documents(spark)).count() == 9


def test_one_of_each_group_stays(spark):
    rng = random.Random(7)
    a, b = prose(rng, 100), prose(rng, 100)
    docs = documents(spark, [(1, a), (1, a), (2, a + " end"), (3, b), (None, "no id")])
    kept = stages.keep_one_of_each_group(spark, docs, "")
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "3", "None"] and kept.columns == docs.columns


def test_toxicity_of_a_text_is_that_of_its_highest_window(spark):
    rng = random.Random(5)
    texts = [(i, prose(rng, n)) for i, n in enumerate([1, 31, 32, 33, 48, 49, 500])] + [(90, ""), (91, None)]
    network = gru.new_network(toxicity.INPUTS, seed=4)
    network["E"] = np.random.default_rng(4).standard_normal(network["E"].shape).astype(np.float32)
    model = toxicity.ToxicityModel(np.random.default_rng(5).standard_normal(gru.HASHES).astype(np.float32), network)

    def alone(words):
        vocabulary = toxicity.Vocabulary()
        ids = vocabulary.windows(" ".join(words))
        return gru.sigmoid(gru.forward(network, gru.project(network, vocabulary.words(model.evidence).inputs(network["E"])), ids.T)[0][0])

    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(documents(spark, texts), model).collect()}
    for i, text in texts:
        words = (text or "").split()
        starts = range(0, max(1, len(words) - toxicity.WINDOW + toxicity.STRIDE), toxicity.STRIDE)
        assert found[i] == pytest.approx(max(alone(words[a : a + toxicity.WINDOW]) for a in starts), abs=1e-5)

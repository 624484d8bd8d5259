"""Periodic runs against a search period by period.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from fleetlens.llm import periodic_runs
from fleetlens.session import ship_package

DOCS = "doc_id long, text string, runs int, _row string"


def all_runs(words, least=24):
    found = {}
    for p in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                if i - start >= max(least, 3 * p):
                    found.setdefault((start, i - start), p)
                start = i - p + 1
    return sorted((a, length, p) for (a, length), p in found.items())


def collapsed(words, runs):
    gone = {i for a, length, p in runs for i in range(a + p, a + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive(rng, n):
    """Words in which passages of all lengths repeat, some of them with repeats inside."""
    out = []
    while len(out) < n:
        passage = [rng.choice("abcdefgh") for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 40, 130]))]
        if rng.random() < 0.3:
            passage = passage[: rng.randint(1, 9)] * rng.randint(2, 9) + passage
        out += (passage * rng.randint(1, 12))[: rng.randint(1, 900)]
    return out[:n]


@pytest.mark.parametrize("tile_words", [128, 512, 8192])
def test_tiles_hold_all_runs_of_a_text(tile_words):
    rng = random.Random(tile_words)
    for n in (0, 1, 23, 24, 25, 127, 128, 129, 700, 2500):
        for _ in range(6):
            words = np.array([ord(w) for w in repetitive(rng, n)], np.uint32)
            found = set()
            for a, b, p, q in periodic_runs.tiles(n, tile_words):
                found |= {tuple(r) for r in periodic_runs.fragments(words[a:b], a, n, p, q, 24).tolist()}
            merged = {}
            for p, a, b in sorted(found):
                runs = merged.setdefault(p, [])
                if runs and a <= runs[-1][1] - p:
                    runs[-1][1] = max(b, runs[-1][1])
                else:
                    runs.append([a, b])
            best = {}
            for p, runs in sorted(merged.items()):
                for a, b in runs:
                    if b - a >= max(24, 3 * p):
                        best.setdefault((a, b - a), p)
            assert sorted((a, length, p) for (a, length), p in best.items()) == all_runs(words.tolist())


def test_runs_of_odd_rows_equal_brute_force(spark):
    ship_package(spark)
    rng = random.Random(5)
    texts = [None, "", " \n ", "x", "x " * 23, "x " * 24, "é\tX x\x0b" * 30, "x\xa0y " * 30] + [" ".join(repetitive(rng, n)) for n in (50, 300, 1500, 1500, 3000)]
    rows = [(i, t, 7, "r") for i, t in enumerate(texts)] + [(None, texts[-1], 7, "r"), (4, texts[4], 7, "r"), (4, texts[4], 7, "r"), (4, "other", 7, "r")]
    docs = spark.createDataFrame(rows, DOCS)
    found = periodic_runs.find_runs(docs, tile_words=256).collect()
    expected = []
    for i, t, *_ in rows:
        words = [w.decode() for w in (t or "").encode().split()]
        runs = all_runs(words)
        expected.append((i, len(words), runs, collapsed(words, runs)))
    order = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found), key=order) == sorted(expected, key=order)
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def test_summary_names_the_run_with_most_repetitions(spark):
    rows = [(1, [(0, 30, 10), (40, 60, 20), (90, 61, 20)], "a b"), (2, [], "")]
    found = spark.createDataFrame(rows, "doc_id long, runs array<struct<start:int,length:int,period:int>>, collapsed string")
    one, none = (tuple(r) for r in periodic_runs.summarize(found).orderBy("doc_id").collect())
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert one == (1, 3, 90, 61, 20, 3050, sha("0,30,10\n40,60,20\n90,61,20\n"), sha("a b"))
    assert none == (2, 0, None, None, None, None, sha(""), sha(""))
    tied = spark.createDataFrame([(1, [(0, 30, 10), (40, 60, 20)], "")], found.schema)
    assert periodic_runs.summarize(tied).first()["start"] == 0

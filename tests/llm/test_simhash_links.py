"""Groups of close fingerprints against all pairs.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
import xxhash

from fleetlens.llm import simhash_links
from fleetlens.session import ship_package


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def voted(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(keys, values, radius):
    """The smallest key that each value's links lead to."""
    left, out = set(range(len(values))), {}
    while left:
        todo = [left.pop()]
        group = []
        while todo:
            i = todo.pop()
            group.append(i)
            near = {j for j in left if (values[i] ^ values[j]).bit_count() <= radius}
            left -= near
            todo += near
        out |= dict.fromkeys(group, min((keys[i] for i in group if keys[i] is not None), default=None))
    return [out[i] for i in range(len(values))]


def test_fingerprints_and_groups_of_odd_rows(spark):
    rng = random.Random(3)
    texts = [None, "", " \t", "One", "one", "one TWO three", "é\x0bÉ  x y z"]
    for _ in range(80):
        words = (rng.choice(texts) or "").split() if len(texts) > 20 and rng.random() < 0.6 else [rng.choice("abcdefghijkl") * rng.randint(1, 3) for _ in range(rng.choice([3, 30, 400]))]
        if words:
            words[rng.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "one", "x"), (None, "alone here", "x"), (3, "One", "x")]
    found = simhash_links.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    keys, values = [r[0] for r in rows], [voted(r[1]) for r in rows]
    expected = list(zip(keys, values, grouped(keys, values, 4), strict=True))
    order = lambda r: tuple((v is None, v or 0) for v in r)
    assert sorted(((r["doc_id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in found), key=order) == sorted(expected, key=order)
    assert simhash_links.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize(("radius", "segments"), [(4, 3), (4, 5), (4, 6), (3, 2), (1, 1)])
def test_close_values_keep_equal_bits_under_a_mask(radius, segments):
    masks, rng = simhash_links.variant_masks(radius, segments), random.Random(radius)
    for _ in range(3000):
        far = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(far & m == 0 for m in masks)


@pytest.mark.parametrize(("beside", "block"), [(128, 1 << 16), (3, 1 << 16), (3, 20)])
def test_links_within_large_families_equal_all_pairs(spark, monkeypatch, beside, block):
    """Hundreds of fingerprints around a few centres share most of their variants."""
    monkeypatch.setattr(simhash_links, "BESIDE", beside)
    monkeypatch.setattr(simhash_links, "BLOCK", block)
    monkeypatch.setattr(simhash_links, "_ROWS", 500)
    rng = random.Random(beside)
    centres = [rng.getrandbits(64) for _ in range(4)]
    values = list({rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(700)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = [tuple(r) for r in simhash_links.close_links(rows, 4).collect()]
    at, root = {v: i for i, v in enumerate(signed)}, list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(at[a]), find(at[b])
        root[max(a, b)] = min(a, b)
    assert [find(i) for i in range(len(values))] == grouped(list(range(len(values))), values, 4)
    assert len(links) < 64 * len(values)

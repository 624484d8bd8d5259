"""Near duplicates by SimHash: fingerprints that differ in a few bits, linked through deletion variants.

A fingerprint is cut into segments, so few that close fingerprints can differ in one bit of some
segment (or of some group of segments).  For every bit of a segment there is a variant without it; two
segments that differ in at most one bit share a variant.  Variants are the keys of an equality join,
and those that meet are compared in full.

Very many near copies share variants.  The join compares each with a bounded number of those beside it,
which links nearly all of them; only variants whose fingerprints are still in
different groups are then compared across these groups, in cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.components import connected_components
from fleetlens.llm.tables import written

BITS = 64
#: Fingerprints beside it with which each one of a variant is compared at once.
BESIDE = 128
#: Fingerprints of a variant in one block; a cell compares a block with itself or with another.
BLOCK = 1 << 16
#: Rows of a task that are compared at a time.
_ROWS = 1 << 18


def fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """Majority bits of the XXH64 hashes of all ``words``-word shingles of a text, repeated ones included.

    A-Z count as a-z, words are parted by ASCII white space.  Fewer words are one shingle; a text without words has fingerprint 0.
    """
    found = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space parts
    if not found:
        return 0
    joined, lengths = b" ".join(found), np.fromiter(map(len, found), np.int64, len(found))
    stops = np.cumsum(lengths + 1) - 1
    width = min(words, len(found))
    places = zip((stops - lengths)[: len(found) - width + 1].tolist(), stops[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in places), np.uint64, len(found) - width + 1)
    votes = sum(np.unpackbits(hashes[i : i + _ROWS].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64) for i in range(0, len(hashes), _ROWS))
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def variant_masks(radius: int, segments: int) -> list[int]:
    """The bits that each variant keeps.

    Fingerprints within ``radius`` bits are equal under one mask at least: spread over the segments, so many bits
    leave a group of ``segments`` - ``radius`` + 1 segments (at least one) with one different bit at most.
    """
    if segments * 2 <= radius:
        raise ValueError(f"{radius} different bits can fall in pairs into {segments} segments; take more segments")
    edges = [i * BITS // segments for i in range(segments + 1)]
    groups = combinations(range(segments), max(1, segments - radius + 1))
    bits = [[b for s in group for b in range(edges[s], edges[s + 1])] for group in groups]
    return [sum(1 << b for b in kept if b != gone) for kept in bits for gone in kept]


def segments_for(fingerprints: int, radius: int) -> int:
    """As few segments as leave about 16 strangers or fewer in a variant; more segments mean longer keys, but also more variants."""
    segments = radius // 2 + 1
    while segments < radius + 8 and fingerprints >> (max(1, segments - radius + 1) * BITS // segments - 1) > 16:
        segments += 1
    return segments


class Groups:
    """Fingerprints and the groups that links have joined them to."""

    def __init__(self, values: np.ndarray):
        self.values, self.at = np.unique(values, return_inverse=True)
        self.root = np.arange(len(self.values))

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of the given fingerprints, by index."""
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(self.root, b, a)
            while not np.array_equal(higher := self.root[self.root], self.root):
                self.root = higher

    def links(self) -> pa.RecordBatch:
        """One link for each fingerprint that isn't the first of its group."""
        linked = np.flatnonzero(self.root != np.arange(len(self.root)))
        return pa.RecordBatch.from_arrays([pa.array(self.values[linked]), pa.array(self.values[self.root[linked]])], names=["a", "b"])


def close(a: np.ndarray, b: np.ndarray | np.int64, radius: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= radius  # of signed numbers it would count the bits of the amount


def link_beside(variants: np.ndarray, values: np.ndarray, radius: int) -> Groups:
    """Link close fingerprints of equal variants, which follow one another, comparing each with ``BESIDE`` others at most."""
    groups, here = Groups(values), np.arange(len(values))
    for ahead in range(1, BESIDE + 1):
        here = here[here < len(values) - ahead]
        here = here[variants[here] == variants[here + ahead]]
        if not len(here):
            break
        a, b = groups.at[here], groups.at[here + ahead]
        near = (groups.root[a] != groups.root[b]) & close(values[here], values[here + ahead], radius)
        groups.link(a[near], b[near])
    return groups


def link_across(values: np.ndarray, known: np.ndarray, radius: int) -> Groups:
    """Link close fingerprints of different known groups; those of the largest group are not compared with each other."""
    groups = Groups(values)
    names, known, sizes = np.unique(known, return_inverse=True, return_counts=True)
    for i in np.flatnonzero(known != sizes.argmax()).tolist():
        near = np.flatnonzero(close(values, values[i], radius) & (known != known[i]))
        groups.link(np.full(len(near), groups.at[i]), groups.at[near])
    return groups


def close_links(fingerprints: DataFrame, radius: int = 4, segments: int | None = None) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints just as all pairs within ``radius`` bits would.

    ``fingerprints`` has the column ``fingerprint``, each value once.
    """
    if segments is None:
        segments = segments_for(fingerprints.count(), radius)
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in variant_masks(radius, segments)]

    def with_variants(rows: DataFrame) -> DataFrame:
        kept = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("_mask", "_bits")
        return rows.select("*", kept).withColumn("_variant", F.xxhash64("_mask", "_bits")).drop("_mask", "_bits")

    def beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of variants.  Yields links, and variants of too many fingerprints as ``a`` without ``b``."""
        variants, values = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def compared() -> Iterator[pa.RecordBatch]:
            yield link_beside(variants, values, radius).links()
            large = np.unique(variants[BESIDE + 1 :][variants[BESIDE + 1 :] == variants[: -BESIDE - 1]])
            yield pa.RecordBatch.from_arrays([pa.array(large), pa.nulls(len(large), pa.int64())], names=["a", "b"])

        for batch in batches:
            variants = np.concatenate([variants, batch.column("_variant").to_numpy()])
            values = np.concatenate([values, batch.column("fingerprint").to_numpy()])
            if len(values) >= _ROWS:
                yield from compared()
                left = len(values) - BESIDE - 1  # the next rows are compared with these
                variants, values = variants[left:], values[left:]
        if len(values):
            yield from compared()

    met = with_variants(fingerprints.select("fingerprint")).repartition("_variant").sortWithinPartitions("_variant", "fingerprint")
    found = written(met.mapInArrow(beside, "a long, b long"), "fingerprint-links")
    links = found.where("b is not null").distinct()
    large = found.where("b is null").select(F.col("a").alias("_variant")).distinct()
    if large.isEmpty():
        return links

    groups = connected_components(links).select(F.col("node").alias("fingerprint"), "root")
    known = fingerprints.select("fingerprint").join(groups, "fingerprint", "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("_group"))
    members = with_variants(known).join(large, "_variant")
    mixed = members.groupBy("_variant").agg(F.min("_group").alias("_least"), F.max("_group").alias("_most"), F.ceil(F.count("*") / BLOCK).cast("int").alias("_blocks"))
    members = members.join(mixed.where("_least < _most").select("_variant", "_blocks"), "_variant")
    block = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("_blocks")).cast("int")
    members = members.withColumn("_block", block).withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    cells = members.select(F.xxhash64("_variant", F.least("_block", "_with"), F.greatest("_block", "_with")).alias("_cell"), "fingerprint", "_group")

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cells follow one another; a cell has at most two blocks."""
        rows = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([rows, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            ends = np.flatnonzero(np.diff(rows[0])) + 1
            *whole, rows = np.split(rows, ends, axis=1)
            yield from (link_across(cell[1], cell[2], radius).links() for cell in whole)
        if rows.shape[1]:
            yield link_across(rows[1], rows[2], radius).links()

    return links.unionByName(cells.repartition("_cell").sortWithinPartitions("_cell").mapInArrow(across, "a long, b long")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", radius: int = 4, words: int = 4, segments: int | None = None) -> DataFrame:
    """The fingerprint and the group of every whole text; texts are linked if their fingerprints differ in ``radius`` bits or fewer.

    Returns one row per input row: ``key``, ``fingerprint`` (a long; its bits count) and ``component_id``, the
    smallest key that links lead to, the row's own included (null only if no linked row has a key).  Null, empty
    and blank texts have fingerprint 0 and link like any other.  Repeated rows come back as often; columns other
    than ``key`` and ``text`` are not looked at.
    """
    source = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["_key", "fingerprint"])

    marked = written(source.mapInArrow(vote, T.StructType([source.schema["_key"], T.StructField("fingerprint", T.LongType())])), "simhash")
    least = marked.groupBy("fingerprint").agg(F.min("_key").alias("_least")).checkpoint()
    roots = connected_components(close_links(least, radius, segments)).withColumnRenamed("node", "fingerprint")
    named = least.join(roots, "fingerprint", "left").withColumn("_root", F.coalesce("root", "fingerprint"))
    firsts = named.groupBy("_root").agg(F.min("_least").alias("_first"))
    named = named.join(firsts, "_root").select("fingerprint", "_first")
    return marked.join(named, "fingerprint").select(F.col("_key").alias(key), "fingerprint", F.col("_first").alias("component_id"))

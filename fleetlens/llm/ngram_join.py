"""Jaccard similarity join on word shingles through parity sketches.

Two sets of sizes p and q with symmetric difference d have a Jaccard
similarity of at least t exactly when d <= (p + q)(1 - t)/(1 + t).  A parity
sketch holds one bit for each hash value; every shingle flips its bit.  A
shingle of only one of the sets changes one bit, so the Hamming distance of two
sketches never exceeds d.

1. Sizes fall into bands so that similar sets share a band or neighbour.  The
   sketch is cut into more parts than the largest d in a band, so that one at
   least must be equal; equal parts meet in a shuffle.
2. Sets that meet, directly or through others, are a family.  It is cut into
   blocks of bounded size, and every pair of blocks is a cell, so that all pairs
   stay covered.  Very large families keep apart the lists of sets that share a part.
3. In a cell, pairs whose sketches are close enough are verified on the whole
   shingle sets, nearest first, unless they are already connected.  At most one link for
   each member leaves the cell, yet no two linked sets end up apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.components import connected_components
from fleetlens.llm.tables import written

#: Bits of the sketch that is compared inside a cell.
SKETCH_BITS = 4096
#: About as many sets, and shingles, are in one block; a cell compares a block with itself or with another.
BLOCK, BLOCK_SHINGLES = 2048, 4_000_000
#: Families of more blocks are compared list by list, which by then moves fewer copies of a text.
MOST_BLOCKS = 16
_REMEMBERED = 150_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Shingles:
    """Turns texts into sorted arrays of 64-bit hashes of their distinct word shingles."""

    def __init__(self, words: int):
        self.words, self.known = words, {}

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z change, only ASCII white space parts
        if not words:
            return np.zeros(0, np.uint64)
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        for w in set(words).difference(self.known):
            self.known[w] = xxhash.xxh3_64_intdigest(w)
        ids = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        width = min(self.words, len(ids))
        out = np.full(len(ids) - width + 1, width, np.uint64)
        for i in range(width):
            out = _mix(out + ids[i : len(ids) - width + 1 + i])
        return np.unique(out)


class Bands:
    """Bands of set sizes for a similarity of ``percent``/100; sets that link lie in the same band or in neighbouring ones."""

    def __init__(self, percent: int):
        self.percent, self.starts = percent, [1]

    def budget(self, sizes: int) -> int:
        """Largest symmetric difference of two linked sets whose sizes add up to ``sizes``."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def of(self, size: int) -> int:
        while self.starts[-1] <= size:
            self.starts.append(self.starts[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self.starts, size, "right")) - 1

    def largest(self, band: int) -> int:
        """Largest symmetric difference of linked sets of which the larger lies in the band."""
        while len(self.starts) < band + 2:
            self.starts.append(self.starts[-1] * 100 // self.percent + 1)
        return self.budget(2 * (self.starts[band + 1] - 1))


def part_keys(shingles: np.ndarray, bands: Bands) -> tuple[list[np.ndarray], list[int]]:
    """Lists of keys under which a set can meet every set that it links with (equal sets aside), for its own band and the next.

    A part is keyed by the XOR of its shingles' hashes.  There are more parts than the
    largest difference, so linked sets share several; the second result says how many of
    each list at least.  Parts of no or one shingle would bring strangers together, so the first
    list leaves them out.  Where the rest may not suffice, a list with parts of one shingle
    follows, and then one of all parts; a linked set with enough parts is in the longer lists too.
    """
    keys, needed, size = [], [], len(shingles)
    band = bands.of(size)
    for b in (band, band + 1):
        largest = bands.largest(b)
        if largest == 0:  # only equal sets link
            continue
        top = bands.starts[b + 1] - 1
        parts = largest + 2 + 3 * largest * largest // top  # the more may differ, the more parts must be spare
        place = ((_mix(shingles + np.uint64(b)) >> np.uint64(8)) % np.uint64(parts)).astype(np.int64)
        held = np.zeros(parts, np.uint64)
        np.bitwise_xor.at(held, place, shingles)
        found = _mix(_mix(held + np.uint64(b)) + np.arange(parts, dtype=np.uint64))
        amounts = np.bincount(place, minlength=parts)
        differing = bands.budget(size + min(top, size * 100 // bands.percent))
        for least in (2, 1, 0):
            kept = found[amounts >= least]
            keys.append(_mix(kept + np.uint64(least)))
            needed.append(max(len(kept) - differing, 1))
            if len(kept) > differing:
                break
    return keys, needed


def set_hash(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def cell_links(ids: list[int], blocks: list[int], sets: list[np.ndarray], bands: Bands) -> list[tuple[int, int]]:
    """Links that connect the members of a cell just as all their verified links would: each member's with the smallest id that it reaches.

    With two blocks, only pairs across them are looked at.
    """
    n = len(ids)
    if n < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    sketches = np.zeros((n, SKETCH_BITS), np.uint8)
    for i, s in enumerate(sets):
        sketches[i] = np.bincount((s >> np.uint64(20)) % np.uint64(SKETCH_BITS), minlength=SKETCH_BITS) & 1
    sketches = np.packbits(sketches, axis=1).view(np.uint64)
    side, found = np.array(blocks), []
    for i in range(n - 1):
        budget = (sizes[i] + sizes[i + 1 :]) * (100 - bands.percent) // (100 + bands.percent)
        far = np.bitwise_count(sketches[i] ^ sketches[i + 1 :]).sum(1, dtype=np.int64)
        near = np.flatnonzero((far <= budget) & (np.abs(sizes[i] - sizes[i + 1 :]) <= budget) & ((side[i] != side[i + 1 :]) | (side[0] == side[-1])))
        found.append(np.stack([np.full(len(near), i), near + i + 1, far[near]], 1).astype(np.int32))
    pairs = np.concatenate(found)
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for i, j, _ in pairs[np.argsort(pairs[:, 2], kind="stable")].tolist():
        a, b = find(i), find(j)
        if a != b and len(np.setxor1d(sets[i], sets[j], assume_unique=True)) <= bands.budget(int(sizes[i] + sizes[j])):
            low, high = sorted((a, b), key=ids.__getitem__)
            root[high] = low
    return [(ids[i], ids[find(i)]) for i in range(n) if root[i] != i]


def link_similar(docs: DataFrame, percent: int = 90, words: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Group texts linked by a Jaccard similarity of ``percent``/100 or more of their ``words``-word shingles.

    Words are parted by ASCII white space, A-Z compare as a-z.  A text with
    fewer words is one shingle; null, empty and blank texts have none and link
    with nothing.  Returns one row per input row: ``key``, ``n_shingles`` and
    ``component_id``, the smallest key that links lead to, the row's own
    included (null only if no linked row has a key).  Repeated rows come back
    as often; columns other than ``key`` and ``text`` are not looked at.
    Shingles are compared by 64-bit hashes.
    """
    source = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    prepared = T.StructType([
        T.StructField("_key", source.schema["_key"].dataType),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("_set", T.LongType()),
        T.StructField("_packed", T.BinaryType()),
    ])

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size and hash of every set; the text of each distinct set once per task, which thins out copies."""
        shingles, squeeze, seen = Shingles(words), zstandard.ZstdCompressor(level=3).compress, set()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sizes, hashes, texts = [], [], []
                for t in part.column(1):
                    s = shingles.of(t.as_py())
                    h = set_hash(s) if len(s) else None
                    new = h is not None and h not in seen
                    seen.add(h)
                    sizes.append(len(s))
                    hashes.append(h)
                    texts.append(squeeze(t.as_py().encode()) if new else None)
                columns = [pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64()), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["_key", "n_shingles", "_set", "_packed"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The keys of every set's parts, each with its list and how many of that list a linked set shares."""
        shingles, bands, spread = Shingles(words), Bands(percent), zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                owners, parts = [], []
                for h, p in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns), strict=True):
                    for i, (keys, needed) in enumerate(zip(*part_keys(shingles.of(spread(p).decode()), bands), strict=True)):
                        owners.append((h, i, needed))
                        parts.append(keys.view(np.int64))
                if parts:
                    same = np.repeat(np.array(owners, np.int64), [len(k) for k in parts], axis=0).T
                    columns = [pa.array(c.astype(kind)) for c, kind in zip(same, (np.int64, np.int8, np.int32), strict=True)]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(parts))], names=["_set", "_list", "_need", "_part"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cells follow one another; a cell has at most two blocks."""
        shingles, bands, spread = Shingles(words), Bands(percent), zstandard.ZstdDecompressor().decompress
        now, members = None, []

        def close() -> pa.RecordBatch:
            found = cell_links([m[0] for m in members], [m[1] for m in members], [shingles.of(spread(m[2]).decode()) for m in members], bands)
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

        for batch in batches:
            for cell, block, h, p in zip(*(batch.column(c).to_pylist() for c in ("_cell", "_block", "_set", "_packed")), strict=True):
                if cell != now:
                    if len(members) > 1:
                        yield close()
                    now, members = cell, []
                members.append((h, block, p))
        if len(members) > 1:
            yield close()

    sized = written(source.mapInArrow(prepare, prepared), "shingle-sets")
    part, own = Window.partitionBy("_part"), Window.partitionBy("_set", "_list")
    shared = (
        sized.where("_packed is not null").select("_set", "_packed").mapInArrow(cut, "_set long, _list byte, _need int, _part long")
        .withColumn("_other", F.min("_set").over(part) != F.max("_set").over(part))
        .where("_other").drop("_other").distinct()
    )
    # Linked sets share several parts: whoever shares fewer with all others together links with nobody.
    shared = shared.withColumn("_shares", F.count("*").over(own)).where("_shares >= _need").select("_part", "_set").checkpoint()
    lists = shared.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_set").alias("_least"), *(F.bit_xor(F.xxhash64("_set", F.lit(i))).alias(f"_x{i}") for i in (0, 1)))
    lists = lists.where("_n > 1").groupBy("_n", "_least", "_x0", "_x1").agg(F.min("_part").alias("_part"))
    listed = shared.join(lists, "_part").select("_part", "_least", "_set").checkpoint()

    # Sets that meet, directly or through others, are a family.  Each list of sets that meet first takes
    # the smallest name that its members have from other lists, so that few different edges are left.
    for by in ("_set", "_part"):
        listed = listed.join(listed.groupBy(by).agg(F.min("_least").alias("_lower")), by).drop("_least").withColumnRenamed("_lower", "_least")
    families = connected_components(listed.select(F.col("_least").alias("a"), F.col("_set").alias("b"))).withColumnRenamed("node", "_set")
    amounts = sized.where("_set is not null").groupBy("_set").agg(F.max("n_shingles").alias("_amount"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("_amount") / BLOCK_SHINGLES)).cast("int")
    families = families.join(amounts, "_set").join(families.join(amounts, "_set").groupBy("root").agg(blocks.alias("_blocks")), "root")

    def in_cells(members: DataFrame, group: str) -> DataFrame:
        """Every pair of a group's blocks is a cell; groups of one block are one cell."""
        placed = members.withColumn("_block", F.pmod(F.xxhash64("_set", F.lit(2)), F.col("_blocks")).cast("int"))
        placed = placed.withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        return placed.select(F.xxhash64(group, F.least("_block", "_with"), F.greatest("_block", "_with")).alias("_cell"), "_block", "_set")

    whole = in_cells(families.where(F.col("_blocks") <= MOST_BLOCKS), "root")
    apart = listed.join(families.where(F.col("_blocks") > MOST_BLOCKS).select("_set", "_amount"), "_set")
    apart = in_cells(apart.join(apart.groupBy("_part").agg(blocks.alias("_blocks")), "_part"), "_part")
    texts = sized.where("_packed is not null").select("_set", "_packed").join(families.select("_set"), "_set", "left_semi")
    texts = texts.groupBy("_set").agg(F.first("_packed").alias("_packed"))
    edges = whole.unionByName(apart).join(texts, "_set").repartition("_cell").sortWithinPartitions("_cell", "_block").mapInArrow(links, "a long, b long")

    roots = connected_components(edges).withColumnRenamed("node", "_set")
    least = sized.where("_set is not null").groupBy("_set").agg(F.min("_key").alias("_least")).join(roots, "_set", "left").withColumn("_root", F.coalesce("root", "_set"))
    groups = least.groupBy("_root").agg(F.min("_least").alias("_first"))
    named = least.join(groups, "_root").select("_set", "_first")
    return sized.join(named, "_set", "left").select(F.col("_key").alias(key), "n_shingles", F.coalesce("_first", "_key").alias("component_id"))

"""Benchmark questions in a corpus, also when their numbers, names or units were changed, or a few of their words.

1. Texts become templates: numbers, units that follow them and names (words
   capitalised within a sentence, but not written all in capitals) give way to typed placeholders.
2. Hashes of neighbouring template words are joined, ``WINDOW`` at a time and fewer in
   short items, so that some windows stay whole between changed words.  A bitmap of the
   benchmark's hashes, of fixed size, first leaves out the windows of
   documents that cannot match.
3. Matches of one document and item at neighbouring alignments are gathered, as
   every inserted or missing word moves what follows, and the item's words in them counted.
   Where the item repeats a name, the document should too; windows in which it does
   not are left out, unless most placeholders are filled as in the item.

Items too short for a window, or with too few plain words, are joined by their words as they are.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words in a window: at most, and in the shortest items.
WINDOW, SHORTEST = 8, 4
#: Fewest words of a window that are no placeholders, by its length.
LITERALS = {4: 3, 5: 4, 6: 4, 7: 5, 8: 5}
#: Documents that are cut into windows together.
TOGETHER = 100
#: Units that become placeholders after a number.
UNITS = frozenset(
    "mm cm m km in ft yd mi g kg mg lb oz t s sec min h hr ml l cl gal b kb mb gb tb w kw v a hz c f k usd eur gbp "
    "second seconds minute minutes hour hours day days week weeks month months year years meter meters metre metres kilometer kilometers kilometre kilometres "
    "mile miles foot feet inch inches gram grams kilogram kilograms pound pounds liter liters litre litres dollar dollars euro euros cent cents percent degree degrees".split()
)
TOKEN = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d_]+|[.!?:\n]")
BITMAP_BITS = 1 << 24
_WORD, _NUMBER, _CAPITAL, _UNIT, _STOP = range(5)
_PLACEHOLDERS = np.array([xxhash.xxh3_64_intdigest(p) for p in ("<word>", "<number>", "<name>", "<unit>")], np.uint64)


class Templates:
    """Turns texts into template windows."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}
        self.kinds, self.hashes = [], []

    def _learn(self, token: str) -> int:
        kind = _NUMBER if token[0].isdigit() else _STOP if not token[0].isalpha() else _UNIT if token.lower() in UNITS else _CAPITAL if token[0].isupper() and (len(token) == 1 or not token.isupper()) else _WORD
        self.kinds.append(kind)
        self.hashes.append(xxhash.xxh3_64_intdigest(token.lower()))
        return len(self.kinds) - 1

    def words(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words of all texts: the text that each is from, its hash, and the kind of its placeholder (0: none)."""
        if len(self.known) > 300_000:
            self.__init__()
        tokens, sizes = [], []
        for t in texts:
            found = TOKEN.findall(t)
            tokens += ["\n", *found]
            sizes.append(len(found) + 1)
        fresh = set(tokens).difference(self.known)
        for t in fresh:
            self.known[t] = self._learn(t)
        if fresh or not hasattr(self, "_kinds"):
            self._grow()
        ids = np.fromiter(map(self.known.__getitem__, tokens), np.int64, len(tokens))
        kinds = self._kinds[ids]
        before = np.concatenate([[_STOP], kinds[:-1]]) if len(kinds) else kinds
        slot = np.where(kinds == _NUMBER, _NUMBER, 0)
        slot[(kinds == _CAPITAL) & (before != _STOP)] = _CAPITAL
        slot[(kinds == _UNIT) & (before == _NUMBER)] = _UNIT
        spoken = kinds != _STOP
        return np.repeat(np.arange(len(sizes)), sizes)[spoken], self._hashes[ids[spoken]], slot[spoken]

    def _grow(self) -> None:
        """Arrays of what is known, doubled in size when full."""
        n, old = len(self.kinds), getattr(self, "_filled", 0)
        if not hasattr(self, "_kinds") or n > len(self._kinds) or old > n:
            self._kinds, self._hashes, old = np.zeros(2 * n + 1000, np.int8), np.zeros(2 * n + 1000, np.uint64), 0
        self._kinds[old:n], self._hashes[old:n], self._filled = self.kinds[old:], self.hashes[old:], n


def window_hashes(words: np.ndarray, slot: np.ndarray, wanted: set[tuple[bool, int]]) -> Iterator[tuple[bool, int, np.ndarray, np.ndarray]]:
    """For each kind wanted (exact words or template, length): the hash of the window at every word, and whether it has enough plain words."""
    plain = np.cumsum(np.concatenate([[0], slot == 0]))
    for exact in sorted({e for e, _ in wanted}):
        own = words ^ np.uint64(0x5851F42D4C957F2D) if exact else np.where(slot > 0, _PLACEHOLDERS[slot], words)
        found = own
        for length in range(1, max(n for e, n in wanted if e == exact) + 1):
            if length > 1:
                found = found[:-1] * np.uint64(0x9E3779B97F4A7C15) + own[length - 1 :]
                found ^= found >> np.uint64(32)
            if (exact, length) in wanted:
                yield exact, length, found, np.full(len(found), True) if exact else plain[length:] - plain[:-length] >= LITERALS[length]


def _item_rows(items: DataFrame) -> DataFrame:
    """The windows of every item (item, text).

    ``size`` is how many of the item's words lie in windows; the bits of ``filled`` and ``names``
    tell which words of a window are placeholders and names, and ``asked`` what fills them.
    """
    schema = T.StructType([items.schema.fields[0], *T.StructType.fromDDL("version long, exact boolean, length int, size int, item_at int, hash long, filled int, names int, asked array<long>").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        for batch in batches:
            source, rows = [], []
            for row, t in enumerate(batch.column(1).to_pylist()):
                _, words, slot = templates.words([t or ""])
                n = len(words)
                if not n:
                    continue
                size = 0
                if n >= WINDOW:
                    length = WINDOW if n == WINDOW else min(WINDOW, max(SHORTEST, (n - 2) // 3))  # two changed words leave a window
                    exact, _, hashes, usable = next(window_hashes(words, slot, {(False, length)}))
                    size = len({i for at in np.flatnonzero(usable).tolist() for i in range(at, at + length)})
                if size < WINDOW:
                    length, size = min(n, WINDOW), n
                    exact, _, hashes, usable = next(window_hashes(words, slot, {(True, length)}))
                version = xxhash.xxh3_64_intdigest(words.tobytes()) - (1 << 63)
                for at in np.flatnonzero(usable).tolist():
                    kinds = [] if exact else slot[at : at + length].tolist()
                    bits = [sum(1 << i for i, k in enumerate(kinds) if k and (not only or k == only)) for only in (0, _CAPITAL)]
                    source.append(row)
                    rows.append((version, exact, length, size, at, int(hashes[at].view(np.int64)), *bits, [w for w, k in zip(words[at : at + length].view(np.int64).tolist(), kinds, strict=False) if k]))
            columns = zip(*rows, strict=True) if rows else [[]] * (len(schema) - 1)
            kinds = [pa.int64(), pa.bool_(), *[pa.int32()] * 3, pa.int64(), *[pa.int32()] * 2, pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=schema.fieldNames())

    return items.mapInArrow(cut, schema)


def _document_rows(texts: DataFrame, wanted: set[tuple[bool, int]], bitmap: np.ndarray) -> DataFrame:
    """Those windows of every text (doc, version, text) that an item may have, with what fills their placeholders."""
    schema = T.StructType([*texts.schema.fields[:2], *T.StructType.fromDDL("at int, hash long, given array<long>").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        for whole in batches:
            for start in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(start, TOGETHER)
                owner, words, slot = templates.words([t or "" for t in batch.column(2).to_pylist()])
                first, signed = np.searchsorted(owner, np.arange(batch.num_rows)), words.view(np.int64)
                places, hashes, given = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], []
                for exact, length, found, usable in window_hashes(words, slot, wanted):
                    cell = (found >> np.uint64(40)).astype(np.int64)
                    kept = np.flatnonzero((bitmap[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1)
                    kept = kept[usable[kept] & (owner[kept] == owner[kept + length - 1])]
                    places.append(kept)
                    hashes.append(found[kept])
                    given += [[] if exact else signed[at : at + length][slot[at : at + length] > 0] for at in kept.tolist()]
                at = np.concatenate(places)
                source = pa.array(owner[at])
                columns = [pa.array((at - first[owner[at]]).astype(np.int32)), pa.array(np.concatenate(hashes).view(np.int64)), pa.array(given, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(source), batch.column(1).take(source), *columns], names=schema.fieldNames())

    return texts.mapInArrow(cut, schema)


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """Which values the top 24 bits of the hashes take: 2 MB, gathered as at most 262,144 longs."""
    top = F.shiftrightunsigned("hash", 40)  # the first 24 bits
    cells = hashes.groupBy(F.shiftright(top, 6).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(hash, 40) & 63 as int))")).alias("bits")).collect()
    out = np.zeros(BITMAP_BITS // 64, np.int64)
    out[[r["cell"] for r in cells]] = [r["bits"] for r in cells]
    return out.view(np.uint8)


def judge(matches: Sequence[dict], size: int) -> tuple[float, bool]:
    """Share of an item that matching windows of one stretch hold, and whether a placeholder is filled differently.

    A stretch of n words in place counts as the windows of ``WINDOW`` words in it, so a share of a half takes more than half of the words.
    """
    slots, fillings = defaultdict(set), defaultdict(Counter)  # by the item's word; by its name
    pairs = []
    for m in matches:
        at = [i for i in range(m["length"]) if m["filled"] >> i & 1]
        pairs.append([(m["item_at"] + i, m["names"] >> i & 1, a, g) for i, a, g in zip(at, m["asked"], m["given"], strict=True)])
    for place, named, a, g in {p for own in pairs for p in own}:
        slots[place].add(a == g)
        if named:
            fillings[a][g] += 1
    if 2 * sum(True in same for same in slots.values()) <= len(slots):
        usual = {a: max(found, key=lambda g: (found[g], g == a, g)) for a, found in fillings.items()}
        kept = [all(not named or usual[a] == g for _, named, a, g in own) for own in pairs]
    else:
        kept = [True] * len(pairs)
    words = {i for m, k in zip(matches, kept, strict=True) if k for i in range(m["item_at"], m["item_at"] + m["length"])}
    changed = any(True not in slots[p[0]] for own, k in zip(pairs, kept, strict=True) if k for p in own)
    least = min(size, WINDOW) - 1
    return max(0.0, (len(words) - least) / (size - least)), changed


def best_stretch(matches: Sequence[dict], size: int) -> tuple[float, bool]:
    """The highest share of all stretches, unchanged ones first.  In a stretch, alignments differ by a quarter of the item, or by ``WINDOW`` words."""
    matches = sorted(matches, key=lambda m: (m["shift"], m["item_at"]))
    band, end, best = 0 if matches[0]["exact"] else max(WINDOW, size // 4), 0, (0.0, True)
    for start, m in enumerate(matches):
        if start and m["shift"] == matches[start - 1]["shift"]:
            continue
        before = end
        while end < len(matches) and matches[end]["shift"] <= m["shift"] + band:
            end += 1
        if end > before:  # else the stretch before held all of it
            best = max(best, judge(matches[start:end], size), key=lambda found: (found[0], not found[1]))
    return best if best[0] == 1 or not matches[0]["exact"] else (0.0, True)


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", least_share: float = 0.5) -> DataFrame:
    """Documents that hold an item of ``benchmark``, verbatim or with other numbers, names, units or a few other words.

    Returns one row for each document and item found: ``key``, ``item``, ``share``
    (of the item found in one stretch, ``least_share`` or more) and
    ``changed`` (whether a placeholder is filled differently).  Items of fewer than
    ``WINDOW`` words, or with too few plain words, are found only if all their words follow one another in
    the document; case and punctuation don't count.  Null texts and texts without words
    match nothing.  Rows without a key are left out; repeated rows count once.
    """
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("item is not null")
    asked = _item_rows(items).distinct().checkpoint()
    wanted = {(r["exact"], r["length"]) for r in asked.select("exact", "length").distinct().collect()}  # a dozen at most
    texts = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("doc_version"), F.col(text).alias("text")).where("doc is not null")
    held = _document_rows(texts, wanted, _bitmap(asked))
    match = F.struct((F.col("at") - F.col("item_at")).alias("shift"), "item_at", "exact", "length", "filled", "names", "asked", "given")
    matches = held.join(asked, "hash").groupBy("doc", "doc_version", "item", "version", "size").agg(F.collect_set(match).alias("matches"))
    schema = T.StructType([matches.schema["doc"], matches.schema["item"], *T.StructType.fromDDL("share double, changed boolean").fields])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best_stretch(m.as_py(), size.as_py()) for m, size in zip(batch.column(3), batch.column(2), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([s for s, _ in found], pa.float64()), pa.array([c for _, c in found], pa.bool_())], names=schema.fieldNames())

    runs = matches.select("doc", "item", "size", "matches").mapInArrow(weigh, schema).where((F.col("share") > 0) & (F.col("share") >= least_share))
    best = runs.groupBy("doc", "item").agg(F.max("share").alias("share"), F.min_by("changed", F.struct(-F.col("share"), "changed")).alias("changed"))
    return best.select(F.col("doc").alias(key), F.col("item").alias(item), "share", "changed")

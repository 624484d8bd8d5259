"""Runs of words that repeat with a period, such as a list printed over and over.

A stretch has period p if words p apart are identical.  A text is cut into overlapping
tiles for each octave of periods: short periods show in short tiles, long ones need longer
tiles.  Every tile is searched on its own, so one very long text is the work of many tasks.

In a tile, boundaries stand one octave apart.  The Z-function at a boundary says for
every period how far the words from there on equal those one period later.  It is taken from
hashes of 1, 2, 4, ... words, for all boundaries of a tile at once: a run of three periods holds a
boundary where it reaches a whole octave.  What a tile finds is cut off at the tile's edges;
fragments of one text and period meet in a shuffle and are stitched where they overlap.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.session import new_output_dir

#: Words in the shortest tile.  Texts up to this length are one tile for all periods.
TILE_WORDS = 8192
#: Boundaries of the first octave, which holds all periods below twice this number.
FIRST = 8
#: Octaves (shortest periods) that a tile's length is a multiple of; neighbouring tiles share a quarter.
_OCTAVES_IN_TILE = 16
_FRAGMENTS = pa.list_(pa.struct([("period", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())]))
_TILES = pa.list_(pa.struct([("at", pa.int32()), ("shortest", pa.int32()), ("longest", pa.int32()), ("words", pa.binary())]))


def tiles(n: int, tile_words: int = TILE_WORDS) -> Iterator[tuple[int, int, int, int]]:
    """Tiles (``start``, ``stop``, ``shortest``, ``longest`` period) in which all runs of a text of ``n`` words show.

    Neighbouring tiles share four octaves: enough for a cut run to be found in both.
    """
    if n <= tile_words:
        yield 0, n, 1, n // 3
        return
    shortest = 1
    while shortest <= n // 3:
        longest, shared = tile_words * 2 // _OCTAVES_IN_TILE - 1, tile_words // 4
        for start in range(0, max(1, n - shared), tile_words - shared):
            yield start, min(start + tile_words, n), shortest, longest
        shortest, tile_words = longest + 1, tile_words * 2


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def stretches(words: np.ndarray, shortest: int, longest: int) -> np.ndarray:
    """Rows (``period``, ``start``, ``stop``) of the longest stretches with a period between the two given.

    Holds every stretch of three periods and 24 words or more, and shorter ones that reach one octave past a period.
    """
    n, octave, found = len(words), FIRST, []
    hashes = [_mix(words.astype(np.uint64) + np.uint64(1))]  # of 1, 2, 4, ... words from each place on
    while octave <= max(longest, FIRST) and n > octave:
        while (size := 1 << len(hashes)) <= octave:
            last = hashes[-1]
            hashes.append(_mix(last[: n - size + 1] * np.uint64(3) + last[size // 2 :]))
        blocks = hashes[-1]
        if octave * 2 <= shortest:
            octave *= 2
            continue
        rows = -(-len(blocks) // octave)
        grid = np.zeros((rows + 1, octave), np.uint64)
        grid.reshape(-1)[: len(blocks)] = blocks
        row, ahead = np.nonzero(grid[:-1, :1] == grid[1:])
        period = ahead + octave
        if octave == FIRST:  # the periods below the first octave
            near, ahead = np.nonzero(grid[:-1, :1] == grid[:-1, 1:])
            row, period = np.concatenate([row, near]), np.concatenate([period, ahead + 1])
        wanted = (period >= shortest) & (period <= longest)
        row, period = row[wanted], period[wanted]
        if len(row):
            order = np.lexsort((row, period))
            row, period = row[order], period[order]
            first = np.concatenate([[True], (period[1:] != period[:-1]) | (row[1:] != row[:-1] + 1)])
            last = np.concatenate([first[1:], [True]])
            period, start, stop = period[first], row[first] * octave, row[last] * octave + period[last] + octave
            for k in range(len(hashes) - 2, -1, -1):  # what is left on both sides is shorter than an octave
                step, same = 1 << k, hashes[k]
                back = np.maximum(start - step, 0)
                start = np.where((start >= step) & (same[back] == same[np.minimum(back + period, len(same) - 1)]), back, start)
                on = np.minimum(stop, len(same) - 1)
                stop = np.where((stop + step <= n) & (same[on - period] == same[on]), stop + step, stop)
            found.append(np.stack([period, start, stop], 1))
        octave *= 2
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def fragments(words: np.ndarray, at: int, n: int, shortest: int, longest: int, least: int) -> np.ndarray:
    """Stretches of a tile, by their place in the text of ``n`` words, without those that end inside the tile and are too short."""
    found = stretches(words, shortest, longest)
    period, start, stop = found.T
    cut = ((start == 0) & (at > 0)) | ((stop == len(words)) & (at + len(words) < n))
    return (found + np.array([0, at, at]))[cut | (stop - start >= np.maximum(least, 3 * period))]


def _structs(rows: np.ndarray) -> list[dict]:
    return [{"period": p, "start": a, "stop": b} for p, a, b in rows.tolist()]


def stitch(found: DataFrame, keys: list[str], least: int) -> DataFrame:
    """Join fragments (``keys``, ``period``, ``start``, ``stop``) that share a whole period, and keep the runs.

    Of stretches that cover the same words, the one with the smallest period stays.
    """
    along = Window.partitionBy(*keys, "period").orderBy("start", "stop")
    before = F.max("stop").over(along.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > before - F.col("period"), F.lit(True)).cast("int")
    runs = found.withColumn("_apart", apart).withColumn("_run", F.sum("_apart").over(along))
    runs = runs.groupBy(*keys, "period", "_run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    runs = runs.where(F.col("stop") - F.col("start") >= F.greatest(F.lit(least), F.col("period") * 3))
    return runs.groupBy(*keys, "start", "stop").agg(F.min("period").alias("period"))


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 24, tile_words: int = TILE_WORDS) -> DataFrame:
    """All runs of every whole text, and the text with each run cut to its first period.

    Words are parted by ASCII white space and compare exactly.  A run is a stretch of at least
    three periods and ``least`` words (24 or more) that can't be longer; its period is its smallest.
    Returns one row per input row: ``key``, ``n_words``, ``runs`` (array of ``start``, ``length``, ``period``
    in words, by start and period) and ``collapsed``, the words left joined by one space.
    Null, empty and blank texts have no words.  Repeated rows and null keys each come back; columns other than
    ``key`` and ``text`` are not looked at.
    """
    if least < 3 * FIRST:
        raise ValueError(f"least must be {3 * FIRST} or more, not {least}")
    source = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(key).alias("_key"), F.col(text).alias("_text"))
    fragment = "array<struct<period:int,start:int,stop:int>>"
    cut = T.StructType([*source.schema.fields[:2], *T.StructType.fromDDL(
        f"n_words bigint, _words string, _found {fragment}, _tiles array<struct<at:int,shortest:int,longest:int,words:binary>>"
    )])

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts of one tile are searched here; longer ones are cut into tiles."""
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for value in part.column(2):
                    words = (value.as_py() or "").encode().split()
                    number: defaultdict[bytes, int] = defaultdict()
                    number.default_factory = number.__len__  # a new word takes the next number
                    ids, n = np.fromiter(map(number.__getitem__, words), np.uint32, len(words)), len(words)
                    found, parts = [], []
                    if n <= tile_words:
                        found = _structs(fragments(ids, 0, n, 1, n // 3, least)) if n >= least else []
                    else:
                        parts = [{"at": a, "shortest": p, "longest": q, "words": squeeze(ids[a:b].tobytes())} for a, b, p, q in tiles(n, tile_words)]
                    rows.append((n, b" ".join(words).decode(), found, parts))
                n, words, found, parts = zip(*rows, strict=True)
                columns = [pa.array(n, pa.int64()), pa.array(words, pa.string()), pa.array(found, _FRAGMENTS), pa.array(parts, _TILES)]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], *columns], names=cut.fieldNames())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for i, tile in enumerate(batch.to_pylist()):
                words = np.frombuffer(spread(tile["words"]), np.uint32)
                found = fragments(words, tile["at"], tile["n_words"], tile["shortest"], tile["longest"], least)
                yield pa.RecordBatch.from_arrays([batch.column("_row").slice(i, 1), pa.array([_structs(found)], _FRAGMENTS)], names=["_row", "_found"])

    folder = new_output_dir(docs.sparkSession, "periodic-runs")
    source.mapInArrow(explode, cut).write.option("compression", "zstd").parquet(folder)
    texts = docs.sparkSession.read.schema(cut).parquet(folder)
    tiled = texts.where(F.size("_tiles") > 0).select("_row", "n_words", F.explode("_tiles").alias("_t")).select("_row", "n_words", "_t.*")
    searched = tiled.repartition("_row", "at", "shortest").mapInArrow(search, f"_row bigint, _found {fragment}")
    found = texts.where(F.size("_found") > 0).select("_row", "_found").unionByName(searched)
    runs = stitch(found.select("_row", F.inline("_found")), ["_row"], least)
    runs = runs.select("_row", F.struct("start", (F.col("stop") - F.col("start")).alias("length"), "period").alias("_r"))
    runs = runs.groupBy("_row").agg(F.sort_array(F.collect_list("_r")).alias("runs"))  # fewer than a text has words

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, out = batch.slice(at, 500), []
                for text, runs in zip(part.column("_words"), part.column("runs"), strict=True):
                    words, steps = text.as_py().split(" "), [0]
                    if runs.is_valid:
                        steps = np.zeros(len(words) + 1, np.int64)
                        for r in runs.as_py():
                            steps[r["start"] + r["period"]] += 1
                            steps[r["start"] + r["length"]] -= 1
                        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
                    out.append(" ".join(words))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(out, pa.string())], names=["_key", "n_words", "runs", "collapsed"])

    listed = "array<struct<start:int,length:int,period:int>>"
    maybe = (F.size("_found") > 0) | (F.size("_tiles") > 0)
    result = T.StructType([cut["_key"], *T.StructType.fromDDL(f"n_words bigint, runs {listed}, collapsed string")])
    repeated = texts.where(maybe).select("_row", "_key", "n_words", "_words").join(runs, "_row", "left")
    repeated = repeated.select("_key", "n_words", "runs", "_words").mapInArrow(collapse, result)
    plain = texts.where(~maybe).select("_key", "n_words", F.lit(None).cast(listed).alias("runs"), F.col("_words").alias("collapsed"))
    none = F.array().cast(listed)
    return repeated.unionByName(plain).select(F.col("_key").alias(key), "n_words", F.coalesce("runs", none).alias("runs"), "collapsed")


def summarize(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Of each row of ``find_runs``: the number of runs, the one with the most repetitions, and digests of all runs and of the collapsed text.

    Ties go to the smallest start, then period.  ``exponent_milli`` is the number of repetitions in thousandths,
    rounded down.  Rows without runs have nulls there.
    """
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("_a"), (-r["period"]).alias("_p"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    best = found.select(key, F.size("runs").cast("long").alias("n_runs"), F.array_max(ranked).alias("_best"), lines.alias("_lines"), "collapsed")
    length, period = F.col("_best.length").cast("long"), (-F.col("_best._p")).cast("long")
    return best.select(
        key, "n_runs", (-F.col("_best._a")).cast("long").alias("start"), length.alias("length"), period.alias("period"),
        F.expr("_best.length * 1000L div -_best._p").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join("_lines", "\n"), F.when(F.size("_lines") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

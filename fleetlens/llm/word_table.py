"""Values of all words of a corpus, each distinct word worked out once.

Texts are dealt into blocks.  Every block lists its distinct words, in one
packed list for each bucket of words; the lists of a bucket meet in one task, where each
distinct word gets its value once; the values go back to the blocks that asked and are
joined by position to the words of each text.  Only packed lists of distinct
words and packed texts are shuffled, never word occurrences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Splitter = Callable[[str], list[str]]
#: Distinct words whose values a task keeps at a time; beyond that, a word may be worked out again.
REMEMBERED = 2_000_000


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the last column, the text."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        packed = pa.array([squeeze((t.as_py() or "").encode()) for t in batch.column(batch.num_columns - 1)], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], packed], names=[*batch.schema.names[:-1], "_packed"])


def _texts(packed: pa.ChunkedArray | pa.Array) -> Iterator[str]:
    spread = zstandard.ZstdDecompressor().decompress
    return (spread(p.as_py()).decode() for p in packed)


def _pack_list(joined: str | bytes, lengths: list[int]) -> bytes:
    data = joined.encode() if isinstance(joined, str) else joined
    return zstandard.ZstdCompressor(level=3).compress(len(lengths).to_bytes(4, "little") + np.array(lengths, "<u4").tobytes() + data)


def _unpack_list(packed: bytes, text: bool) -> list:
    data = zstandard.ZstdDecompressor().decompress(packed)
    start = 4 + 4 * int.from_bytes(data[:4], "little")
    ends = np.cumsum(np.frombuffer(data[4:start], "<u4"), dtype=np.int64).tolist()
    joined = data[start:].decode() if text else data[start:]
    return [joined[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def _in_buckets(words: Iterable[str], buckets: int) -> dict[int, list[str]]:
    """Words in ascending order, by bucket."""
    out: dict[int, list[str]] = {}
    for w in sorted(words):
        out.setdefault(crc32(w.encode()) % buckets, []).append(w)
    return out


def by_distinct_word(
    docs: DataFrame,
    text: str,
    keep: Sequence[str],
    splitter: Callable[[], Splitter],
    valuer: Callable[[], Callable[[list[str]], Iterable[bytes]]],
    finisher: Callable[[], Callable[[bytes], tuple]],
    out: str,
    block_chars: int = 6_000_000,
) -> DataFrame:
    """The ``keep`` columns of every row and, under the column list ``out``, what its text's words come to.

    ``splitter``, ``valuer`` and ``finisher`` are called on the executors and
    give functions: from a text to its words, from new distinct words in
    ascending order to their values, and from the values of a text's words
    in order, as one string of bytes, to the output columns.  Null texts count as empty.
    """
    keep = list(keep)
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = int(chars // block_chars) + 1
    source = docs.select(*(F.col(k).alias(f"_k{i}") for i, k in enumerate(keep)), F.col(text).alias("_text"))
    keys = source.schema.fields[:-1]
    block = F.pmod(F.xxhash64(*(f.name for f in source.schema if "map" not in f.dataType.simpleString())), F.lit(blocks)).cast("int")
    row = T.StructType([T.StructField("_block", T.IntegerType()), *keys, T.StructField("_packed", T.BinaryType())])
    packed = source.select(block.alias("_block"), *source.columns).mapInArrow(_pack, row).repartition("_block")

    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks follow one another."""
        split, now, words = splitter(), None, set()

        def listed() -> pa.RecordBatch:
            found = _in_buckets(words, buckets)
            packed_lists = [_pack_list("".join(ws), [len(w) for w in ws]) for ws in found.values()]
            columns = [pa.array([now] * len(found), pa.int32()), pa.array(list(found), pa.int32()), pa.array(packed_lists, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["_block", "bucket", "words"])

        for batch in batches:
            for b, t in zip(batch.column("_block").to_pylist(), _texts(batch.column("_packed")), strict=True):
                if b != now:
                    if words:
                        yield listed()
                    now, words = b, set()
                words.update(split(t))
        if words:
            yield listed()

    def value_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value, known = valuer(), {}
        for batch in batches:
            for i, packed_list in enumerate(batch.column("words")):
                words = _unpack_list(packed_list.as_py(), text=True)
                if len(known) > REMEMBERED:
                    known.clear()
                new = [w for w in words if w not in known]
                known.update(zip(new, value(new), strict=True))
                values = [known[w] for w in words]
                packed_values = _pack_list(b"".join(values), [len(v) for v in values])
                yield pa.RecordBatch.from_arrays([batch.column("_block").slice(i, 1), batch.column("bucket").slice(i, 1), pa.array([packed_values], pa.binary())], names=["_block", "bucket", "words"])

    lists = "_block int, bucket int, words binary"
    valued = packed.sortWithinPartitions("_block").mapInArrow(block_words, lists).repartition("bucket").mapInArrow(value_once, lists)
    joined = T.StructType([*keys, T.StructField("_values", T.BinaryType())])

    def assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
        split, squeeze = splitter(), zstandard.ZstdCompressor(level=1).compress
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__  # a new word takes the next number
        rows = [np.fromiter(map(number.__getitem__, ws), np.uint32, len(ws)) for ws in map(split, _texts(texts.column("_packed")))]
        listed, table = _in_buckets(number, buckets), [b""] * len(number)
        for bucket, found in zip(words.column("bucket").to_pylist(), words.column("words"), strict=True):
            for word, value in zip(listed.pop(bucket), _unpack_list(found.as_py(), text=False), strict=True):
                table[number[word]] = value
        del number, listed
        values = [squeeze(b"".join(map(table.__getitem__, row.tolist()))) for row in rows]
        return pa.table([*(texts.column(k.name) for k in keys), pa.array(values, pa.binary())], names=joined.fieldNames())

    added = T.StructType.fromDDL(out)
    schema = T.StructType([*keys, *added.fields])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, spread = finisher(), zstandard.ZstdDecompressor().decompress
        kinds = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [done(spread(v.as_py())) for v in part.column(len(keys))]
                columns = [pa.array([r[i] for r in rows], kinds[f.dataType.simpleString()]) for i, f in enumerate(added)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], names=schema.fieldNames())

    found = packed.groupBy("_block").cogroup(valued.groupBy("_block")).applyInArrow(assemble, joined).mapInArrow(finish, schema)
    return found.select(*(F.col(f"_k{i}").alias(k) for i, k in enumerate(keep)), *added.fieldNames())

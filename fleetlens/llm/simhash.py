"""SimHash fingerprints of texts and the search for close ones, in DataFrame functions only.

Terms are pairs of neighbouring words.  Each term's 64-bit hash votes on every
bit of the fingerprint, with a weight that grows with the term's length;
the majority decides a bit.  Texts that share most of their terms differ in few bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
_LANES = (1 << 32) | 1  # two 32-bit counters in a long


def _bit(i: int) -> Column:
    return F.lit((1 << i) - ((1 << BITS) if i == BITS - 1 else 0))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", out: str = "fingerprint") -> DataFrame:
    """One row for each distinct ``keys``, with the fingerprint of its text as a long.

    Rows with equal keys must have equal texts.  Null and empty texts have one
    empty term, so they share a fingerprint.  The votes on bits i and i + 32
    are summed in one long; they stay apart up to 2^31 of summed weight.
    """
    words = F.split(F.coalesce(F.col(text), F.lit("")), r"\s+")
    terms = texts.select(*keys, words.alias("_w")).select(*keys, F.explode(F.arrays_zip("_w", F.slice("_w", 2, F.greatest(F.size("_w"), F.lit(1))).alias("_v"))).alias("_t"))
    length = F.length("_t._w") + F.coalesce(F.length("_t._v"), F.lit(0))
    terms = terms.select(*keys, F.xxhash64("_t._w", "_t._v").alias("_h"), F.least(F.floor(length / 4) + 1, F.lit(4)).alias("_weight"))
    half = BITS // 2
    votes = [F.sum(F.shiftrightunsigned("_h", i).bitwiseAND(F.lit(_LANES)) * F.col("_weight")).alias(f"_s{i}") for i in range(half)]
    summed = terms.groupBy(*keys).agg(F.sum("_weight").alias("_all"), *votes)
    ones = [F.col(f"_s{i}").bitwiseAND(F.lit((1 << 32) - 1)) for i in range(half)] + [F.shiftrightunsigned(f"_s{i}", 32) for i in range(half)]
    bits = [F.when(n * 2 > F.col("_all"), _bit(i)).otherwise(F.lit(0)) for i, n in enumerate(ones)]
    return summed.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), bits).alias(out))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, about 0 for those of unrelated texts, which differ in half of their bits."""
    return F.greatest(F.lit(0.0), 1 - F.bit_count(a.bitwiseXOR(b)) * 2 / BITS)


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, column: str = "fingerprint") -> DataFrame:
    """All pairs (``query``, ``found``) of distinct fingerprints that differ in at most ``radius`` bits.

    The bits are cut into more blocks than ``radius``.  Those blocks of a close pair that
    hold no different bit are equal, so there is a table for each choice of as many
    blocks as must be left, keyed by them.  Null fingerprints match nothing.
    """
    blocks = max(2, 2 * radius if radius <= 4 else radius + 2)  # more blocks: more selective keys, but also more tables
    edges = [i * BITS // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    tables = F.explode(F.array(*(F.struct(F.lit(i).alias("t"), F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).alias("m")) for i, m in enumerate(masks)))).alias("_t")

    def keyed(df: DataFrame, name: str) -> DataFrame:
        found = df.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()
        return found.select(name, tables).select(name, F.col("_t.t").alias("_table"), F.col(name).bitwiseAND(F.col("_t.m")).alias("_blocks"))

    pairs = keyed(queries, "query").join(keyed(fingerprints, "found"), ["_table", "_blocks"])
    return pairs.where(F.bit_count(F.col("query").bitwiseXOR(F.col("found"))) <= radius).select("query", "found").distinct()


def in_slices(docs: DataFrame, key: str, out: str = "slice") -> DataFrame:
    """Number the rows by even ranges of a numeric ``key``, so that an order over all rows can be taken slice by slice.  Null keys come first."""
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(key, [i / slices for i in range(1, slices)] or [0.5], 10_000)).first()[0] or []
    cuts = sorted(set(cuts))
    above = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col(key))) if cuts else F.lit(0)
    return docs.withColumn(out, F.when(F.col(key).isNull(), 0).otherwise(above))


def with_next(rows: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``value`` of the row that follows by ``slice`` and ``order``; the first row follows the last."""
    within = Window.partitionBy("slice").orderBy(*(F.asc_nulls_first(c) for c in order))
    ahead = rows.withColumn("_at", F.row_number().over(within)).withColumn("_last", F.lead("_at").over(within).isNull()).withColumn("_next", F.lead(value).over(within))
    first = rows.withColumn("_at", F.row_number().over(within)).where("_at = 1").select("slice", F.col(value).alias("_first"))
    over = Window.orderBy("slice")  # one row for each slice
    slices = first.select("slice").withColumn("_after", F.lead("slice").over(over)).withColumn("_start", F.min("slice").over(Window.partitionBy()))
    follows = slices.select("slice", F.coalesce("_after", "_start").alias("_after")).join(first.withColumnRenamed("slice", "_after"), "_after").select("slice", "_first")
    return ahead.join(follows, "slice").withColumn(out, F.when(F.col("_last"), F.col("_first")).otherwise(F.col("_next"))).drop("_at", "_last", "_next", "_first")


def fingerprint_edits(docs: DataFrame, key: str = "doc_id", text: str = "text", radius: int = 3, query_step: int = 100) -> DataFrame:
    """Fingerprints of every whole text and of an edited form, and how alike they are.

    The edited form replaces the last quarter of the characters by as many
    from the start of the text that follows by ``key``.  Returns ``key``, ``n_chars``,
    ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` (16 hex
    digits), ``near_edited`` and ``near_next`` (likeness to the edited and to the next
    text), and for keys divisible by ``query_step`` ``n_close``: how many
    other rows have a fingerprint within ``radius`` bits.  Null texts count as empty; null keys
    come first; rows with equal keys follow one another by text, and repeated rows each come back.
    """
    rows = in_slices(docs.select(F.col(key).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text")), "_id")
    rows = with_next(rows, ["_id", "_text"], "_text", "_follows")
    n = F.length("_text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("_text", F.lit(1), n - quarter), F.substring("_follows", F.lit(1), quarter))
    within = Window.partitionBy("slice").orderBy(F.asc_nulls_first("_id"), "_text")
    rows = rows.select("slice", F.row_number().over(within).alias("at"), "_id", n.cast("long").alias("n_chars"), "_text", edited.alias("_edited"))
    rows = rows.withColumn("edited_sha256", F.sha2("_edited", 256))
    both = F.explode(F.array(F.struct(F.lit(0).alias("form"), F.col("_text").alias("text")), F.struct(F.lit(1).alias("form"), F.col("_edited").alias("text")))).alias("_f")
    keys = ["slice", "at", "_id", "n_chars", "edited_sha256"]
    found = fingerprints(rows.select(*keys, both).select(*keys, "_f.form", "_f.text"), [*keys, "form"])
    found = found.groupBy(*keys).agg(*(F.max(F.when(F.col("form") == i, F.col("fingerprint"))).alias(c) for i, c in enumerate(("own", "edited")))).checkpoint()
    asked = found.where(F.col("_id") % query_step == 0)
    copies = found.groupBy(F.col("own").alias("found")).agg(F.count("*").alias("_rows"))
    close = within_radius(asked, found, radius, "own").join(copies, "found").groupBy(F.col("query").alias("own")).agg((F.sum("_rows") - 1).alias("_close"))
    out = with_next(found, ["at"], "own", "next").join(close, "own", "left")
    return out.select(
        F.col("_id").alias(key), "n_chars", "edited_sha256",
        *(F.lower(F.lpad(F.hex(c), 16, "0")).alias(name) for c, name in (("own", "fingerprint"), ("edited", "edited_fingerprint"))),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
        F.when(F.col("_id") % query_step == 0, F.col("_close")).alias("n_close"),
    )

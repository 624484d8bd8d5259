"""Credentials in texts: patterns for parts that give themselves away, and links between parts that only matter together.

Assignments to secret-sounding names, access key identifiers and long
hexadecimal strings are always reported.  Logins, short or unnamed secrets and
endpoints are weak: plain texts are full of them.  They are reported
only where complementary parts lie in one scope, as in a block of settings: an
assigned secret with a login or an endpoint.  Strings without a name must also lie close to a login.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: In the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "login", "weak", "endpoint")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LOGIN = re.compile(r"""\b(?:access_key_id|client_id|user(?:name)?|login|account)["']?\x20*[:=]\x20*["']?([\w.@+-]{3,})""", re.IGNORECASE | re.ASCII)
UNNAMED = re.compile(r"(?<![\w+/=-])[\w+/=-]{20,}+", re.ASCII)
MIXED = [re.compile(r) for r in ("[0-9]", "[a-z]", "[A-Z]")]
ENDPOINT = re.compile(r"""\b(?:[a-z][a-z0-9+.]{1,12}://[^\s"'<>]+|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[\w.:/-]{4,})""", re.IGNORECASE | re.ASCII)
SCOPE = re.compile(r"\n[^\S\n]*\n")
#: Fewest characters of an assigned value: beyond doubt, and as a weak candidate.
LONG, SHORT = 12, 6
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))

Span = tuple[int, int]


def _near(span: Span, parts: list[Span], scope: Span, reach: float) -> bool:
    """Whether one of the sorted ``parts`` in ``scope`` lies within ``reach`` characters of ``span``, apart from itself."""
    at = bisect_left(parts, span)
    around = [p for p in parts[max(0, at - 2) : at + 3] if p != span and scope[0] <= p[0] < scope[1]]
    return any(p[0] - span[1] <= reach and span[0] - p[1] <= reach for p in around)


def spans_of(text: str, reach: int = 200) -> list[tuple[str, int, int]]:
    """All reported spans (kind, start, end) of a text, in code points, by start.

    ``reach`` is how far unnamed secrets may lie from what completes them.
    """
    assigned = [(m.span(), len(m[2])) for m in ASSIGN.finditer(text)]
    found = {
        "assign": [s for s, n in assigned if n >= LONG],
        "access": [m.span() for m in ACCESS.finditer(text)],
        "hex": [m.span() for m in HEX.finditer(text)],
    }
    logins = [m.span() for m in LOGIN.finditer(text)]
    holders = sorted(found["access"] + logins)
    if holders or any(n >= SHORT for _, n in assigned):
        taken = sorted(p for s in found.values() for p in s)
        starts, ends = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]
        free = lambda spans: [s for s in spans if ends[bisect_left(starts, s[1])] <= s[0]]
        points = sorted(m.span() for m in ENDPOINT.finditer(text))
        cuts = [0, *(m.end() for m in SCOPE.finditer(text)), len(text) + 1]

        def scope(s: Span) -> Span:
            i = bisect_left(cuts, s[0] + 1)
            return cuts[i - 1], cuts[i]

        partners = sorted(holders + points)
        short = [s for s in free(s for s, n in assigned if SHORT <= n < LONG) if _near(s, partners, scope(s), math.inf)]
        unnamed = [s for s in free(m.span() for m in UNNAMED.finditer(text) if all(r.search(m[0]) for r in MIXED)) if _near(s, holders, scope(s), reach)]
        named, others = sorted(found["assign"] + short), sorted(found["hex"] + unnamed)
        found["weak"] = short + unnamed
        found["login"] = [s for s in logins if _near(s, named, scope(s), math.inf) or _near(s, others, scope(s), reach)]
        found["endpoint"] = [s for s in points if _near(s, named, scope(s), math.inf) or _near(s, holders, scope(s), reach) and _near(s, others, scope(s), reach)]
    return sorted(((k, *s) for k, spans in found.items() for s in spans), key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",), reach: int = 200) -> DataFrame:
    """The ``keep`` columns of every row and ``spans``, the credentials found in its whole text.

    Null and empty texts have no spans.  Repeated rows come back as often as they came.
    """
    keep = list(keep)
    source = docs.select(*(F.col(k).alias(f"_k{i}") for i, k in enumerate(keep)), F.col(text).alias("_text"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("spans", SPANS)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans_of(t.as_py() or "", reach)] for t in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, kind)], names=schema.fieldNames())

    return source.mapInArrow(scan, schema).select(*(F.col(f"_k{i}").alias(k) for i, k in enumerate(keep)), "spans")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]", reach: int = 200) -> DataFrame:
    """Replace every reported secret and identifier of ``text`` by ``mask``; all other columns and rows stay.

    Endpoints stay too, unless they carry a login of their own.
    """
    names = docs.columns

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for t in batch.column(names.index(text)).to_pylist():
                out, at = [], 0
                for kind, start, end in spans_of(t or "", reach):
                    if end > at and (kind != "endpoint" or "@" in t[start:end]):
                        out += [t[at:start], mask] if start >= at else []
                        at = end
                texts.append("".join([*out, t[at:]]) if out else t)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == text else batch.column(i) for i, n in enumerate(names)], names=names)

    return docs.mapInArrow(hide, docs.schema)

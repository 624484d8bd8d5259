"""Byte-level BPE encoding and decoding of a corpus through a table of distinct words.

A byte-level BPE tokenizer merges only inside a word (a piece of its split
pattern), so a corpus needs each distinct word encoded once (``word_table``).
The ids are joined by position to the words of each text; decoding joins every
id to its piece.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from fleetlens.llm.word_table import by_distinct_word

#: The split pattern of byte-level BPE vocabularies, with the letters, digits and other signs that ``re`` knows.
SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Characters that ``re`` may class otherwise than the tokenizer; texts with them are split by the tokenizer itself.
OTHER = re.compile(r"[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u0557\u1e00-\u206f\u3000-\u3006\u3040-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]")


def word_splitter(tokenizer_json: str) -> Callable[[str], list[str]]:
    """A function that splits a text into the words the tokenizer merges within.

    Added tokens (such as an end-of-text mark) are words of their own.
    """
    added = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens", [])]
    marks = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
    tokenizer = None

    def plain(text: str) -> list[str]:
        nonlocal tokenizer
        if not OTHER.search(text):
            return SPLIT.findall(text)
        if tokenizer is None:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(tokenizer_json)
        return [text[start:end] for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def split(text: str) -> list[str]:
        if not marks or not any(mark in text for mark in added):
            return plain(text)
        return [w for i, part in enumerate(marks.split(text)) for w in ([part] if i % 2 else plain(part))]

    return split


def pieces_by_id(tokenizer_json: str) -> list[bytes]:
    """The id-to-piece table: the bytes that each id stands for."""
    spec = json.loads(tokenizer_json)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the vocabulary
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    vocabulary = spec["model"]["vocab"]
    pieces = [b""] * (1 + max([*vocabulary.values(), *(t["id"] for t in spec.get("added_tokens", []))]))
    for piece, i in vocabulary.items():
        pieces[i] = bytes(map(letters.__getitem__, piece)) if all(c in letters for c in piece) else piece.encode()
    for token in spec.get("added_tokens", []):
        pieces[token["id"]] = token["content"].encode()
    return pieces


def encode_texts(
    docs: DataFrame, tokenizer_json: str, text: str = "text", keep: Sequence[str] = ("doc_id",), block_chars: int = 6_000_000
) -> DataFrame:
    """Encode every text whole and decode it again.

    Returns one row per input row: the ``keep`` columns, ``n_tokens``, ``ids``
    (little-endian unsigned 32-bit integers as binary) and ``decoded``.  A null
    text counts as empty and has no ids.  Repeated rows and rows with null keys
    come back as often as they came; columns outside ``keep`` are dropped, so
    their names cannot clash.  ``tokenizer_json`` is the text of a byte-level
    BPE file of the tokenizers library.
    """

    width = "<u2" if len(pieces_by_id(tokenizer_json)) <= 1 << 16 else "<u4"  # of ids on their way

    def encoder() -> Callable[[list[str]], Iterator[bytes]]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core; threads would only hold memory
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda words: (np.array(e.ids, width).tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False))

    def joiner() -> Callable[[bytes], tuple[int, bytes, str]]:
        pieces = pieces_by_id(tokenizer_json)

        def join(words: bytes) -> tuple[int, bytes, str]:
            ids = np.frombuffer(words, width)
            decoded = b"".join(map(pieces.__getitem__, ids.tolist()))
            return len(ids), ids.astype("<u4").tobytes(), decoded.decode("utf-8", "replace")

        return join

    splitter = partial(word_splitter, tokenizer_json)
    return by_distinct_word(docs, text, keep, splitter, encoder, joiner, "n_tokens long, ids binary, decoded string", block_chars=block_chars)

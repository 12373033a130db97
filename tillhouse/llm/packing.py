"""Packing documents into training sequences of a fixed length.

Documents are dealt at random into groups; each group is tokenised and packed by
itself.  A document's full stretches are sequences of their own; what is left is
packed by first-fit decreasing, where a tournament tree over the sequences' free
room finds the first one that fits in logarithmic time.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_DOCS = 2048
GROUP_BYTES = 8 << 20
LONG_BLANKS = 100_000
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_BLANKS)
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
           "sequence_id bigint, offset bigint")


@functools.cache
def byte_pair_encoder(ranks_file: str) -> Callable[[str], list[int]]:
    """Encoder for a byte-level BPE vocabulary given as a file of base64 tokens and ranks.

    The added tokens of the tokenizer's JSON file, which has the same name and lies beside it,
    are single tokens wherever a text holds them.  Without that file there are none.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    added, described = {}, f"{os.path.splitext(ranks_file)[0]}.json"
    if os.path.exists(described):
        with open(described, encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
    whole = tiktoken.Encoding("whole", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
    marks = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")

    def without_marks(text: str) -> Iterator[int]:
        """The ids of a text with long white space, which the split would search back through."""
        done = 0
        for run in LONG_SPACE.finditer(text):
            # The last blank before a word belongs to the word.
            end = run.end() - (run.end() < len(text))
            yield from encoding.encode_ordinary(text[done:run.start()])
            yield from whole.encode_ordinary(text[run.start():end])
            done = end
        yield from encoding.encode_ordinary(text[done:])

    def encode(text: str) -> list[int]:
        if len(text) <= LONG_BLANKS or not LONG_SPACE.search(text):
            return encoding.encode(text, allowed_special="all")
        ids, done = [], 0
        for mark in marks.finditer(text):
            ids += [*without_marks(text[done:mark.start()]), added[mark[0]]]
            done = mark.end()
        return [*ids, *without_marks(text[done:])]

    return encode


def token_count(text: Column, ranks_file: str) -> Column:
    """Number of tokens of a text column; NULL has none.  The file must be readable on every executor."""

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        encode = byte_pair_encoder(ranks_file)
        return texts.map(lambda text: len(encode(text)) if text else 0)

    return count(text)


class Room:
    """Free room of a row of bins as a tournament tree: each node has the most below it."""

    def __init__(self, bins: int, capacity: int):
        self._leaves = 1 << max(0, bins - 1).bit_length()
        self._most = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin that has room; the bin and its free room before."""
        most, node = self._most, 1
        while node < self._leaves:
            node *= 2
            if most[node] < size:
                node += 1
        free = most[node]
        most[node] = free - size
        spot = node - self._leaves
        node //= 2
        while node:
            larger = max(most[2 * node], most[2 * node + 1])
            if most[node] == larger:
                break
            most[node] = larger
            node //= 2
        return spot, free


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size; every size must fit an empty bin."""
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    room = Room(len(sizes), capacity)
    for i in np.argsort(-sizes, kind="stable").tolist():
        bins[i], free = room.place(int(sizes[i]))
        offsets[i] = capacity - free
    return bins, offsets


def pack_sequences(docs: DataFrame, ranks_file: str, length: int = 1024, end_id: int = 0,
                   group_docs: int = GROUP_DOCS) -> DataFrame:
    """Every token of ``docs`` in one piece of a sequence of at most ``length`` tokens.

    A document is its text's ids (NULL: none) and then ``end_id``.  Returns for each piece
    ``doc_id``, ``start`` in the document, ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence, without gaps.  Repeated
    rows are documents of their own, and go to different groups if there are several.
    ``ranks_file`` must be readable on every executor.

    Groups hold about ``group_docs`` documents or 8 MB, so memory does not grow with the table.
    Rows are dealt by their place in the input, which should be read from files, so that a
    task that runs again deals them alike.
    """
    rows, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, -(-rows // group_docs), -(-size // GROUP_BYTES))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        encode = byte_pair_encoder(ranks_file)
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        pieces, rest = [], []
        sequences = 0
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"]):
            ids = np.array([*encode(text.as_py() or ""), end_id], dtype="<u4")
            for start in range(0, len(ids), length):
                part = ids[start:start + length]
                if len(part) == length:
                    pieces.append([doc_id, start, length, part.tobytes(), len(ids), sequences, 0])
                    sequences += 1
                else:
                    rest.append([doc_id, start, len(part), part.tobytes(), len(ids), 0, 0])
        bins, offsets = first_fit_decreasing(np.array([r[2] for r in rest], dtype=np.int64), length)
        for row, spot, offset in zip(rest, bins.tolist(), offsets.tolist()):
            row[5:] = sequences + spot, offset
        first = key[0].as_py() << 32
        columns = list(zip(*pieces, *rest)) if pieces or rest else [[]] * 7
        columns[5] = [first + s for s in columns[5]]
        return pa.table([pa.array(c, t) for c, t in zip(columns, _ARROW)], names=_NAMES)

    dealt = docs.select("doc_id", "text", F.pmod(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)) + F.monotonically_increasing_id(), F.lit(groups)).alias("group"))
    return dealt.groupBy("group").applyInArrow(pack, _SCHEMA)


_NAMES = [column.split()[0] for column in _SCHEMA.split(", ")]
_ARROW = [pa.binary() if column.endswith("binary") else pa.int64() for column in _SCHEMA.split(", ")]

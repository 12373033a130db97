"""Removing passages that repeat anywhere in the corpus, found with suffix arrays.

A suffix array over a whole corpus does not fit any machine, so equal passages are
first brought together.  Every window of ``length`` bytes is assigned to its
anchor, the run of ``ANCHOR`` bytes in it with the least hash; equal windows have
equal anchors.  Windows with the same anchor at the same place form a stretch of text.
Stretches whose anchor occurs once are done, and so are those that equal another as a
whole.  For the others, anchor by anchor, a suffix array gives the longest previous factor
of each window: the longest string from there that also begins earlier.  The window is a
repeat exactly if that reaches ``length`` bytes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.rows import KEYS, key_columns
from tillhouse.llm.scratch import Scratch
from tillhouse.llm.words import RangeHash, mix, slices

ANCHOR = 40
CHUNK_BYTES = 1 << 20
MOST_STRETCHES = 8192
"""An anchor with more different stretches is judged window by window instead."""
_PLACE = "_row_id bigint, _row_text bigint, start bigint, windows bigint"


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, first byte, number of windows, anchor hash and content hash of all stretches."""
    width, n = length - ANCHOR + 1, len(data) - ANCHOR + 1
    if len(data) < length:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashed = RangeHash(data)
    at = np.arange(n)
    grams = mix(hashed(at, at + ANCHOR))
    keys = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    keys[:n] = grams >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    blocks = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = n - width + 1
    anchors = (np.minimum(behind[:last], ahead[width - 1:width - 1 + last]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(last), "right") - 1
    inside = np.arange(last) + length <= offsets[text + 1]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    first = np.flatnonzero(begins)
    windows = np.flatnonzero(ends) - first + 1
    return text[first], first, windows, grams[anchors[first]], mix(hashed(first, first + windows - 1 + length))


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """``starts`` in the order of the ``length`` bytes from there, ties by place, and ranks by 1, 2, 4, ... bytes.

    The suffix array comes from prefix doubling; ``length`` must exceed 1.
    """
    levels = [data.astype(np.int32)]
    known = 1
    while 2 * known < length:
        ranks = levels[-1].astype(np.int64)
        pairs = ranks[:-known] * (int(ranks.max()) + 1) + ranks[known:]
        levels.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
        known *= 2
    ranks = levels[-1].astype(np.int64)
    return np.argsort(ranks[starts] * (int(ranks.max()) + 1) + ranks[starts + length - known], kind="stable"), levels


def common_prefixes(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many of the ``length`` bytes from ``a`` and from ``b`` agree before the first that differ."""
    common = np.zeros(len(a), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        for _ in range(2 if level == len(levels) - 1 else 1):
            more = np.flatnonzero(common + (1 << level) <= length)
            ranks, at = levels[level], common[more]
            common[more] += (ranks[a[more] + at] == ranks[b[more] + at]).astype(np.int64) << level
    return common


def longest_previous_factors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of the ascending ``starts``, the size of the longest string from there, up to ``length`` bytes,
    that also begins at an earlier one, and the index of that earlier one (no meaning for size 0).

    Of all earlier starts, the nearest one before or after in suffix order shares most.  Taking
    the starts out of a list in suffix order, last place first, leaves just these two beside each.
    """
    order, levels = suffix_order(data, starts, length)
    n = len(starts)
    line = np.concatenate([[n], order, [n]])
    links = np.empty((2, n + 1), dtype=np.int64)
    links[0, line[1:]], links[1, line[:-1]] = line[:-1], line[1:]
    common = np.zeros(n + 1, dtype=np.int64)  # with the one before in the list
    common[order[1:]] = common_prefixes(levels, starts[order[:-1]], starts[order[1:]], length)
    before, after, shared = *links.tolist(), common.tolist()
    for own in range(n - 1, -1, -1):
        left, right = before[own], after[own]
        after[left], before[right] = right, left
        if shared[right] > shared[own]:
            shared[own], shared[right], before[own] = shared[right], shared[own], right
    return np.array(shared[:n]), np.array(before[:n])


def repeated_windows(texts: list[bytes], length: int, keep_first: bool) -> list[np.ndarray]:
    """For each text, the windows that occur elsewhere in ``texts`` (earlier, with ``keep_first``)."""
    sizes = np.array([len(t) for t in texts])
    first = np.concatenate([[0], np.cumsum(sizes)])
    counts = sizes - length + 1
    before = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(before[-1]) + np.repeat(first[:-1] - before[:-1], counts)
    factors, sources = longest_previous_factors(np.frombuffer(b"".join(texts), dtype=np.uint8), starts, length)
    found = factors == length
    if not keep_first:
        # The second place of a string has the first as its source, the nearest in suffix order.
        found[sources[found]] = True
    return [np.flatnonzero(found[a:b]) for a, b in zip(before[:-1], before[1:])]


def _runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    cuts = np.flatnonzero(np.diff(places) != 1)
    return places[np.concatenate([[0], cuts + 1])], places[np.concatenate([cuts, [len(places) - 1]])]


def _find_stretches(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in slices(batch["text"]):
                text, first, windows, anchor, content = stretches(data, offsets, length)
                rows = pa.array(text + row)
                yield pa.record_batch({
                    **{key: batch[key].take(rows) for key in KEYS}, "start": pa.array(first - offsets[text]),
                    "windows": pa.array(windows), "anchor": pa.array(anchor.view(np.int64)),
                    "content": pa.array(content.view(np.int64))})

    return docs.select(*KEYS, "text").mapInArrow(find, f"{_PLACE}, anchor bigint, content bigint")


def _sift(found: DataFrame, keep_first: bool) -> DataFrame:
    """Stretches to remove whole (``whole``) and those to compare with others of their anchor.

    Rows are sorted by anchor over all partitions, so a very common anchor fills several.
    What a partition cannot know about its first and last anchor is left to the comparison.
    """
    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        edge = True
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                table = pa.Table.from_batches([batch])
                held = table if held is None else pa.concat_tables([held, table])
                anchors = held["anchor"].to_numpy()
                whole_groups = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            else:
                whole_groups = held.num_rows if held is not None else 0
            if not whole_groups:
                continue
            ready, held = held.slice(0, whole_groups), held.slice(whole_groups)
            anchors, contents = ready["anchor"].to_numpy(), ready["content"].to_numpy()
            new_anchor = np.concatenate([[True], anchors[1:] != anchors[:-1]])
            new_content = new_anchor | np.concatenate([[True], contents[1:] != contents[:-1]])
            group = np.cumsum(new_anchor) - 1
            kinds = np.bincount(group, new_content)
            copies = np.diff(np.append(np.flatnonzero(new_content), len(anchors)))[np.cumsum(new_content) - 1]
            mixed = kinds[group] > 1
            mixed |= edge & (group == 0)
            mixed |= (batch is None) & (group == group[-1])
            edge = False
            whole = (copies > 1) & ~(new_content & keep_first)
            compare = new_content & mixed
            for take, flag in ((whole, True), (compare, False)):
                if take.any():
                    part = ready.filter(pa.array(take)).drop_columns(["content"])
                    yield from part.append_column("whole", pa.array(np.full(part.num_rows, flag))).to_batches()

    order = ["anchor", "content", *KEYS, "start"]
    parts = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return found.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(
        sift, f"{_PLACE}, anchor bigint, whole boolean")


def _cut_out(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the ``wanted`` stretches."""
    lists = wanted.groupBy(*KEYS).agg(F.collect_list(F.struct("start", "windows", "anchor", "crowded")).alias("wanted"))
    found = texts.hint("merge").join(lists, KEYS).select(*KEYS, F.col("text").cast("binary").alias("text"),
                                                         F.explode("wanted").alias("at"))
    return found.select(*KEYS, "at.*", F.expr(f"substring(text, int(at.start) + 1, int(at.windows) + {length - 1})")
                        .alias("bytes"))


def _compare(cut: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Spans of stretches that repeat in another stretch of the same anchor."""
    names = [*KEYS, "start"]

    def judge(rows: list[dict]) -> pa.RecordBatch:
        out: dict[str, list] = {name: [] for name in [*names, "end"]}
        for row, windows in zip(rows, repeated_windows([r["bytes"] for r in rows], length, keep_first)):
            if len(windows):
                for first, last in zip(*_runs(windows)):
                    for key in KEYS:
                        out[key].append(row[key])
                    out["start"].append(row["start"] + int(first))
                    out["end"].append(row["start"] + int(last) + length)
        return pa.record_batch({name: pa.array(values, pa.int64()) for name, values in out.items()})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, anchor = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if size > CHUNK_BYTES and row["anchor"] != anchor:
                    yield judge(held)
                    held, size = [], 0
                held.append(row)
                size, anchor = size + len(row["bytes"]), row["anchor"]
        if held:
            yield judge(held)

    few = cut.where("NOT crowded").select(*names, "anchor", "bytes").repartition("anchor")
    return few.sortWithinPartitions("anchor", *names).mapInArrow(
        compare, "_row_id bigint, _row_text bigint, start bigint, end bigint")


def _compare_crowded(cut: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same for anchors with too many stretches for one task: equal windows meet by their digest."""
    windows = cut.where("crowded").select(*KEYS, "start", "bytes", F.explode(
        F.sequence(F.lit(0), F.col("windows").cast("int") - 1)).alias("skip"))
    windows = windows.select(*KEYS, (F.col("start") + F.col("skip")).alias("start"), F.unhex(F.md5(
        F.expr(f"substring(bytes, skip + 1, {length})"))).alias("digest"))
    groups = windows.groupBy("digest").agg(F.min(F.struct(*KEYS, "start")).alias("first"),
                                           F.count(F.lit(1)).alias("copies")).where("copies > 1")
    found = windows.join(groups, "digest")
    if keep_first:
        found = found.where(F.struct(*KEYS, "start") != F.col("first"))
    return found.select(*KEYS, "start", (F.col("start") + length).alias("end"))


def remove_repeats(docs: DataFrame, length: int = 200, keep_first: bool = False,
                   most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """Each text of ``docs`` without the bytes that lie in a repeated string of ``length`` bytes.

    A string counts as repeated if it starts at any other place of any text, overlaps
    included; with ``keep_first`` its first place (by id, then byte) keeps it.  Matches do not
    cross texts, and all strings are judged on the texts as given.  Returns ``doc_id``,
    ``n_bytes``, ``kept`` (the remaining bytes; they may no longer be valid UTF-8) and
    ``removed``, the maximal removed runs as ``start`` and ``end``, for every row.  NULL counts
    as empty; repeated rows repeat each other's text.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    texts = docs.select("doc_id", *key_columns(), F.coalesce("text", F.lit("")).alias("text"))
    sifted = scratch.keep(_sift(_find_stretches(texts, length), keep_first), "sifted")
    crowds = sifted.where("NOT whole").groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    # An anchor met by one stretch only was at the edge of a partition.
    crowds = crowds.where("n > 1").select("anchor", (F.col("n") > most_stretches).alias("crowded"))
    cut = scratch.keep(_cut_out(texts, sifted.where("NOT whole").join(crowds, "anchor"), length), "cut")
    spans = sifted.where("whole").select(*KEYS, "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))
    spans = spans.unionByName(_compare(cut, length, keep_first)).unionByName(
        _compare_crowded(cut, length, keep_first))
    spans = spans.groupBy(*KEYS).agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, runs = [], []
            for text, found in zip(batch["text"], batch["spans"].to_pylist()):
                own: list[dict] = []
                for span in sorted(found or [], key=lambda s: s["start"]):
                    if own and span["start"] <= own[-1]["end"]:
                        own[-1]["end"] = max(own[-1]["end"], span["end"])
                    else:
                        own.append(span)
                data = text.as_py()
                cuts = [0, *(edge for run in own for edge in (run["start"], run["end"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
                runs.append(own)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_bytes": pa.array([len(t.as_py()) for t in batch["text"]], pa.int64()),
                "kept": pa.array(kept, pa.binary()),
                "removed": pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})

    return texts.hint("merge").join(spans, KEYS, "left").select(
        "doc_id", F.col("text").cast("binary").alias("text"), "spans").mapInArrow(
        remove, "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start: bigint, end: bigint>>")

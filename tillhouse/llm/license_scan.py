"""Finding licence notices in documents.

Texts are read in overlapping windows of about a notice's length.  MinHash bands
over a window's word shingles retrieve the notices it may hold, and exact
containment of the notice's shingles confirms them.  Versions and relatives of a
licence share most of their words, so the ones that tell them apart must be there too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.near_dedup import band_keys, similarity_sketches
from tillhouse.llm.notices import MARKS, NOTICES
from tillhouse.llm.words import FOLDED_VALUES, RangeHash, WHITE_SPACE, shingles, slices, word_ranges, word_table

BANDS, BAND_BINS = 64, 2
"""A window that holds three quarters of a notice has a similarity of 0.43 with it at least, so
they share no band with a probability of (1 - 0.43**2)**64 = 2e-6."""
_SEPARATES = word_table(WHITE_SPACE + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def _word_shingles(data: np.ndarray, offsets: np.ndarray, size: int):
    starts, ends, first = word_ranges(data, offsets, _SEPARATES)
    return starts, ends, *shingles(RangeHash(data, FOLDED_VALUES)(starts, ends), first, size), first


class NoticeIndex:
    """Band keys, shingle sets and marks of a list of notices."""

    def __init__(self, notices: tuple[tuple[str, str], ...], size: int, marks: dict[str, str]):
        self.size = size
        self.marks = [re.compile(rf"\b(?:{marks[name]})") if name in marks else None for name, _ in notices]
        self.sets: list[np.ndarray] = []
        self.keys: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for i, (_, text) in enumerate(notices):
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            own = np.unique(_word_shingles(data, np.array([0, len(data)]), size)[2])
            if not len(own):
                raise ValueError(f"notice {i} has no words")
            self.sets.append(own)
            for key in band_keys(similarity_sketches([own], BANDS * BAND_BINS), BANDS)[0].tolist():
                self.keys[len(own)][key].add(i)
        # Notices whose words are all in a longer one: MPL-1.1 quotes the terms of Apache-2.0.
        self.within = [{j for j, other in enumerate(self.sets) if len(other) > len(own) and np.isin(own, other).all()}
                       for own in self.sets]
        self.names = [name for name, _ in notices]
        self.known = np.unique(np.concatenate(self.sets)) if self.sets else np.zeros(0, dtype=np.uint64)

    def search(self, hashes: np.ndarray, least: float, read: Callable[[int, int], str]
               ) -> list[tuple[int, int, int, float]]:
        """(notice, first shingle, last shingle, share found) of the notices in one text's shingles.

        ``read`` gives the text's words from one place to before another.
        """
        # A window without any notice's shingle agrees with none in any bin.
        hits = np.flatnonzero(np.isin(hashes, self.known))
        found: dict[int, list[tuple[int, int, float]]] = defaultdict(list)
        for length, keys in self.keys.items():
            stride = max(1, length // 2)
            width = length + stride
            last = hits // stride
            windows = np.unique(np.concatenate([last - back for back in range(-(-width // stride) + 1)]))
            windows = windows[windows >= 0] * stride
            # Fewer known shingles than a notice needs cannot hold it.
            held = np.searchsorted(hits, windows + width) - np.searchsorted(hits, windows)
            windows = windows[held >= max(1, least * length)].tolist()
            if not windows:
                continue
            parts = [hashes[w:w + width] for w in windows]
            sketches = similarity_sketches([np.unique(part) for part in parts], BANDS * BAND_BINS)
            for i, own in enumerate(band_keys(sketches, BANDS).tolist()):
                for notice in set().union(*(keys[key] for key in own if key in keys)):
                    inside = np.flatnonzero(np.isin(parts[i], self.sets[notice]))
                    share = len(np.unique(parts[i][inside])) / length
                    if share < least:
                        continue
                    a, b = windows[i] + int(inside[0]), windows[i] + int(inside[-1])
                    # A changed word hides the shingles around it, so a mark may stand just outside.
                    mark = self.marks[notice]
                    if mark is None or mark.search(read(max(0, a - self.size), b + 8 * self.size)):
                        found[notice].append((a, b, share))
        whole: dict[int, list[tuple[int, int, float]]] = {}
        for notice, places in found.items():
            merged: list[tuple[int, int, float]] = []
            for a, b, share in sorted(places):
                if merged and a <= merged[-1][1]:
                    merged[-1] = merged[-1][0], max(b, merged[-1][1]), max(share, merged[-1][2])
                else:
                    merged.append((a, b, share))
            whole[notice] = merged

        def covered(notice: int, a: int, b: int, share: float) -> bool:
            """Whether a longer notice, or a better match of the same licence, holds the place."""
            own = share, len(self.sets[notice])
            return any(x <= a and b <= y and ((better, len(self.sets[other])) > own
                                              if self.names[other] == self.names[notice]
                                              else other in self.within[notice])
                       for other, places in whole.items() for x, y, better in places)

        return [(notice, *place) for notice, places in whole.items() for place in places
                if not covered(notice, *place)]


def scan_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, least: float = 0.75,
                  size: int = 5, marks: dict[str, str] = MARKS) -> DataFrame:
    """Every place where a document holds ``least`` of a notice's word shingles and its licence's mark.

    Case and punctuation do not count.  Returns ``doc_id``, ``license``, ``notice`` (its place in
    the list), ``start`` and ``end`` (UTF-8 bytes) and ``share``; documents without a notice,
    and NULL or empty texts, give no row.  Repeated rows are scanned each.
    """
    index = NoticeIndex(notices, size, marks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, _, data, offsets in slices(batch["text"]):
                starts, ends, hashes, places, first = _word_shingles(data, offsets, size)
                hit = np.flatnonzero(np.isin(hashes, index.known))
                for i in np.unique(np.searchsorted(places, hit, "right") - 1).tolist():
                    def read(a: int, b: int) -> str:
                        spans = slice(first[i] + a, min(first[i] + b, first[i + 1]))
                        words = [data[x:y].tobytes() for x, y in zip(starts[spans], ends[spans])]
                        return b" ".join(words).decode(errors="replace").lower()

                    for notice, a, b, share in index.search(hashes[places[i]:places[i + 1]], least, read):
                        end = min(first[i] + b + size, first[i + 1]) - 1
                        rows.append((row + i, notice, int(starts[first[i] + a] - offsets[i]),
                                     int(ends[end] - offsets[i]), share))
            at, notice, start, end, share = zip(*rows) if rows else ([],) * 5
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(at, pa.int64())),
                "license": pa.array([notices[n][0] for n in notice], pa.string()),
                "notice": pa.array(notice, pa.int32()), "start": pa.array(start, pa.int64()),
                "end": pa.array(end, pa.int64()), "share": pa.array(share, pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id bigint, license string, notice int, start bigint, end bigint, share double")

"""Finding stretches of text that repeat the same words over and over.

A run is a stretch in which words ``period`` apart are equal, so each of its words
occurs in it again.  A word that occurs only once within a segment therefore belongs
to no run and splits the segment; the parts are counted anew until every word that is
left occurs twice.  Few segments survive that in ordinary text.  They are scanned lag
by lag: a run of two periods holds two places that are multiples of its lag, so
only those are compared, and pairs that match are extended to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.words import slices, word_ids, word_ranges, word_table

LEAST_WORDS = 12
PAIRS_AT_ONCE = 1 << 18
MOST_PASSES = 64
"""Segments that still split after so many passes are scanned as they are, with the same result."""
_SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repeating_segments(words: np.ndarray, text: np.ndarray, least: int) -> np.ndarray:
    """Places of the words that can be part of a run of ``least`` words, in rising order.

    ``text`` numbers the text of each word.  Each stretch of places that follow each other
    within one text is a segment whose words all occur in it at least twice.
    """
    place, segment = np.arange(len(words)), text
    settled = []
    for _ in range(MOST_PASSES):
        if not len(place):
            break
        begins = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0))
        sizes = np.diff(begins, append=len(place))
        segment = np.repeat(np.arange(len(begins)), sizes)
        enough = (sizes >= least)[segment]
        place, segment = place[enough], segment[enough]
        _, key, count = np.unique(segment * len(words) + words[place], return_inverse=True, return_counts=True)
        rare = count[key] < 2
        split = np.bincount(segment, rare, minlength=1)[segment] > 0
        settled.append(place[~split])
        place, segment = place[split & ~rare], segment[split & ~rare]
    return np.sort(np.concatenate([*settled, place]))


class CommonWords:
    """Length of the common continuation of two places, to either side.

    Blocks of 1, 2, 4, ... words are numbered by content, so a length takes one comparison
    for each size and is exact.
    """

    def __init__(self, words: np.ndarray, longest: int):
        self._blocks = [words.astype(np.int32)]
        width = 1
        while 2 * width <= longest:
            last = self._blocks[-1].astype(np.int64)
            pairs = last[:-width] << 32 | last[width:]
            self._blocks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
            width *= 2

    def after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Equal words from ``left`` and ``right`` on, where ``left`` < ``right``."""
        found = np.zeros(len(left), dtype=np.int64)
        for level in range(len(self._blocks) - 1, -1, -1):
            block = self._blocks[level]
            fits = np.flatnonzero(right + found < len(block))
            same = fits[block[(left + found)[fits]] == block[(right + found)[fits]]]
            found[same] += 1 << level
        return found

    def before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Equal words just before ``left`` and ``right``."""
        found = np.zeros(len(left), dtype=np.int64)
        for level in range(len(self._blocks) - 1, -1, -1):
            block, back = self._blocks[level], found + (1 << level)
            fits = np.flatnonzero(left >= back)
            same = fits[block[(left - back)[fits]] == block[(right - back)[fits]]]
            found[same] += 1 << level
        return found


def scan_lags(words: np.ndarray, first: np.ndarray, least: int) -> np.ndarray:
    """Start, length and period of every run of the segments that begin at ``first``.

    ``words`` holds after each segment a word that occurs nowhere else.
    """
    sizes = np.diff(first, append=len(words)) - 1
    common = CommonWords(words, int(sizes.max()))
    lags = sizes // 2
    segment = np.repeat(np.arange(len(sizes)), lags)
    lag = np.arange(len(segment)) - np.repeat(np.cumsum(lags) - lags, lags) + 1
    pairs = (sizes[segment] - 1) // lag
    total = np.cumsum(pairs)
    period, until = np.ones(len(words), dtype=np.int64), np.zeros(len(words), dtype=np.int64)
    found, begin = [], 0
    while begin < len(lag):
        done = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, "right")))
        part = slice(begin, end)
        step = np.repeat(lag[part], pairs[part])
        order = np.arange(len(step)) - np.repeat(total[part] - pairs[part] - done, pairs[part])
        left = np.repeat(first[segment[part]], pairs[part]) + order * step
        # Within a run that is known, multiples of its period only find it again.
        new = (words[left] == words[left + step]) & ((left + step >= until[left]) | (step % period[left] != 0))
        left, step = left[new], step[new]
        start = left - common.before(left, left + step)
        length = left + step + common.after(left, left + step) - start
        run = length >= np.maximum(least, 2 * step)
        found.append(np.unique(np.stack([start[run], length[run], step[run]], axis=1), axis=0))
        begin = end
        for at, size, lag_found in found[-1].tolist() if begin < len(lag) else ():
            period[at:at + size], until[at:at + size] = lag_found, at + size
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch found at several lags has the least as its period; the others are multiples.
    return runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]


def periodic_runs(words: np.ndarray, first: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """All runs of many texts: their text, and rows of start in ``words``, length and period.

    ``words`` are numbers from ``word_ids`` and ``first`` the place of each text's first word.
    Runs come in the order of start, then period.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = repeating_segments(words, text, least)
    if not len(place):
        return np.zeros(0, dtype=np.int64), np.zeros((0, 3), dtype=np.int64)
    begins = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(text[place], prepend=-1) != 0))
    ends = np.append(begins[1:], len(place))
    ended = np.insert(words[place], ends, len(words) + np.arange(len(ends)))
    runs = scan_lags(ended, begins + np.arange(len(begins)), least)
    back = np.insert(place, ends, -1)
    runs[:, 0] = back[runs[:, 0]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return text[runs[:, 0]], runs


def _kept_text(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray,
               runs: np.ndarray) -> pa.Array:
    """Each text's words, one space apart, without those that repeat a run's first period."""
    edge = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edge)[:-1] == 0
    white = word_table()[data]
    stays = ~white
    dropped = np.zeros(len(data) + 1, dtype=np.int64)
    dropped[starts[~kept]] += 1
    dropped[ends[~kept]] -= 1
    stays &= np.cumsum(dropped)[:-1] == 0
    # One separator stays after each kept word but the last one of its text.
    word = np.flatnonzero(kept)
    text = np.searchsorted(first, word, "right")
    stays[ends[word[:-1][text[1:] == text[:-1]]]] = True
    out = np.where(white, np.uint8(32), data)[stays]
    places = np.concatenate([[0], np.cumsum(stays)])[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(places), pa.py_buffer(out)).cast(pa.string())


def find_periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The repeating stretches of every row's ``text``, and the text without the repeats.

    Words are what lies between ASCII white space.  A run is a longest stretch of at least
    ``least`` words and two periods whose words ``period`` apart are equal; ``period`` is its
    smallest.  Returns ``doc_id``, ``n_words``, ``runs`` (``start`` as a word number from 0,
    ``length`` and ``period``, by start, then period) and ``collapsed``: the words one space
    apart, without those after the first period of any run.

    A NULL or empty text has no words and no runs.  Repeated rows each give a row, and other
    columns are ignored.  A task holds about 1 MB of texts at a time, or one longer text.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in slices(batch["text"]):
                starts, ends, first = word_ranges(data, offsets)
                text, runs = periodic_runs(word_ids(data, starts, ends), first, least)
                places = np.searchsorted(text, np.arange(end - begin + 1)).astype(np.int32)
                columns = [runs[:, 0] - first[text], runs[:, 1], runs[:, 2]]
                found = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUNS.value_type))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(begin, end - begin), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(pa.array(places), found),
                     _kept_text(data, offsets, starts, ends, first, runs)],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(scan, _SCHEMA)

"""Mining phrases whose words occur together more often than by chance.

Every n-gram of every text is dealt to a part by its hash.  Each part makes a
Misra-Gries summary of its n-grams with more counters than the part's occurrences
divided by the least frequency, so none that reaches that frequency is lost; a second
pass over the part counts those that survived exactly.  Memory for counting thus grows
with the frequent n-grams, not with all of them, and the many parts share the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.scratch import Scratch
from tillhouse.llm.words import FOLDED, RangeHash, mix, slices, word_ids, word_ranges, word_table

PART_BYTES = 2 << 20
"""Text for each part; a part's n-grams take about six times as much."""
SLICE_BYTES = 1 << 20
GATHERED_AT_ONCE = 1 << 16
UNKNOWN = "und"
_PIECE_ENDS = word_table(b".,;:!?\n\x0b\x0c\r")
_SEPARATES = word_table(b" \t.,;:!?\n\x0b\x0c\r")
_LINE = np.uint8(10)
_COUNTED = ["lang", "phrase", "words", "count"]


class FrequentKeys:
    """A mergeable Misra-Gries summary: after adding a mass of ``m``, every key with a count
    above ``m / (capacity + 1)`` is in ``keys``."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self.keys, self.counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counted keys, or the keys and counts of another summary."""
        keys, place = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
        total = np.zeros(len(keys), dtype=np.int64)
        np.add.at(total, place, np.concatenate([self.counts, counts]))
        if len(keys) > self._capacity:
            total -= np.partition(total, -self._capacity - 1)[-self._capacity - 1]
            keys, total = keys[total > 0], total[total > 0]
        self.keys, self.counts = keys, total

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each of ``keys`` is in the summary."""
        place = np.searchsorted(self.keys, keys)
        place[place == len(self.keys)] = 0
        return self.keys[place] == keys if len(self.keys) else np.zeros(len(keys), dtype=bool)


def _gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of many short ranges one after the other, and where each begins."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    out = np.empty(offsets[-1], dtype=np.uint8)
    for first in range(0, len(starts), GATHERED_AT_ONCE):
        part = slice(first, first + GATHERED_AT_ONCE)
        begin, end = offsets[first], offsets[min(first + GATHERED_AT_ONCE, len(starts))]
        out[begin:end] = data[np.repeat(starts[part] - offsets[:-1][part], (ends - starts)[part]) + np.arange(begin, end)]
    return out, offsets


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _ngrams(data: np.ndarray, offsets: np.ndarray, lang: np.ndarray, longest: int
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, and start, end, a text and count of each n-gram that differs in words or language.

    In the returned bytes words lie one space apart, and A-Z are lower case.
    """
    data = FOLDED[data]
    starts, ends, first = word_ranges(data, offsets, _SEPARATES)
    words = word_ids(data, starts, ends, _SEPARATES)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    piece = np.cumsum(_PIECE_ENDS[data])[starts] if len(starts) else starts
    joined = np.append((piece[1:] == piece[:-1]) & (text[1:] == text[:-1]), False)[:len(words)]
    stays = ~_SEPARATES[data]
    stays[ends[joined]] = True
    places = np.concatenate([[0], np.cumsum(stays)])
    data = np.where(_SEPARATES[data], np.uint8(32), data)[stays]
    starts, ends = places[starts], places[ends]

    found, at, head = [], np.arange(len(words)), lang[text].astype(np.int64)
    for size in range(1, longest + 1):
        if size > 1:
            more = joined[at + size - 2]
            at, head = at[more], head[more]
        _, place, head, count = np.unique(head << 32 | words[at + size - 1], return_index=True, return_inverse=True,
                                          return_counts=True)
        place = at[place]
        found.append((starts[place], ends[place + size - 1], text[place], count))
    return data, *(np.concatenate(c) for c in zip(*found))


def frequent_ngrams(docs: DataFrame, least: int = 10, longest: int = 3) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``count`` of all n-grams of up to ``longest`` words that
    occur at least ``least`` times in texts of one language.

    Rows without a phrase hold parts of the number of all words of their language.
    """
    lang = F.coalesce("lang", F.lit(UNKNOWN))
    docs = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("salt"))
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            codes, salts = langs.indices.to_numpy(), batch["salt"].to_numpy().view(np.uint64)
            for begin, end, data, offsets in slices(batch["text"], SLICE_BYTES):
                data, starts, ends, text, count = _ngrams(data, offsets, codes[begin:end], longest)
                text = text + begin
                part = mix(RangeHash(data)(starts, ends) + salts[text]) % np.uint64(parts)
                group = part.astype(np.int64) * len(langs.dictionary) + codes[text]
                order = np.argsort(group, kind="stable")
                group = group[order]
                phrases, places = _gathered(np.append(data, _LINE), starts[order], ends[order] + 1)
                phrases[places[1:] - 1] = _LINE
                runs = np.flatnonzero(np.diff(group, prepend=-1))  # of one part and language
                parts_of_runs, langs_of_runs = np.divmod(group[runs], len(langs.dictionary))
                first = np.flatnonzero(np.diff(parts_of_runs, prepend=-1))
                runs_of_rows, bounds = np.append(first, len(runs)), np.append(runs, len(group))
                entries = bounds[runs_of_rows]
                yield pa.RecordBatch.from_arrays([
                    pa.array(parts_of_runs[first]),
                    pa.ListArray.from_arrays(pa.array(runs_of_rows, pa.int32()),
                                             langs.dictionary.take(pa.array(langs_of_runs))),
                    pa.ListArray.from_arrays(pa.array(runs_of_rows, pa.int32()), pa.array(np.diff(bounds), pa.int32())),
                    _strings(phrases, places[entries]),
                    pa.ListArray.from_arrays(pa.array(entries, pa.int32()), pa.array(count[order], pa.int32()))],
                    names=["part", "langs", "sizes", "phrases", "counts"])
            pa.default_memory_pool().release_unused()

    def count(table: pa.Table) -> pa.Table:
        langs = table["langs"].combine_chunks().flatten().dictionary_encode()
        lang_of = np.repeat(langs.indices.to_numpy(), table["sizes"].combine_chunks().flatten().to_numpy())
        counts = table["counts"].combine_chunks().flatten().cast("int64").to_numpy()
        total = np.zeros(len(langs.dictionary), dtype=np.int64)

        def entries() -> Iterator[tuple]:
            done = 0
            for _, _, data, _ in slices(table["phrases"], SLICE_BYTES):
                ends = np.flatnonzero(data == _LINE)
                starts = np.concatenate([[0], ends[:-1] + 1])
                lang = lang_of[done:done + len(ends)]
                keys = mix(RangeHash(data)(starts, ends) + lang.astype(np.uint64))
                yield data, starts, ends, lang, keys, counts[done:done + len(ends)]
                done += len(ends)

        summary = FrequentKeys(int(counts.sum()) // least)
        for data, starts, ends, lang, keys, number in entries():
            summary.add(keys, number)
            spaces = np.concatenate([[0], np.cumsum(data == 32)])
            single = spaces[starts] == spaces[ends]
            np.add.at(total, lang[single], number[single])
        found = []
        for data, starts, ends, lang, keys, number in entries():
            held = summary.holds(keys)
            found.append(pa.table({"lang": lang[held], "phrase": _strings(*_gathered(data, starts[held], ends[held])),
                                   "number": number[held]}))
        exact = pa.concat_tables(found).group_by(["lang", "phrase"]).aggregate([("number", "sum")])
        exact = exact.filter(pc.greater_equal(exact["number_sum"], least))
        words = pc.add(pc.count_substring(exact["phrase"], " "), 1)
        counted = pa.table([langs.dictionary.take(exact["lang"].combine_chunks()), exact["phrase"], words.cast("int32"),
                            exact["number_sum"]], _COUNTED)
        return pa.concat_tables([counted, pa.table([
            langs.dictionary, pa.nulls(len(total), pa.string()), pa.nulls(len(total), pa.int32()), total], _COUNTED)])

    dealt = docs.mapInArrow(deal, "part bigint, langs array<string>, sizes array<int>, phrases string, counts array<int>")
    return dealt.groupBy("part").applyInArrow(count, "lang string, phrase string, words int, count bigint")


def find_collocations(docs: DataFrame, least: int = 10, longest: int = 3, inside_percent: int = 50,
                      top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts attract each other.

    Words are lower-cased (A-Z only) and lie between blanks or tabs; phrases do not cross line
    ends or any of ``.,;:!?``.  A phrase of 2 to ``longest`` words with ``a`` >= ``least`` occurrences,
    cut in two parts with ``l`` and ``r`` occurrences, scores ``floor(1000000 * a * a / (l * r))``; its
    lowest-scoring cut counts, of equal ones the first.  A phrase inside a longer one that has
    at least ``inside_percent`` of its occurrences is left out.

    Returns ``lang``, ``rank`` (by score, then ``a``, then phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``.  A NULL text is empty, a NULL language counts as ``und``, and
    repeated rows count each time.  Only ``text`` and ``lang`` are read.
    """
    counted = Scratch(docs.sparkSession, "collocations").keep(frequent_ngrams(docs, least, longest), "ngrams")
    words = counted.where("phrase IS NULL").groupBy("lang").agg(F.sum("count").alias("n"))
    known = counted.where("phrase IS NOT NULL")
    phrases = known.where("words > 1").withColumnRenamed("count", "a")

    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))) \
        .withColumn("left", F.expr("substring_index(phrase, ' ', k)")) \
        .withColumn("right", F.expr("substring_index(phrase, ' ', k - words)"))
    parts = known.select("lang", "phrase", "count")
    cuts = cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(
        parts.toDF("lang", "right", "r"), ["lang", "right"])
    # Decimals of 38 digits hold the products exactly for up to 10**15 occurrences.
    score = F.expr("(1000000 * cast(a as decimal(16, 0)) * cast(a as decimal(16, 0)))"
                   " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.first("a").alias("a"))

    inner = F.expr("""explode(flatten(transform(sequence(2, words - 1), size -> transform(
        sequence(1, words - size + 1), at -> array_join(slice(split(phrase, ' '), at, size), ' ')))))""")
    longer = phrases.where("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").where(
        f"longer IS NULL OR 100 * longer < {int(inside_percent)} * a").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")

"""Language identification with bit-sliced Bloom filters over byte n-grams.

Each slot of the filter holds one bit for every language.  The slots of an
n-gram, joined by AND, are therefore the set of all languages that contain it, so
one lookup asks every language at once.  A text's language is the one whose bit
is set most often, after taking off what its filter reports by mistake.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.words import mix, slices

UNKNOWN = "und"
N = 4
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_HASHES = 3
_WORD = 64


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's runs of 4 bytes (A-Z read as a-z), and where they begin for each text."""
    counts = np.maximum(np.diff(offsets) - N + 1, 0)
    if len(data) < N:
        return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
    low = _FOLD[data]
    codes = low[:-3] | low[1:-2] << np.uint32(8) | low[2:-1] << np.uint32(16) | low[3:] << np.uint32(24)
    whole = np.ones(len(codes), dtype=bool)
    for back in range(1, N):  # runs that would reach into the next text
        ends = offsets[1:-1] - back
        whole[ends[(ends >= 0) & (ends < len(codes))]] = False
    return codes[whole], np.concatenate([[0], np.cumsum(counts)])


@dataclass(frozen=True)
class LanguageFilters:
    """``slots[i]`` has bit ``l % 64`` of word ``l // 64`` set if language ``l`` has an n-gram there."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_share: np.ndarray
    fallback: int

    @classmethod
    def build(cls, languages: list[str], members: list[np.ndarray], fallback: int,
              bits_each: int = 16) -> LanguageFilters:
        size = 1 << max(10, int(max(map(len, members), default=0) * bits_each - 1).bit_length())
        slots = np.zeros((size, -(-len(languages) // _WORD)), dtype=np.uint64)
        false_share = np.zeros(len(languages))
        for i, codes in enumerate(members):
            bit = np.uint64(1 << i % _WORD)
            for at in cls._places(codes, size):
                slots[at, i // _WORD] |= bit
            false_share[i] = np.count_nonzero(slots[:, i // _WORD] & bit) / size
        return cls(tuple(languages), slots, false_share ** _HASHES, fallback)

    @staticmethod
    def _places(codes: np.ndarray, size: int) -> Iterator[np.ndarray]:
        hashed = mix(codes.astype(np.uint64) + np.uint64(1))
        for k in range(_HASHES):
            yield (hashed >> np.uint64(21 * k) & np.uint64(size - 1)).astype(np.int64)

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and language, the share of the text's n-grams that the language has."""
        codes, first = grams(data, offsets)
        counts = np.diff(first)
        out = np.zeros((len(counts), len(self.languages)))
        filled = np.flatnonzero(counts)
        if not len(filled):
            return out
        masks = None
        for at in self._places(codes, len(self.slots)):
            masks = self.slots[at] if masks is None else masks & self.slots[at]
        for i in range(len(self.languages)):
            hits = (masks[:, i // _WORD] >> np.uint64(i % _WORD) & np.uint64(1)).astype(np.int64)
            out[filled, i] = np.add.reduceat(hits, first[:-1][filled]) / counts[filled]
        return np.clip((out - self.false_share) / (1 - self.false_share), 0, 1)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each text's language in ``languages``, and its share."""
        shares = self.shares(data, offsets)
        best = shares.argmax(axis=1)
        score = shares[np.arange(len(best)), best]
        return np.where(score > 0, best, self.fallback), score


def learn_languages(docs: DataFrame, least_share: float = 1e-5, dominance: float = 0.25) -> LanguageFilters:
    """Filters from the ``text`` and ``lang`` of all rows with a language.

    An n-gram belongs to a language if it makes up ``least_share`` of the language's
    n-grams, so no language has over ``1 / least_share`` of them, and ``dominance`` times the
    share it has in any other language, which keeps out quotations.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            parts = defaultdict(list)
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for start, end, data, offsets in slices(batch["text"]):
                codes, first = grams(data, offsets)
                own = np.repeat(langs[start:end], np.diff(first))
                for lang in set(langs[start:end]):
                    parts[lang].append(np.unique(codes[own == lang], return_counts=True))
            for lang, more in parts.items():
                more += [found[lang]] if lang in found else []
                codes, back = np.unique(np.concatenate([c for c, _ in more]), return_inverse=True)
                sums = np.bincount(back, np.concatenate([n for _, n in more]), len(codes)).astype(np.int64)
                found[lang] = codes, sums
        for lang, (codes, counts) in found.items():
            yield pa.record_batch({"lang": pa.array([lang] * len(codes), pa.string()),
                                   "gram": pa.array(codes.astype(np.int64)), "n": pa.array(counts)})

    counts = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text").mapInArrow(
        count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(totals, "lang").where(F.col("n") >= least_share * F.col("total"))
    # At most 1 / least_share rows for each language.
    model = common.select("lang", "gram", "n", (F.col("n") / F.col("total")).alias("share"), "total").toPandas()
    model = model[model["share"] >= dominance * model.groupby("gram")["share"].transform("max")]
    sizes = model.groupby("lang")["total"].first()
    languages = sorted(sizes.index)
    members = [np.sort(model["gram"][model["lang"] == lang].to_numpy()) for lang in languages]
    fallback = max(range(len(languages)), key=lambda i: sizes[languages[i]], default=0)
    return LanguageFilters.build(languages, members, fallback)


def with_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from whole texts.

    A text that is NULL or has no letter gets ``und`` and 0, and so does every text if no
    language was learned.  One too short for an n-gram gets the commonest language and 0.
    Columns of ``docs`` with these names are replaced.
    """
    @F.arrow_udf("lang string, score double")
    def judge(text: pa.Array, letters: pa.Array) -> pa.Array:
        names = np.array([*filters.languages, UNKNOWN], dtype=object)
        best, score = np.full(len(text), len(names) - 1), np.zeros(len(text))
        asked = letters.to_numpy(zero_copy_only=False)
        if filters.languages:
            for start, end, data, offsets in slices(text):
                found, shares = filters.predict(data, offsets)
                best[start:end] = np.where(asked[start:end], found, len(names) - 1)
                score[start:end] = np.where(asked[start:end], shares, 0)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    judged = docs.withColumn("_judged", judge(F.col("text"), letters))
    return judged.withColumns({"lang_pred": F.col("_judged.lang"), "score": F.col("_judged.score")}).drop("_judged")

"""Near-duplicate documents by MinHash banding with exact verification.

Each document's set of word shingles gets a similarity sketch by rounds of hashed
bin placement: a round throws every shingle into one bin, the least hash of the
first round that reaches a bin is the bin's value, and from round ``size`` on each
round fills one bin from all shingles, so no bin stays empty.  Documents that
agree on a band of bins are candidates, and links are confirmed on the full sets.

Candidates are never all pairs of a bucket.  Each member is compared with the most
central one only, and members that are then connected need no more comparison.  The
few that stay apart are searched exactly: two similar sets share one of their rarest
shingles, and the smaller set needs to offer fewer of them than the larger one, so pages
that merely fill in the same template never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.components import components
from tillhouse.llm.rows import KEYS, key_columns, matched
from tillhouse.llm.scratch import Scratch
from tillhouse.llm.words import distinct_shingles, mix, ragged, slices

BANDS, BAND_BINS = 32, 4
"""Documents of similarity 0.75 share no band with a probability of (1 - 0.75**4)**32 = 5e-6."""
_UNNAMED = 1 << 62


def similarity_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` bins for each non-empty set of 64-bit hashes.

    Two sets agree in a bin with a probability equal to their Jaccard similarity.
    """
    elements = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bins = np.full(len(sets) * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    empty = np.ones(len(bins), dtype=bool)
    for turn in range(2 * size):
        hashed = mix(elements ^ mix(np.full(1, turn + 1, dtype=np.uint64)))
        if turn < size:
            place = owner * size + ((hashed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        else:
            place = owner * size + (turn - size)
        new = empty[place]
        np.minimum.at(bins, place[new], hashed[new])
        empty[place[new]] = False
        still = empty.reshape(-1, size).any(axis=1)[owner]
        elements, owner = elements[still], owner[still]
        if not len(elements):
            break
    return bins.reshape(-1, size)


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """A 64-bit key for each band of each sketch."""
    parts = sketches.reshape(len(sketches), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys


def _node() -> Column:
    """The document's id, or one beyond all ids made from its text."""
    return F.coalesce("doc_id", F.lit(_UNNAMED) + F.shiftrightunsigned(KEYS[1], 2)).alias("node")


def _signatures(docs: DataFrame, size: int, bands: int, bins: int) -> DataFrame:
    """Shingle count, a 128-bit hash of the shingle set, and band keys of every row."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(len(batch), dtype=np.int64)
            whole = np.zeros((2, len(batch)), dtype=np.uint64)
            keys: list[np.ndarray] = []
            for start, _, data, offsets in slices(batch["text"]):
                sets = distinct_shingles(data, offsets, size)
                sketches = band_keys(similarity_sketches([s for s in sets if len(s)], bands * bins), bands)
                filled = iter(sketches)
                for i, own in enumerate(sets, start):
                    counts[i] = len(own)
                    whole[:, i] = own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)
                    keys.append(next(filled) if len(own) else np.zeros(0, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(counts), *(pa.array(w.view(np.int64)) for w in whole),
                 ragged([k.view(np.int64) for k in keys], pa.int64())],
                names=[*batch.schema.names[:-1], "n_shingles", "set_a", "set_b", "bands"])

    return docs.select("doc_id", *key_columns(), "text").mapInArrow(
        sign, "doc_id bigint, _row_id bigint, _row_text bigint, n_shingles bigint, set_a bigint, set_b bigint, "
              "bands array<bigint>")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in slices(batch["text"], 1 << 22):
                sets = ragged([s.view(np.int64) for s in distinct_shingles(data, offsets, size)], pa.int64())
                yield pa.RecordBatch.from_arrays([batch["node"].slice(start, end - start), sets],
                                                 names=["node", "shingles"])

    return docs.select("node", "text").mapInArrow(collect, "node bigint, shingles array<bigint>")


def _similar_sizes(percent: int) -> Column:
    return 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a") \
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _stars(classes: DataFrame, scratch: Scratch) -> DataFrame:
    """Members of buckets with more than one node, each with the bucket's most central member.

    A node is central if many others are in its buckets.
    """
    members = classes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    held = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    shared = scratch.keep(members.join(held, "bucket"), "shared")
    company = shared.groupBy("node").agg(F.sum("held").alias("company"))
    shared = shared.join(company, "node")
    pivots = shared.groupBy("bucket").agg(F.min(F.struct(-F.col("company"), "node", "n_shingles")).alias("pivot"))
    return scratch.keep(shared.join(pivots, "bucket").select(
        "bucket", "node", "n_shingles", F.col("pivot.node").alias("pivot"),
        F.col("pivot.n_shingles").alias("n_pivot")), "stars")


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, as many as must meet those of a similar one.

    ``place`` counts from the rarest.  Shingles of a single set are left out: they meet nothing.
    """
    each = sets.select("node", F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    own = Window.partitionBy("node")
    ranked = each.join(counts, "shingle").select(
        "node", "shingle", F.row_number().over(own.orderBy("held", "shingle")).alias("rank"),
        F.count(F.lit(1)).over(own).alias("common"))
    info = sets.select("node", "component", "outside", F.size("shingles").cast("bigint").alias("n"))
    return ranked.join(info, "node").select(
        "shingle", (F.col("n") - F.col("common") + F.col("rank") - 1).alias("place"),
        "node", "component", "outside", "n").where(F.col("place") <= F.col("n") - F.ceil(percent * F.col("n") / 100))


def _offered(rare: DataFrame, percent: int) -> DataFrame:
    """Those of the rarest shingles by which a set finds all similar ones that are not smaller.

    Of the smaller of two similar sets, a larger part is common than of the other.
    """
    return rare.where(F.col("place") <= F.col("n") - F.ceil(2 * percent * F.col("n") / (100 + percent)))


def _links(classes: DataFrame, docs: DataFrame, size: int, percent: int, scratch: Scratch) -> DataFrame:
    """Links between different shingle sets that connect all that are similar enough."""
    stars = _stars(classes, scratch)
    asked = stars.select("node").distinct().join(classes.select("node", *KEYS), "node")
    sets = scratch.keep(_full_sets(matched(docs, asked, "inner"), size), "sets")
    pairs = stars.select(F.col("node").alias("a"), F.col("pivot").alias("b"),
                         F.col("n_shingles").alias("n_a"), F.col("n_pivot").alias("n_b"))
    pairs = pairs.where("a <> b").where(_similar_sizes(percent)).select("a", "b").distinct()
    links = scratch.keep(_confirmed(pairs, sets, percent), "links")

    labels = components(links, scratch, "first")
    named = stars.select("bucket", "node").join(labels, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component"))
    parts = named.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("held"))
    mains = parts.groupBy("bucket").agg(
        F.max(F.struct("held", "component")).alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    # Of two members of a bucket that are not connected, one at least is outside its main part.
    still = scratch.keep(named.join(mains, "bucket").groupBy("node", "component").agg(
        F.bool_or(F.col("component") != F.col("main.component")).alias("outside")), "open")
    sets_open = scratch.keep(sets.join(still, "node"), "open_sets")
    rare = scratch.keep(_rarest(sets_open, percent), "rare")
    one, two = (side.select("shingle", *[F.col(c).alias(f"{c}_{name}") for c in rare.columns if c != "shingle"])
                for side, name in ((_offered(rare, percent), "a"), (rare, "b")))
    common = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent))  # least size of the intersection
    pairs = one.join(two, "shingle").where(
        (F.col("n_a") <= F.col("n_b")) & (F.col("outside_a") | F.col("outside_b"))
        & (F.col("component_a") != F.col("component_b")) & _similar_sizes(percent)
        & (F.col("place_a") <= F.col("n_a") - common) & (F.col("place_b") <= F.col("n_b") - common))
    pairs = pairs.select(F.greatest("node_a", "node_b").alias("a"), F.least("node_a", "node_b").alias("b")).distinct()
    return links.unionByName(scratch.keep(_confirmed(pairs, sets, percent), "more_links"))


def near_duplicates(docs: DataFrame, percent: int = 75, size: int = 5,
                    bands: int = BANDS, bins: int = BAND_BINS) -> DataFrame:
    """The group of similar documents that each row of ``docs`` belongs to.

    Words are runs without ASCII white space, A-Z read as a-z; a document's set is its
    distinct runs of ``size`` words, or all its words if there are fewer.  Documents are
    linked if ``percent`` of the union of their sets is common.  Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (least id that links reach) and ``kept`` for every row,
    with the row's key.  A text without words links with nothing.  Rows that share an id are
    one document; one without an id gives way to any that has one.
    """
    scratch = Scratch(docs.sparkSession, "near")
    docs = docs.select("doc_id", "text")
    signed = scratch.keep(_signatures(docs, size, bands, bins), "signed").withColumn("node", _node())
    classes = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min(F.struct("node", *KEYS)).alias("best"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"))
    classes = scratch.keep(classes.select("set_a", "set_b", "n_shingles", "bands", "best.*"), "classes")
    labels = components(_links(classes, docs, size, percent, scratch), scratch, "labels")
    groups = classes.select("set_a", "set_b", F.col("node").alias("class")).join(
        labels.withColumnRenamed("node", "class"), "class", "left").select(
        "set_a", "set_b", F.coalesce("component", "class").alias("component"))
    found = signed.drop("bands").join(groups, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("node"))
    return found.select(
        "doc_id", "n_shingles", F.when(component < _UNNAMED, component).alias("component_id"),
        (F.col("node") == component).alias("kept"), *KEYS)


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that stay: one document of each group, with all its columns."""
    kept = near_duplicates(docs, **options).where("kept").select(*KEYS).distinct()
    return matched(docs, kept).drop(*KEYS)

"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are cut into segments of 16 bits with one table each.  A query looks up
segments at growing distance; once all segments within a distance of ``r`` have been
seen, every code that is still unseen differs by more than ``r`` bits in each
segment, so the search stops as soon as the k-th best distance is covered.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = 16
BLOCK_CODES, BLOCK_QUERIES = 8192, 4096
_CHUNK = 1 << 20
_FLIPS = [np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT), r)], dtype=np.uint16)
          for r in range(SEGMENT + 1)]


def sign_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``code``: one bit for each number of a vector, set if it is above 0.

    NULL and NaN numbers give 0; rows without a vector, or with an empty one, are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for vector in batch["vector"]:
                bits = np.array(vector.as_py(), dtype=float) > 0
                codes.append(np.packbits(np.pad(bits, (0, -len(bits) % SEGMENT))).tobytes())
            yield pa.record_batch({"id": batch["id"], "code": pa.array(codes, pa.binary())})

    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    return rows.where("id IS NOT NULL AND size(vector) > 0").mapInArrow(encode, "id bigint, code binary")


def _best(query: np.ndarray, distance: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` nearest of each query, ties by id."""
    order = np.lexsort((ids, distance, query))
    own = query[order]
    rank = np.arange(len(own)) - np.searchsorted(own, own)
    return order[rank < k]


def search_block(codes: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, distance and id of the ``k`` nearest codes other than the query's own row."""
    order = np.lexsort((ids, *codes.T))
    codes, ids = codes[order], ids[order]
    changed = np.concatenate([[True], (codes[1:] != codes[:-1]).any(axis=1)])
    rank = np.arange(len(codes)) - np.flatnonzero(changed)[np.cumsum(changed) - 1]
    codes, ids = codes[rank <= k], ids[rank <= k]  # later copies of a code are behind k others for every query
    segments = codes.shape[1]
    tables = []
    for j in range(segments):
        by_value = np.argsort(codes[:, j], kind="stable")
        tables.append((by_value, np.searchsorted(codes[by_value, j], np.arange((1 << SEGMENT) + 1))))
    found = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
    active = np.arange(len(queries))
    for radius in range(SEGMENT + 1):
        scan = len(_FLIPS[radius]) > len(codes)  # cheaper to read the rest than to look it up
        for j in range(segments):
            by_value, starts = tables[j]
            flips = _FLIPS[radius]
            step = max(1, _CHUNK // (len(codes) if scan else len(flips)))
            for part in np.split(active, range(step, len(active), step)):
                if scan:
                    query, rows = np.repeat(part, len(codes)), np.tile(np.arange(len(codes)), len(part))
                else:
                    probes = (queries[part, j][:, None] ^ flips).astype(np.int64).ravel()
                    low, counts = starts[probes], starts[probes + 1] - starts[probes]
                    query = np.repeat(np.repeat(part, len(flips)), counts)
                    skip = np.arange(len(query)) - np.repeat(np.cumsum(counts) - counts, counts)
                    rows = by_value[np.repeat(low, counts) + skip]
                apart = np.bitwise_count(codes[rows] ^ queries[query])
                # Each code counts where it is met first.
                new = (apart >= radius).all(axis=1) & (apart[:, :j] > radius).all(axis=1)
                new &= ids[rows] != query_ids[query]
                more = query[new], apart[new].sum(axis=1, dtype=np.int64), ids[rows[new]]
                found = tuple(np.concatenate(pair) for pair in zip(found, more))
                keep = _best(*found, k)
                found = tuple(values[keep] for values in found)
            if scan:
                return found
            covered = segments * radius + j
            near = np.bincount(found[0][found[1] <= covered], minlength=len(queries))
            active = active[near[active] < k]
            if not len(active):
                return found
    return found


def nearest_codes(codes: DataFrame, is_query: Column, k: int = 10, block_codes: int = BLOCK_CODES,
                  block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` codes nearest to each row that ``is_query`` selects, among all other rows.

    ``codes`` has ``id`` and ``code``, all of one length.  Returns ``query_id``, ``rank`` from 1,
    ``id`` and ``distance`` (differing bits); ties go to the smaller id, and a small table gives
    fewer than ``k``.  Blocks of queries meet blocks of codes, so no task holds either whole.
    Repeated ids are one row.
    """
    codes = codes.dropDuplicates(["id"])
    n_codes, n_queries = codes.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    deals = max(1, -(-n_codes // block_codes)), max(1, -(-n_queries // block_queries))
    own, other = (F.pmod(F.xxhash64("id"), F.lit(n)) for n in deals)
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in deals]
    index = codes.withColumn("block", own).withColumn("part", every[1])
    asked = codes.where(is_query).withColumn("part", other).withColumn("block", every[0])

    def matrix(table: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(table["code"].to_pylist()), dtype=np.uint16).reshape(table.num_rows, -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, dtype=np.int64)] * 3
        if left.num_rows and right.num_rows:
            query_ids = right["id"].to_numpy()
            found = list(search_block(matrix(left), left["id"].to_numpy(), matrix(right), query_ids, k))
            found[0] = query_ids[found[0]]
        return pa.table(dict(zip(("query_id", "distance", "id"), map(pa.array, found))))

    near = index.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(
        search, "query_id bigint, distance bigint, id bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")

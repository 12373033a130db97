"""Generic table maintenance: keyed appends, updates, status flags, restricted and
cascading deletes, insert-if-absent, upserts and generated columns.

Plain Parquet tables have no ``MERGE``: every operator here returns the new
table state (and the refused rows where there are any), to be written to a new
location.  All of them are joins against the distinct keys of the change set,
so the large table is scanned once and never sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import next_ids
from tillhouse.functions.money import TOTAL_TYPE, line_amount


def append_with_keys(target: DataFrame, rows: DataFrame, order_by: list[str],
                     defaults: dict[str, Column] | None = None, key: str = "id") -> DataFrame:
    """``target`` plus ``rows`` numbered from the next id in ``order_by`` order.

    Columns missing from ``rows`` take ``defaults`` (else NULL).
    """
    numbered = next_ids(rows, target, order_by, out=key)
    fill = defaults or {}
    cols = []
    for f in target.schema.fields:
        if f.name in numbered.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(fill.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name))
    return target.unionByName(numbered.select(*cols))


def apply_updates(target: DataFrame, changes: DataFrame, keys: list[str], seq: list[str],
                  columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` of the rows matching ``changes`` on every key; the latest
    change per key (largest ``seq``) wins and may write NULL.  Unknown keys change nothing."""
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*seq)).alias("_new"))
    j = target.join(latest.withColumn("_hit", F.lit(True)), keys, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(*[F.when(hit, F.col("_new")[c]).otherwise(F.col(c)).alias(c) if c in columns
                      else F.col(c) for c in target.columns])


def set_status(target: DataFrame, ids: DataFrame, column: str, value, key: str = "id") -> DataFrame:
    """Set ``column`` to ``value`` for the rows whose key is in ``ids`` (repeats act once)."""
    named = ids.select(F.col(key)).filter(F.col(key).isNotNull()).distinct().withColumn(
        "_hit", F.lit(True))
    j = target.join(named, key, "left")
    return j.select(*[F.when(F.col("_hit"), F.lit(value)).otherwise(F.col(c)).alias(c)
                      if c == column else F.col(c) for c in target.columns])


def delete_restricted(target: DataFrame, ids: DataFrame, children: list[tuple[DataFrame, str]],
                      key: str = "id") -> tuple[DataFrame, DataFrame]:
    """(kept rows, blocked ids): delete the named rows unless a child still refers to them.

    ``children`` are (table, column) pairs holding references to ``target.key``.
    """
    asked = ids.select(F.col(key)).filter(F.col(key).isNotNull()).distinct()
    refs = None
    for child, col in children:
        r = child.select(F.col(col).alias(key)).filter(F.col(key).isNotNull())
        refs = r if refs is None else refs.unionByName(r)
    blocked = asked.join(refs, key, "left_semi") if refs is not None else asked.limit(0)
    deleted = asked.join(blocked, key, "left_anti")
    return target.join(deleted, key, "left_anti"), blocked


def delete_cascade(parent: DataFrame, ids: DataFrame, cascades: list[tuple[DataFrame, str, str]],
                   key: str = "id") -> tuple[DataFrame, list[DataFrame]]:
    """Delete parents and, transitively, the child rows referring to them.

    ``cascades`` lists (child table, its reference column, its own key) in
    dependency order; each child's deleted keys feed the next child when its
    reference column names the previous child's key.
    """
    gone = ids.select(F.col(key).alias("_gone")).distinct()
    kept_parent = parent.join(gone.withColumnRenamed("_gone", key), key, "left_anti")
    kept = []
    for child, ref, child_key in cascades:
        doomed = child.join(gone, child[ref] == gone["_gone"], "left_semi")
        kept.append(child.join(doomed.select(child_key), child_key, "left_anti"))
        gone = doomed.select(F.col(child_key).alias("_gone"))
    return kept_parent, kept


def insert_if_absent(target: DataFrame, rows: DataFrame, any_of: list[str],
                     order_by: list[str]) -> tuple[DataFrame, DataFrame]:
    """(added rows, rejected rows): a row is rejected when any one of ``any_of`` already
    exists in ``target`` or in an earlier row of the batch (by ``order_by``)."""
    order = F.struct(*order_by)
    tagged = rows.withColumn("_order", order)
    helpers = ["_order", "_rejected"]
    exists = F.lit(False)
    for k in any_of:
        helpers += [f"_has_{k}", f"_first_{k}"]
        have = target.select(k).filter(F.col(k).isNotNull()).distinct().withColumn(f"_has_{k}",
                                                                                   F.lit(True))
        first = tagged.filter(F.col(k).isNotNull()).groupBy(k).agg(F.min("_order").alias(f"_first_{k}"))
        tagged = tagged.join(have, k, "left").join(first, k, "left")
        exists = exists | F.coalesce(F.col(f"_has_{k}"), F.lit(False)) | F.coalesce(
            F.col(f"_first_{k}") < F.col("_order"), F.lit(False))
    judged = tagged.withColumn("_rejected", exists)
    return (judged.filter(~F.col("_rejected")).drop(*helpers),
            judged.filter(F.col("_rejected")).drop(*helpers))


def upsert(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``target`` with ``rows`` inserted, or replacing the target rows of the same keys."""
    return target.join(rows.select(*keys), keys, "left_anti").unionByName(rows.select(*target.columns))


def generated_columns(df: DataFrame, table: str) -> DataFrame:
    """Stored derived columns: line ``total_price``; purchase ``quantity`` and ``total_cost``."""
    if table == "checkout_lines":
        return df.withColumn("total_price", line_amount("quantity", "selling_price").cast(TOTAL_TYPE))
    if table == "purchases":
        units = F.col("cartons").cast("bigint") * F.col("units_per_carton").cast("bigint")
        return df.withColumns({"quantity": units,
                               "total_cost": line_amount(units, F.col("unit_cost")).cast(TOTAL_TYPE)})
    raise ValueError(f"{table} has no generated columns")

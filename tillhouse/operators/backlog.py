"""The whole backlog of staff forms, decided form by form on the same tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import next_ids
from tillhouse.operators import forms, inventory, quality


@dataclass
class Backlog:
    """What each form's own job decides about its posts."""
    new_products: DataFrame
    deliveries: DataFrame
    reversals: DataFrame
    promos: DataFrame
    expenses: DataFrame
    suppliers: DataFrame
    staff: DataFrame
    staff_updates: DataFrame
    categories: DataFrame


def judge(posts: DataFrame, t) -> Backlog:
    """Every form's verdicts on ``posts``; ``t`` holds the shop tables."""
    return Backlog(
        new_products=forms.admit_new_products(posts, t.products),
        deliveries=forms.post_deliveries(posts, t.products, t.purchases),
        reversals=inventory.reverse_purchases(posts, t.purchases),
        promos=forms.post_promos(posts, t.product_promos, t.products),
        expenses=forms.record_expenses(posts, t.expenses)[0],
        suppliers=forms.admit_new_suppliers(posts, t.suppliers, t.products),
        staff=forms.admit_new_staff(posts, t.admins),
        staff_updates=forms.apply_staff_updates(posts, t.admins),
        categories=forms.admit_new_categories(posts, t.categories))


def _decided(df: DataFrame, applied: Column, reason: Column | None = None) -> DataFrame:
    return df.select("post_id", applied.alias("applied"),
                     (F.lit(None) if reason is None else reason).cast("string").alias("_reason"))


def decisions(posts: DataFrame, b: Backlog, t) -> DataFrame:
    """post_id, form, user_id, posted_at, body, applied and, for refused posts, the reason.

    The reason is the verdict of the form's job, else the first rule the post fails, else
    ``unknown_row`` for a change of something that is not there.
    """
    verdict = F.col("verdict")
    done = verdict.isin("added", "accepted", "updated")
    parts = [_decided(df, done, verdict) for df in (b.new_products, b.deliveries, b.promos, b.suppliers,
                                                    b.staff, b.staff_updates, b.categories)]
    yes = F.lit(True)
    parts.append(_decided(b.reversals, F.col("accepted")))
    parts.append(_decided(b.expenses, yes))
    parts.append(_decided(forms.matched_product_edits(posts, t.products), yes))
    parts.append(_decided(forms.delete_requests(posts, "expense_delete").join(
        t.expenses.select("id"), "id", "left_semi"), yes))
    asked = forms.delete_requests(posts, "category_delete").withColumnRenamed("id", "category_id")
    parts.append(_decided(asked.join(forms.delete_categories(posts, t.categories, t.products), "category_id"),
                          verdict == "deleted", verdict))
    known = parts[0]
    for part in parts[1:]:
        known = known.unionByName(part)
    rules = quality.quarantine_form_posts(posts).select("post_id", "first_error")
    applied = F.coalesce("applied", F.lit(False))
    verdict_given = F.when(F.col("_reason") != "invalid", F.col("_reason"))
    return posts.join(known, "post_id", "left").join(rules, "post_id").select(
        *posts.columns, applied.alias("applied"),
        F.when(~applied, F.coalesce(verdict_given, "first_error", "_reason", F.lit("unknown_row"))).alias("reason"))


def new_states(posts: DataFrame, b: Backlog, t) -> dict[str, DataFrame]:
    """Every table that the forms change, with the effects of all of them together."""
    deliveries = t.purchases.unionByName(forms.delivery_rows(b.deliveries))
    moves = b.deliveries.filter("verdict = 'accepted'").select("product_id", F.col("quantity").alias("delta")).unionByName(
        b.reversals.filter("accepted").select("product_id", (-F.col("units")).alias("delta")))
    catalogue = forms.edited_catalogue(forms.apply_product_edits(posts, t.products), t.products)
    expenses = forms.soft_deleted_table(t.expenses, forms.soft_delete_expenses(posts, t.expenses)).unionByName(
        b.expenses.drop("post_id"))
    booked = next_ids(forms.delivery_expenses(b.deliveries), expenses, ["created_at", "reason"])
    deleted = forms.delete_categories(posts, t.categories, t.products).filter("verdict = 'deleted'")
    return {
        "products": inventory.moved_stock(catalogue, moves).unionByName(forms.new_product_rows(b.new_products)),
        "purchases": deliveries.unionByName(inventory.reversal_rows(b.reversals, deliveries)),
        "product_promos": forms.after_promo_posts(b.promos, t.product_promos)[0],
        "expenses": expenses.unionByName(booked),
        "suppliers": t.suppliers.unionByName(forms.new_supplier_rows(b.suppliers)),
        "admins": forms.after_staff_updates(b.staff_updates, t.admins).unionByName(forms.new_staff_rows(b.staff)),
        "categories": t.categories.join(deleted.select(F.col("category_id").alias("id")), "id", "left_anti")
        .unionByName(forms.new_category_rows(b.categories)),
    }

"""Form posts turned into table changes: admissions, edits, deletions, expenses, deliveries.

Each job returns one verdict row per post (or per affected row) and, where
the shop's table changes, a function builds the new table state.  New ids are
the largest existing id plus the rank of the admitted post in
(posted_at, post_id) order, assigned without a single-task sort (see
:mod:`tillhouse.functions.keys`).  "Earlier post with the same key" tests use a
per-key minimum (a combinable aggregate) joined back, never a window over a
whole key.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import next_ids
from tillhouse.functions.money import TOTAL_TYPE, line_amount
from tillhouse.functions.rules import INTEGER, NUMBER, integer_of, iso_moment
from tillhouse.functions.text import field, is_object
from tillhouse.operators import quality, tables

ORDER = ["posted_at", "post_id"]
STAFF_FIELDS = {"fname": "fullname", "username": "username", "email": "email", "mobile": "phone",
                "address": "location", "gender": "gender"}
"""Fields of a staff update form and the staff columns they set."""


def _posts(form_posts: DataFrame, *forms: str) -> DataFrame:
    return form_posts.filter(F.col("form").isin(*forms))


def _order_key() -> Column:
    return F.struct("posted_at", "post_id")


def _strict_int(text: Column, to: str = "bigint") -> Column:
    return F.when(text.rlike(f"^(?:{INTEGER})\\z"), text.try_cast(to))


def _money(text: Column) -> Column:
    """A number text rounded to 2 places half away from zero, NULL when it does not fit."""
    return F.when(text.rlike(f"^(?:{NUMBER})\\z"), text.try_cast("decimal(38,18)")
                  .try_cast("decimal(10,2)"))


def normalize_catalog(form_posts: DataFrame) -> DataFrame:
    """post_id, form, normalized_name: the typed product or category name lower-cased.

    A body that is not a JSON object has no name.
    """
    posts = _posts(form_posts, "product", "category")
    name = F.when(F.col("form") == "product", field("body", "pName")).otherwise(
        field("body", "category"))
    return posts.select("post_id", "form", F.when(is_object("body"), F.lower(name)).alias("normalized_name"))


def record_expenses(form_posts: DataFrame, expenses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new expense rows keyed by post_id, refused posts with their errors)."""
    posts = _posts(form_posts, "expense")
    checked = posts.join(quality.validate_expenses(form_posts), "post_id")
    amount = _money(field("body", "amount"))
    parsed = checked.withColumn("amount", amount).withColumn(
        "errors", F.when(F.col("is_valid") & F.col("amount").isNull(),
                         F.array(F.lit("amount_out_of_range"))).otherwise(F.col("errors")))
    ok = parsed.filter(F.size("errors") == 0)
    refused = parsed.filter(F.size("errors") > 0).select("post_id", "user_id", "posted_at", "body",
                                                          "errors")
    rows = next_ids(ok, expenses, ORDER, out="id").select(
        "post_id", "id", "user_id", field("body", "reason").alias("reason"), "amount",
        F.lit("active").alias("status"),
        iso_moment(field("body", "spent_at")).alias("created_at"))
    return rows, refused


def matched_product_edits(form_posts: DataFrame, products: DataFrame) -> DataFrame:
    """post_id, posted_at, id, barcode, edit: the valid edits whose id and barcode name a product."""
    checked = _posts(form_posts, "product_edit").join(
        quality.validate_products(form_posts).filter("is_valid").select("post_id"), "post_id")
    edits = checked.select(
        "post_id", "posted_at", integer_of(field("body", "id")).alias("id"),
        field("body", "barcode").alias("barcode"),
        F.struct(
            field("body", "pName").alias("name"),
            _strict_int(field("body", "category")).alias("category_id"),
            _strict_int(field("body", "unitPerCarton"), "int").alias("unit_per_carton"),
            _money(field("body", "cartonCostPrice")).alias("carton_cost_price"),
            _money(field("body", "cartonSellingPrice")).alias("carton_selling_price"),
            _money(field("body", "unitCostPrice")).alias("unit_cost_price"),
            _money(field("body", "unitSellingPrice")).alias("unit_selling_price"),
            _strict_int(field("body", "treshold"), "int").alias("threshold"),
            F.when(field("body", "status").isin("active", "inactive"), field("body", "status"))
            .alias("status"),
            F.col("posted_at").alias("updated_at")).alias("edit"))
    return edits.join(products.select("id", "barcode"), ["id", "barcode"], "left_semi")


def apply_product_edits(form_posts: DataFrame, products: DataFrame) -> DataFrame:
    """The catalogue after valid edits, matched on id and barcode, latest edit winning."""
    latest = matched_product_edits(form_posts, products).groupBy("id").agg(
        F.max_by("edit", _order_key()).alias("e"))
    j = products.join(latest, "id", "left")
    e = F.col("e")
    hit = e.isNotNull()

    def pick(col):
        return F.when(hit, e[col]).otherwise(F.col(col))

    return j.select(
        "id", pick("name").alias("name"),
        F.when(hit & e["category_id"].isNotNull(), e["category_id"]).otherwise(F.col("category_id"))
        .alias("category_id"),
        pick("unit_per_carton").alias("unit_per_carton"),
        pick("carton_cost_price").alias("carton_cost_price"),
        pick("carton_selling_price").alias("carton_selling_price"),
        pick("unit_cost_price").alias("unit_cost_price"),
        pick("unit_selling_price").alias("unit_selling_price"),
        pick("threshold").alias("threshold"),
        F.when(hit & e["status"].isNotNull(), e["status"]).otherwise(F.col("status")).alias("status"),
        pick("updated_at").alias("updated_at"))


def edited_catalogue(edited: DataFrame, products: DataFrame) -> DataFrame:
    """The full products table with the columns of :func:`apply_product_edits` taken over."""
    return products.drop(*[c for c in edited.columns if c != "id"]).join(edited, "id").select(
        *products.columns)


def delete_requests(form_posts: DataFrame, form: str) -> DataFrame:
    """post_id, id: the delete requests of ``form`` whose body is a JSON object with an integer id."""
    return _posts(form_posts, form).filter(is_object("body")).select(
        "post_id", integer_of(field("body", "id")).alias("id")).filter(F.col("id").isNotNull())


def soft_delete_expenses(form_posts: DataFrame, expenses: DataFrame) -> DataFrame:
    """id, status: 'in_active' for every expense some delete request names."""
    named = delete_requests(form_posts, "expense_delete").select("id").distinct()
    hit = named.withColumn("_hit", F.lit(True))
    return expenses.join(hit, "id", "left").select(
        "id", F.when(F.col("_hit"), F.lit("in_active")).otherwise(F.col("status")).alias("status"))


def soft_deleted_table(expenses: DataFrame, statuses: DataFrame) -> DataFrame:
    """The expense table with the statuses of :func:`soft_delete_expenses` applied."""
    gone = statuses.filter(F.col("status") == "in_active").select("id")
    return tables.set_status(expenses, gone, "status", "in_active")


def delete_categories(form_posts: DataFrame, categories: DataFrame, products: DataFrame) -> DataFrame:
    """category_id, verdict (unknown, blocked or deleted) per distinct requested id."""
    asked = delete_requests(form_posts, "category_delete").select(F.col("id").alias("category_id")).distinct()
    known = categories.select(F.col("id").alias("category_id"), F.lit(True).alias("_known"))
    used = products.filter(F.col("category_id").isNotNull()).select("category_id").distinct() \
        .withColumn("_used", F.lit(True))
    j = asked.join(known, "category_id", "left").join(used, "category_id", "left")
    return j.select("category_id", F.when(F.col("_known").isNull(), "unknown")
                    .when(F.col("_used").isNotNull(), "blocked").otherwise("deleted").alias("verdict"))


def remove_staff(admins: DataFrame, expenses: DataFrame, hold_carts: DataFrame,
                 checkouts: DataFrame, checkout_lines: DataFrame) -> DataFrame:
    """staff_id, verdict, removed_checkouts, removed_lines for every deactivated staff member.

    A candidate still named by an expense or a held cart is blocked; otherwise
    their checkouts and those checkouts' lines go with them.
    """
    cands = admins.filter(F.col("is_active") == F.lit(False)).select(F.col("id").alias("user_id"))
    named = (expenses.select("user_id").unionByName(hold_carts.select("user_id"))
             .filter(F.col("user_id").isNotNull()).distinct().withColumn("_blocked", F.lit(True)))
    judged = cands.join(named, "user_id", "left").withColumn(
        "_removed", F.col("_blocked").isNull())
    removed_users = judged.filter("_removed").select("user_id")
    heads = checkouts.join(removed_users, "user_id", "left_semi").select(
        F.col("id").alias("sale_id"), "user_id")
    head_counts = heads.groupBy("user_id").agg(F.count(F.lit(1)).alias("_c"))
    line_counts = checkout_lines.join(heads, "sale_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_l"))
    out = judged.join(head_counts, "user_id", "left").join(line_counts, "user_id", "left")
    return out.select(
        F.col("user_id").alias("staff_id"),
        F.when(F.col("_removed"), "removed").otherwise("blocked").alias("verdict"),
        F.coalesce("_c", F.lit(0)).cast("bigint").alias("removed_checkouts"),
        F.coalesce("_l", F.lit(0)).cast("bigint").alias("removed_lines"))


def after_staff_removal(verdicts: DataFrame, admins: DataFrame, checkouts: DataFrame,
                        checkout_lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(admins, checkouts, checkout_lines) without the removed staff and their sales."""
    gone = verdicts.filter(F.col("verdict") == "removed").select(F.col("staff_id").alias("id"))
    kept_admins, (kept_checkouts, kept_lines) = tables.delete_cascade(
        admins, gone, [(checkouts, "user_id", "id"), (checkout_lines, "sale_id", "id")])
    return kept_admins, kept_checkouts, kept_lines


def _first_in_batch(df: DataFrame, key: str, eligible: Column) -> DataFrame:
    """Per ``key``: the smallest (posted_at, post_id) among eligible posts."""
    return (df.filter(eligible & F.col(key).isNotNull()).groupBy(key)
            .agg(F.min(_order_key()).alias(f"_first_{key}")))


def admit_new_products(form_posts: DataFrame, products: DataFrame) -> DataFrame:
    """post_id, verdict (invalid, exists, duplicate_in_batch, added), name, product_id, barcode."""
    posts = _posts(form_posts, "product").join(
        quality.validate_products(form_posts).select("post_id", "is_valid"), "post_id")
    posts = posts.withColumn("name", F.lower(field("body", "pName")))
    taken = products.select(F.lower("name").alias("name")).distinct().withColumn("_exists", F.lit(True))
    j = posts.join(taken, "name", "left").withColumn(
        "_exists", F.coalesce("_exists", F.lit(False)))
    first = _first_in_batch(j, "name", F.col("is_valid"))
    j = j.join(first, "name", "left")
    verdict = (F.when(~F.col("is_valid"), "invalid").when(F.col("_exists"), "exists")
               .when(F.col("_first_name") < _order_key(), "duplicate_in_batch").otherwise("added"))
    judged = j.withColumn("verdict", verdict)
    added = next_ids(judged.filter(F.col("verdict") == "added").select("post_id", "posted_at"),
                     products, ORDER, out="product_id")
    return judged.join(added.select("post_id", "product_id"), "post_id", "left").select(
        "post_id", "verdict", "name", "product_id",
        F.when(F.col("product_id").isNotNull(), F.lpad(F.col("product_id").cast("string"), 10, "0"))
        .alias("barcode"), "posted_at", "body")


def new_product_rows(admitted: DataFrame) -> DataFrame:
    """Catalogue rows for added products: stock 0, status active."""
    a = admitted.filter(F.col("verdict") == "added")
    return a.select(
        F.col("product_id").alias("id"),
        _strict_int(field("body", "category")).alias("category_id"), "name", "barcode",
        F.lit(None).cast("string").alias("image"),
        _strict_int(field("body", "unitPerCarton"), "int").alias("unit_per_carton"),
        _money(field("body", "cartonCostPrice")).alias("carton_cost_price"),
        _money(field("body", "cartonSellingPrice")).alias("carton_selling_price"),
        _money(field("body", "unitCostPrice")).alias("unit_cost_price"),
        _money(field("body", "unitSellingPrice")).alias("unit_selling_price"),
        F.lit(0).alias("quantity"),
        _strict_int(field("body", "treshold"), "int").alias("threshold"),
        F.lit(False).alias("low_stock"), F.lit("active").alias("status"),
        F.col("posted_at").alias("created_at"), F.col("posted_at").alias("updated_at"))


def admit_new_staff(form_posts: DataFrame, admins: DataFrame) -> DataFrame:
    """post_id, verdict (invalid, exists, duplicate_in_batch, added), staff_id."""
    v = quality.validate_staff(form_posts.filter(F.col("form") == "staff"))
    posts = _posts(form_posts, "staff").join(v.select("post_id", "is_valid"), "post_id").select(
        "post_id", "posted_at", "user_id", "body", "is_valid",
        field("body", "email").alias("email"), field("body", "mobile").alias("mobile"))
    emails = admins.select("email").filter(F.col("email").isNotNull()).distinct() \
        .withColumn("_e", F.lit(True))
    phones = admins.select(F.col("phone").alias("mobile")).filter(F.col("mobile").isNotNull()) \
        .distinct().withColumn("_m", F.lit(True))
    j = posts.join(emails, "email", "left").join(phones, "mobile", "left")
    exists = F.coalesce(F.col("_e"), F.lit(False)) | F.coalesce(F.col("_m"), F.lit(False))
    j = j.withColumn("_exists", exists)
    eligible = F.col("is_valid") & ~F.col("_exists")
    j = (j.join(_first_in_batch(j, "email", eligible), "email", "left")
         .join(_first_in_batch(j, "mobile", eligible), "mobile", "left"))
    dup = F.coalesce(F.col("_first_email") < _order_key(), F.lit(False)) | F.coalesce(
        F.col("_first_mobile") < _order_key(), F.lit(False))
    verdict = (F.when(~F.col("is_valid"), "invalid").when(F.col("_exists"), "exists")
               .when(dup, "duplicate_in_batch").otherwise("added"))
    judged = j.withColumn("verdict", verdict)
    added = next_ids(judged.filter(F.col("verdict") == "added").select("post_id", "posted_at"),
                     admins, ORDER, out="staff_id")
    return judged.join(added.select("post_id", "staff_id"), "post_id", "left").select(
        "post_id", "verdict", "staff_id", "posted_at", "body")


def new_staff_rows(admitted: DataFrame) -> DataFrame:
    a = admitted.filter(F.col("verdict") == "added")
    return a.select(
        F.col("staff_id").alias("id"), field("body", "fname").alias("fullname"),
        field("body", "username").alias("username"), field("body", "email").alias("email"),
        field("body", "mobile").alias("phone"), field("body", "gender").alias("gender"),
        field("body", "address").alias("location"), field("body", "role").alias("role"),
        F.lit("staff").alias("user_type"), F.lit(0).cast("bigint").alias("company_id"),
        F.lit(True).alias("is_active"), F.lit(None).cast("timestamp_ntz").alias("last_login"),
        F.col("posted_at").alias("created_at"), F.col("posted_at").alias("updated_at"))


def promo_admission(form_posts: DataFrame, product_promos: DataFrame) -> DataFrame:
    """post_id, form, product_id, busy, accepted for valid promotion posts.

    busy: the product has a promotion ending after the post, whatever its
    status or start, found as ``max(end_at) > posted_at`` per product.
    """
    valid = quality.validate_promos(form_posts).filter("is_valid").select("post_id")
    posts = _posts(form_posts, "promo", "promo_edit").join(valid, "post_id").select(
        "post_id", "form", "posted_at", integer_of(field("body", "product_id")).alias("product_id"))
    last_end = product_promos.groupBy("product_id").agg(F.max("end_at").alias("_last_end"))
    j = posts.join(last_end, "product_id", "left")
    busy = F.coalesce(F.col("_last_end") > F.col("posted_at"), F.lit(False))
    return j.select("post_id", "form", "product_id", busy.alias("busy"),
                    F.when(F.col("form") == "promo", ~busy).otherwise(busy).alias("accepted"))


def _first_come(batches):
    """Keep the posts that find their product free; rows arrive by product and posting order."""
    product = busy_until = None
    for batch in batches:
        posted, ends = (batch.column(c).cast("int64").to_pylist() for c in ("posted_at", "end_at"))
        kept = []
        for i, key in enumerate(batch.column("product_id").to_pylist()):
            if key != product:
                product, busy_until = key, posted[i]
            if busy_until <= posted[i]:
                kept.append(i)
                busy_until = max(busy_until, ends[i])
        yield batch.select(["post_id", "posted_at"]).take(pa.array(kept, "int64"))


def post_promos(form_posts: DataFrame, product_promos: DataFrame, products: DataFrame) -> DataFrame:
    """Promotion posts with their verdict, promotion id and, unless refused, the promotion's fields.

    Verdicts, the first that applies: ``invalid``, ``unknown_product``; for a new promotion ``busy``
    (its product has one that ends after the post, stored or added earlier in this run), else
    ``added``; for an edit ``not_running``, ``unknown_promo``, else ``updated``.

    Whether a post is added depends on the posts added before it.  Posts that only this can
    refuse are sorted by product and time and read once, as a stream that remembers one moment, so
    memory stays flat however many posts a product has.
    """
    valid = quality.validate_promos(form_posts).select("post_id", "is_valid")
    last_end = product_promos.groupBy("product_id").agg(F.max("end_at").alias("_last_end"))
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    promos = product_promos.select(F.col("id").alias("_edited"))
    posts = _posts(form_posts, "promo", "promo_edit").join(valid, "post_id").select(
        "post_id", "form", "posted_at", "is_valid", integer_of(field("body", "product_id")).alias("product_id"),
        F.when(F.col("form") == "promo_edit", integer_of(field("body", "id"))).alias("_named"),
        field("body", "discount_type").alias("discount_type"), field("body", "applied_to").alias("applies_to"),
        _money(field("body", "discount")).alias("discount_value"),
        iso_moment(field("body", "start_at")).alias("start_at"), iso_moment(field("body", "end_at")).alias("end_at"))
    j = (posts.join(known, "product_id", "left").join(last_end, "product_id", "left")
         .join(promos, F.col("_named") == F.col("_edited"), "left"))
    running = F.coalesce(F.col("_last_end") > F.col("posted_at"), F.lit(False))
    new = F.col("form") == "promo"
    judged = j.withColumn(
        "verdict", F.when(~F.col("is_valid") | F.col("discount_value").isNull(), "invalid")
        .when(F.col("_known").isNull(), "unknown_product").when(new & running, "busy").when(new, "open")
        .when(~running, "not_running").when(F.col("_edited").isNull(), "unknown_promo").otherwise("updated"))
    free = (judged.filter("verdict = 'open'").select("product_id", "posted_at", "post_id", "end_at")
            .repartition("product_id").sortWithinPartitions("product_id", *ORDER)
            .mapInArrow(_first_come, "post_id bigint, posted_at timestamp_ntz"))
    added = next_ids(free, product_promos, ORDER, out="_added").select("post_id", "_added")
    out = judged.join(added, "post_id", "left").withColumn(
        "verdict", F.when(F.col("verdict") != "open", F.col("verdict"))
        .when(F.col("_added").isNull(), "busy").otherwise("added"))
    done = F.col("verdict").isin("added", "updated")
    return out.select("post_id", "verdict", F.when(done, F.coalesce("_added", "_edited")).alias("promo_id"),
                      *[F.when(done, F.col(c)).alias(c) for c in ("discount_value", "start_at", "end_at")],
                      "form", "product_id", "discount_type", "applies_to", "posted_at")


def after_promo_posts(posted: DataFrame, product_promos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(promotions with the last edit of each applied and the added ones enabled, the added ones)."""
    terms = ["discount_type", "applies_to", "discount_value", "start_at", "end_at"]
    edits = posted.filter("verdict = 'updated'").select(F.col("promo_id").alias("id"), *ORDER, *terms)
    added = posted.filter("verdict = 'added'").select(
        F.col("promo_id").alias("id"), "product_id", *terms, F.lit(True).alias("status"))
    return tables.apply_updates(product_promos, edits, ["id"], ORDER, terms).unionByName(added), added


def _used_by_other(posts: DataFrame, admins: DataFrame, post_col: str, admin_col: str) -> DataFrame:
    """``posts`` with ``_other_<post_col>``: a staff member other than ``staff_id`` has that value."""
    owners = admins.filter(F.col(admin_col).isNotNull()).groupBy(F.col(admin_col).alias(post_col)).agg(
        F.min("id").alias("_lo"), F.max("id").alias("_hi"))
    other = (F.col("_lo") != F.col("staff_id")) | (F.col("_hi") != F.col("staff_id"))
    return posts.join(owners, post_col, "left").withColumn(
        f"_other_{post_col}", F.coalesce(other, F.lit(False))).drop("_lo", "_hi")


def _claimed_earlier(posts: DataFrame, open_posts: DataFrame, col: str) -> DataFrame:
    """``posts`` with ``_claimed_<col>``: an earlier open post gives another staff member that value.

    Per value, the first claim and the first by anyone but that claimant answer this for all.
    """
    claims = open_posts.groupBy(col, "staff_id").agg(F.min(_order_key()).alias("_at"))
    first = claims.groupBy(col).agg(F.min(F.struct("_at", "staff_id")).alias("_first"))
    second = claims.join(first, col).filter(F.col("staff_id") != F.col("_first.staff_id")).groupBy(col).agg(
        F.min("_at").alias("_second"))
    j = posts.join(first, col, "left").join(second, col, "left")
    rival = F.when(F.col("_first.staff_id") == F.col("staff_id"), F.col("_second")).otherwise(F.col("_first._at"))
    return j.withColumn(f"_claimed_{col}", F.coalesce(rival < _order_key(), F.lit(False))).drop("_first", "_second")


def apply_staff_updates(form_posts: DataFrame, admins: DataFrame) -> DataFrame:
    """Staff update posts with their verdict, the staff member, and whether the post wins.

    Verdicts, the first that applies: ``invalid``, ``unknown_staff``, ``taken`` (another staff member
    has the email or phone), ``duplicate_in_batch`` (an earlier post that is none of these gives it to
    another), else ``updated``.  The last updated post of a staff member wins.
    """
    valid = quality.validate_staff(form_posts.filter("form = 'staff_update'")).select("post_id", "is_valid")
    ids = admins.select(F.col("id").alias("staff_id"), F.lit(True).alias("_known"))
    posts = _posts(form_posts, "staff_update").join(valid, "post_id").select(
        *ORDER, "is_valid", F.when(F.col("is_valid"), integer_of(field("body", "id"))).alias("staff_id"),
        *[field("body", f).alias(c) for f, c in STAFF_FIELDS.items()])
    j = posts.join(ids, "staff_id", "left")
    j = _used_by_other(_used_by_other(j, admins, "email", "email"), admins, "phone", "phone")
    j = j.withColumn("verdict", F.when(~F.col("is_valid"), "invalid").when(F.col("_known").isNull(), "unknown_staff")
                     .when(F.col("_other_email") | F.col("_other_phone"), "taken").otherwise("open"))
    open_posts = j.filter("verdict = 'open'")
    j = _claimed_earlier(_claimed_earlier(j, open_posts, "email"), open_posts, "phone")
    j = j.withColumn("verdict", F.when(F.col("verdict") != "open", F.col("verdict")).when(
        F.col("_claimed_email") | F.col("_claimed_phone"), "duplicate_in_batch").otherwise("updated"))
    last = j.filter("verdict = 'updated'").groupBy("staff_id").agg(F.max(_order_key()).alias("_last"))
    wins = (F.col("verdict") == "updated") & (F.col("_last") == _order_key())
    return j.join(last, "staff_id", "left").select(
        "post_id", "verdict", F.when(F.col("_known"), F.col("staff_id")).alias("staff_id"),
        F.coalesce(wins, F.lit(False)).alias("wins"), "posted_at", *STAFF_FIELDS.values())


def after_staff_updates(judged: DataFrame, admins: DataFrame) -> DataFrame:
    """The staff table with the winning posts of :func:`apply_staff_updates` applied."""
    changes = judged.filter("wins").withColumn("id", F.col("staff_id"))
    return tables.apply_updates(admins, changes, ["id"], ORDER, list(STAFF_FIELDS.values()))


def company_requests(admins: DataFrame) -> DataFrame:
    """One profile per company id named by staff: owned by its lowest-id active admin,
    else by its lowest-id member."""
    members = admins.filter(F.col("company_id").isNotNull() & (F.col("company_id") > 0))
    rank = F.struct((~((F.col("role") == "admin") & F.coalesce("is_active", F.lit(False)))).alias("a"),
                    F.col("id").alias("i"))
    owner = members.groupBy("company_id").agg(F.min_by(F.struct("id", "email", "location", "created_at"),
                                                       rank).alias("o"))
    return owner.select(
        F.col("company_id").alias("id"), F.col("o.id").alias("admin_id"),
        F.format_string("shop %d", F.col("company_id")).alias("name"),
        F.col("o.email").alias("email"), F.col("o.location").alias("location"),
        F.lit(None).cast("string").alias("website"), F.lit(None).cast("string").alias("image"),
        F.col("o.created_at").alias("created_at"))


def post_deliveries(form_posts: DataFrame, products: DataFrame, purchases: DataFrame) -> DataFrame:
    """One verdict row per delivery post, with the delivery's figures when accepted.

    A delivery whose figures do not fit the tables, its cost as an expense included, is ``too_large``.
    """
    v = quality.validate_purchases(form_posts).select("post_id", "first_error")
    posts = _posts(form_posts, "purchase").join(v, "post_id").withColumn(
        "product_id", integer_of(field("body", "product_id")))
    cat = products.select(F.col("id").alias("product_id"), "unit_per_carton", "unit_cost_price",
                          F.lit(True).alias("_known"))
    body_pack = _strict_int(field("body", "units_per_carton"), "int")
    j = posts.join(cat, "product_id", "left").withColumns({
        "cartons": _strict_int(field("body", "carton"), "int"),
        "units_per_carton": F.when(body_pack >= 1, body_pack).otherwise(F.coalesce("unit_per_carton", F.lit(1))).cast("int"),
        "unit_cost": _money(field("body", "unit_cost_price"))})
    units = F.col("cartons").cast("bigint") * F.col("units_per_carton")
    fits = (units < 2**31) & (line_amount(units, "unit_cost") < 10**8)
    verdict = F.coalesce(F.col("first_error"), F.when(F.col("_known").isNull(), "unknown_product"),
                         F.when(~F.coalesce(fits, F.lit(False)), "too_large"), F.lit("accepted"))
    judged = j.withColumn("verdict", verdict)
    acc = judged.filter(F.col("verdict") == "accepted")
    acc = next_ids(acc, purchases, ORDER, out="purchase_id").select(
        "post_id", "purchase_id", "cartons", "units_per_carton", "unit_cost", "unit_cost_price",
        field("body", "supplyer_id").alias("_supplier"))
    acc = acc.withColumn("quantity", F.col("cartons").cast("bigint") * F.col("units_per_carton")) \
        .withColumn("total_cost", line_amount("quantity", "unit_cost").cast(TOTAL_TYPE)) \
        .withColumn("cost_direction",
                    F.when(F.col("unit_cost") > F.col("unit_cost_price"), "increase")
                    .when(F.col("unit_cost") < F.col("unit_cost_price"), "decrease"))
    out = judged.select("post_id", "verdict", "product_id", "posted_at", "user_id").join(
        acc.drop("unit_cost_price"), "post_id", "left")
    return out.select("post_id", "verdict", "purchase_id", "product_id", "cartons",
                      "units_per_carton", "unit_cost", "quantity", "total_cost", "cost_direction",
                      "posted_at", "user_id", "_supplier")


def delivery_rows(posted: DataFrame) -> DataFrame:
    """New purchases rows for the accepted deliveries of :func:`post_deliveries`."""
    return posted.filter("verdict = 'accepted'").select(
        F.col("purchase_id").alias("id"), "product_id", integer_of(F.col("_supplier")).alias("supplier_id"),
        "cartons", "units_per_carton", "unit_cost", F.lit(None).cast("string").alias("note"),
        F.lit("purchase").alias("status"), F.col("posted_at").alias("created_at"))


def delivery_expenses(posted: DataFrame, user_id: int | None = None) -> DataFrame:
    """Accepted deliveries as active expenses without ids, booked on ``user_id`` or else on the poster."""
    return posted.filter("verdict = 'accepted'").select(
        F.coalesce(F.lit(user_id).cast("bigint"), F.col("user_id")).alias("user_id"),
        F.format_string("delivery %d of product %d", F.col("purchase_id"), F.col("product_id")).alias("reason"),
        F.col("total_cost").cast("decimal(10,2)").alias("amount"), F.lit("active").alias("status"),
        F.col("posted_at").alias("created_at"))


def new_supplier_rows(admitted: DataFrame) -> DataFrame:
    return admitted.filter("verdict = 'added'").select(
        F.col("supplier_id").alias("id"), "product_id", "company", "name", "phone",
        F.lit(None).cast("string").alias("email"), "location", F.col("posted_at").alias("created_at"))


def new_category_rows(admitted: DataFrame) -> DataFrame:
    return admitted.filter("verdict = 'added'").select(
        F.col("category_id").alias("id"), "name", F.col("posted_at").alias("created_at"))


def admit_new_suppliers(form_posts: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Supplier posts with their verdict (invalid, unknown_product, added) and, if added, the new row.

    Every post counts: double submissions and companies already on file are added again.
    """
    valid = quality.validate_suppliers(form_posts).select("post_id", "is_valid")
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    posts = _posts(form_posts, "supplier").join(valid, "post_id").select(
        "post_id", "posted_at", "is_valid", integer_of(field("body", "product")).alias("product_id"),
        *[field("body", f).alias(c) for f, c in (("sName", "name"), ("sCompany", "company"), ("sPhone", "phone"),
                                                 ("sAddress", "location"))])
    judged = posts.join(known, "product_id", "left").withColumn("verdict", F.when(~F.col("is_valid"), "invalid").when(
        F.col("_known").isNull(), "unknown_product").otherwise("added"))
    added = next_ids(judged.filter("verdict = 'added'").select(*ORDER), suppliers, ORDER, out="supplier_id")
    kept = F.col("verdict") == "added"
    return judged.join(added.select("post_id", "supplier_id"), "post_id", "left").select(
        "post_id", "verdict", "supplier_id",
        *[F.when(kept, F.col(c)).alias(c) for c in ("product_id", "name", "company", "phone", "location")], "posted_at")


def admit_new_categories(form_posts: DataFrame, categories: DataFrame) -> DataFrame:
    """Category posts with their verdict (invalid, exists, duplicate_in_batch, added), name and new id.

    Names are compared in lower case and not trimmed.
    """
    valid = quality.validate_categories(form_posts).select("post_id", "is_valid")
    posts = _posts(form_posts, "category").join(valid, "post_id").select(
        "post_id", "posted_at", "is_valid", F.when(F.col("is_valid"), F.lower(field("body", "category"))).alias("name"))
    taken = categories.select(F.lower("name").alias("name")).distinct().withColumn("_taken", F.lit(True))
    judged = posts.join(taken, "name", "left")
    judged = judged.join(_first_in_batch(judged, "name", F.col("is_valid") & F.col("_taken").isNull()), "name", "left")
    judged = judged.withColumn("verdict", F.when(~F.col("is_valid"), "invalid").when(F.col("_taken"), "exists").when(
        F.col("_first_name") < _order_key(), "duplicate_in_batch").otherwise("added"))
    added = next_ids(judged.filter("verdict = 'added'").select(*ORDER), categories, ORDER, out="category_id")
    return judged.join(added.select("post_id", "category_id"), "post_id", "left").select(
        "post_id", "verdict", "name", "category_id", "posted_at")

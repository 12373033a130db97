"""Jobs that post promotions and staff updates, or the whole backlog of staff forms at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.rules import sql_field
from tillhouse.operators import alerts, backlog, forms
from tillhouse.plans.forms import VALIDATE_PROMOS_SQL, VALIDATE_STAFF_SQL
from tillhouse.sources import ShopTables, read_if_written, write_batch, write_table


def _integer_sql(name: str) -> str:
    v = sql_field(name, "f.body")
    return f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END"


def _moment_sql(name: str) -> str:
    return f"TRY_CAST(replace({sql_field(name, 'f.body')}, 'T', ' ') AS TIMESTAMP)"


POST_PROMOS_SQL = f"""
WITH RECURSIVE v AS ({VALIDATE_PROMOS_SQL}),
p AS (SELECT f.post_id, f.form, f.posted_at, v.is_valid, {_integer_sql('product_id')} AS product_id,
             {_integer_sql('id')} AS named, {_moment_sql('start_at')} AS start_at, {_moment_sql('end_at')} AS end_at,
             TRY_CAST(TRY_CAST({sql_field('discount', 'f.body')} AS DECIMAL(38,18)) AS DECIMAL(10,2)) AS discount_value
      FROM form_posts f JOIN v ON v.post_id = f.post_id),
r AS (SELECT p.*, EXISTS (SELECT 1 FROM product_promos m WHERE m.product_id = p.product_id
                          AND m.end_at > p.posted_at) AS running FROM p),
j AS (SELECT r.*, CASE WHEN NOT is_valid OR discount_value IS NULL THEN 'invalid'
                       WHEN product_id NOT IN (SELECT id FROM products) THEN 'unknown_product'
                       WHEN form = 'promo' THEN CASE WHEN running THEN 'busy' ELSE 'open' END
                       WHEN NOT running THEN 'not_running'
                       WHEN named IS NULL OR named NOT IN (SELECT id FROM product_promos) THEN 'unknown_promo'
                       ELSE 'updated' END AS verdict FROM r),
o AS (SELECT post_id, product_id, posted_at, end_at,
             ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY posted_at, post_id) AS n
      FROM j WHERE verdict = 'open'),
c AS (SELECT post_id, product_id, n, true AS added, end_at AS busy_until FROM o WHERE n = 1
      UNION ALL
      SELECT o.post_id, o.product_id, o.n, c.busy_until <= o.posted_at,
             CASE WHEN c.busy_until <= o.posted_at THEN o.end_at ELSE c.busy_until END
      FROM c JOIN o ON o.product_id = c.product_id AND o.n = c.n + 1),
i AS (SELECT j.post_id, (SELECT MAX(id) FROM product_promos)
                        + ROW_NUMBER() OVER (ORDER BY j.posted_at, j.post_id) AS promo_id
      FROM j JOIN c ON c.post_id = j.post_id WHERE c.added),
d AS (SELECT j.*, CASE WHEN verdict <> 'open' THEN verdict WHEN i.promo_id IS NULL THEN 'busy' ELSE 'added' END AS final,
             CASE WHEN verdict = 'updated' THEN named ELSE i.promo_id END AS promo_id
      FROM j LEFT JOIN i ON i.post_id = j.post_id)
SELECT post_id, final AS verdict, promo_id,
       CASE WHEN promo_id IS NOT NULL THEN discount_value END AS discount_value,
       CASE WHEN promo_id IS NOT NULL THEN start_at END AS start_at,
       CASE WHEN promo_id IS NOT NULL THEN end_at END AS end_at
FROM d
"""

APPLY_STAFF_UPDATES_SQL = f"""
WITH v AS ({VALIDATE_STAFF_SQL}),
p AS (SELECT f.post_id, f.posted_at, v.is_valid, {_integer_sql('id')} AS named,
             {sql_field('email', 'f.body')} AS email, {sql_field('mobile', 'f.body')} AS phone
      FROM form_posts f JOIN v ON v.post_id = f.post_id WHERE f.form = 'staff_update'),
j AS (SELECT p.*, CASE WHEN NOT is_valid THEN 'invalid'
                       WHEN named IS NULL OR named NOT IN (SELECT id FROM admins) THEN 'unknown_staff'
                       WHEN EXISTS (SELECT 1 FROM admins a WHERE a.id <> p.named
                                    AND (a.email = p.email OR a.phone = p.phone)) THEN 'taken'
                       ELSE 'open' END AS verdict FROM p),
k AS (SELECT post_id, posted_at, CASE WHEN verdict IN ('invalid', 'unknown_staff') THEN NULL ELSE named END AS staff_id,
             CASE WHEN verdict <> 'open' THEN verdict
                  WHEN EXISTS (SELECT 1 FROM j e WHERE e.verdict = 'open' AND e.named <> j.named
                               AND (e.email = j.email OR e.phone = j.phone)
                               AND (e.posted_at, e.post_id) < (j.posted_at, j.post_id)) THEN 'duplicate_in_batch'
                  ELSE 'updated' END AS verdict FROM j)
SELECT post_id, verdict, staff_id,
       verdict = 'updated' AND ROW_NUMBER() OVER (PARTITION BY staff_id, verdict
                                                  ORDER BY posted_at DESC, post_id DESC) = 1 AS wins
FROM k
"""


def post_promos(spark: SparkSession, folder: str, out: str | None = None,
                batch: str = "post_promos") -> DataFrame:
    """Promotion posts judged: new ones added, edits of running ones applied.

    With ``out`` the promotions table, an alert per added promotion (the notifications partition
    named by ``batch``) and the refused posts are written there.
    """
    t = ShopTables(spark, folder)
    posted = forms.post_promos(t.form_posts, t.product_promos, t.products)
    if out:
        posted = spark.read.parquet(write_table(posted, out, "promo_posts"))
        promos, added = forms.after_promo_posts(posted, t.product_promos)
        write_table(promos, out, "product_promos")
        write_batch(alerts.promotion_alerts(added), out, "notifications", batch)
        write_table(posted.filter("promo_id IS NULL"), out, "refused_promo_posts")
    return posted.select("post_id", "verdict", "promo_id", "discount_value", "start_at", "end_at")


def apply_staff_updates(spark: SparkSession, folder: str, out: str | None = None,
                        batch: str = "apply_staff_updates") -> DataFrame:
    """Staff update posts judged and, with ``out``, the staff table with the winning ones applied,
    an alert per updated post and the refused posts written there."""
    t = ShopTables(spark, folder)
    judged = forms.apply_staff_updates(t.form_posts, t.admins)
    if out:
        judged = spark.read.parquet(write_table(judged, out, "staff_updates"))
        write_table(forms.after_staff_updates(judged, t.admins), out, "admins")
        write_batch(alerts.staff_update_alerts(judged), out, "notifications", batch)
        write_table(judged.filter("verdict <> 'updated'"), out, "refused_staff_updates")
    return judged.select("post_id", "verdict", "staff_id", "wins")


def post_form_backlog(spark: SparkSession, folder: str, out: str | None = None,
                      batch: str = "post_form_backlog") -> DataFrame:
    """Posts, applied posts and refused posts per form, all forms decided on the same tables.

    With ``out`` every changed table is written there with the effects of all forms together, as
    are the refused posts with their reason, one activity row per applied post, and the ids of
    applied posts.  A later run over those tables leaves the posts with these ids out.
    """
    t = ShopTables(spark, folder)
    posts = t.form_posts
    before = read_if_written(spark, folder, "applied_form_posts")
    if before is not None:
        posts = posts.join(before, "post_id", "left_anti")
    judged = backlog.judge(posts, t)
    decided = backlog.decisions(posts, judged, t)
    if out:
        decided = spark.read.parquet(write_table(decided, out, "form_decisions"))
        for name, state in backlog.new_states(posts, judged, t).items():
            write_table(state, out, name)
        applied = decided.filter("applied")
        write_table(decided.filter("NOT applied").drop("applied"), out, "refused_form_posts")
        actions = alerts.logged_actions(applied, t.admins).withColumn("is_read", F.lit(False))
        write_batch(actions, out, "activity_logs", batch)
        ids = applied.select("post_id")
        write_table(ids if before is None else ids.unionByName(before), out, "applied_form_posts")
    applied_count = F.count_if("applied")
    return decided.groupBy("form").agg(
        F.count(F.lit(1)).alias("post_count"), applied_count.alias("applied_count"),
        (F.count(F.lit(1)) - applied_count).alias("refused_count"))

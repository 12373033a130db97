"""Jobs that check sales, read market baskets and plan purchases."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import planning
from tillhouse.plans import DEFAULT_AS_OF
from tillhouse.sources import ShopTables

RECONCILE_SALES_SQL = """
WITH l AS (SELECT sale_id, SUM(quantity * selling_price) AS s FROM checkout_lines GROUP BY 1),
c AS (SELECT c.*, l.sale_id AS has, CAST(COALESCE(l.s, 0) AS DECIMAL(20,2)) AS lines_total
      FROM checkouts c LEFT JOIN l ON l.sale_id = c.id)
SELECT id AS sale_id, user_id, total_amount, lines_total,
       CAST(total_amount - lines_total AS DECIMAL(20,2)) AS difference,
       list_filter([CASE WHEN has IS NULL THEN 'no_lines' END,
                    CASE WHEN total_amount <> lines_total THEN 'total_differs' END,
                    CASE WHEN paid_amount < total_amount THEN 'underpaid' END,
                    CASE WHEN change_given <> paid_amount - total_amount THEN 'wrong_change' END],
                   lambda x: x IS NOT NULL) AS faults
FROM c WHERE len(faults) > 0
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT l.sale_id, l.product_id FROM checkout_lines l JOIN checkouts c ON c.id = l.sale_id
           JOIN products p ON p.id = l.product_id WHERE c.status = 'completed'),
n AS (SELECT product_id, COUNT(*) AS held FROM b GROUP BY 1),
pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS both_count
          FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, both_count, na.held AS count_a, nb.held AS count_b,
       both_count::DOUBLE * (SELECT COUNT(DISTINCT sale_id) FROM b) / (na.held::DOUBLE * nb.held) AS lift
FROM pairs JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b WHERE both_count >= 2
"""


def reconcile_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose stored total, payment or change disagrees with their lines."""
    t = ShopTables(spark, folder)
    return planning.reconcile_sales(t.checkouts, t.checkout_lines)


def bought_together(spark: SparkSession, folder: str, min_count: int = 2) -> DataFrame:
    """Products that sell together, and how much more often than by chance."""
    t = ShopTables(spark, folder)
    return planning.bought_together(t.checkouts, t.checkout_lines, t.products, min_count)


def restock_plan(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """The purchase list for products at or below their threshold."""
    t = ShopTables(spark, folder)
    return planning.restock_plan(t.products, t.checkouts, t.checkout_lines, t.purchases, as_of, days)

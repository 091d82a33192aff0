"""Running caller-supplied SQL over the seven inputs.

The inputs are registered as temporary views under their own names and the
text goes to Catalyst unchanged; values travel as named parameters, never by
pasting them into the text.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import Tables

# The business-wide report in Spark SQL, for the month from :month_start to before :month_end.
# Vouchers are summed per voucher id and links per payment id before payments meet them, so
# each join has one row per key on one side, and a payment counts once for each voucher row.
BUSINESS_REPORT_SQL = """
WITH issued AS (
  SELECT trx_id AS voucher_id, count(*) AS copies, sum(amount) AS face_value
  FROM vouchers WHERE updated_at >= :month_start AND updated_at < :month_end
  GROUP BY trx_id
), linked AS (
  SELECT voucher_links.trx_id AS payment_id,
         sum(coalesce(copies, 1)) AS matches, sum(face_value) AS face_value
  FROM voucher_links LEFT JOIN issued ON t_id = voucher_id
  WHERE status = 1 AND updated_at >= :month_start AND updated_at < :month_end
    AND voucher_links.trx_id IS NOT NULL
  GROUP BY voucher_links.trx_id
), paid AS (
  SELECT trx_id AS payment_id, count(*) AS payments, sum(amount) AS amount
  FROM payments
  WHERE accepted = 1 AND contains(upper(merchant), 'IDV')
    AND updated_at >= :month_start AND updated_at < :month_end
  GROUP BY trx_id
), purchases AS (
  SELECT sum(IF(paid.payment_id IS NULL, 0, payments * coalesce(matches, 1))) AS payment_rows,
         sum(amount * coalesce(matches, 1)) AS purchase,
         sum(payments * face_value) AS vouchers,
         sum(payments * coalesce(matches, 0)) AS voucher_rows
  FROM paid LEFT JOIN linked ON paid.payment_id = linked.payment_id
  HAVING count(*) > 0
), names AS (
  SELECT id, count(*) AS listed FROM publishers GROUP BY id
), activity AS (
  SELECT publisher_id, coalesce(product IN ('idv_credit', 'idv_voucher'), false) AS redeemed,
         count(*) AS events, sum(amount) AS amount
  FROM wallet_events
  WHERE accepted = 1 AND updated_at >= :month_start AND updated_at < :month_end
  GROUP BY 1, 2
), wallet AS (
  SELECT sum(IF(redeemed, events * listed, 0)) AS redeem_rows, sum(IF(redeemed, amount * listed, 0)) AS redeem,
         sum(IF(redeemed, 0, events * listed)) AS spend_rows, sum(IF(redeemed, 0, amount * listed)) AS spend
  FROM activity JOIN names ON publisher_id = id
  HAVING count(*) > 0 AND EXISTS (SELECT 1 FROM paid)
), parts (total_trx, purchase, idv_voucher, rev_redeem, rev_spend, trx_purchase, trx_voucher, trx_redeem, trx_spend) AS (
  SELECT payment_rows, purchase, vouchers, NULL, NULL, payment_rows, voucher_rows, NULL, NULL FROM purchases
  UNION ALL SELECT NULL, NULL, NULL, redeem, spend, NULL, NULL, redeem_rows, spend_rows FROM wallet
  UNION ALL SELECT total_trx, purchase, idv_voucher, rev_redeem, rev_spend, trx_purchase, trx_voucher,
                   trx_redeem, trx_spend FROM monthly_history
  UNION ALL SELECT total_trx, purchase, idv_voucher, rev_redeem, rev_spend, trx_purchase, trx_voucher,
                   trx_redeem, trx_spend FROM external_current
)
SELECT sum(total_trx) AS total_trx, sum(purchase) AS rev_purchase, sum(idv_voucher) AS rev_voucher,
       sum(rev_redeem) AS rev_redeem, sum(rev_spend) AS rev_spending, sum(trx_purchase) AS trx_purchase,
       sum(trx_voucher) AS trx_voucher, sum(trx_redeem) AS trx_redeem, sum(trx_spend) AS trx_spend,
       sum(idv_voucher) - sum(purchase) AS margin
FROM parts
"""


def sql_query(spark: SparkSession, tables: Tables, text: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Register the inputs as views and run ``text`` with named parameters ``args``."""
    tables.register_views()
    return spark.sql(text, args=args or None)

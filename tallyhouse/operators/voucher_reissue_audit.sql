WITH issued AS (
  SELECT CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month, trx_id AS voucher_id, amount,
         row_number() OVER (PARTITION BY date_trunc('month', updated_at AT TIME ZONE 'UTC'), trx_id
                            ORDER BY updated_at, amount NULLS FIRST) AS issue
  FROM vouchers WHERE trx_id IS NOT NULL
), repeated AS (
  SELECT month, voucher_id, count(*) AS issues, count(DISTINCT amount) AS distinct_amounts,
         sum(amount) AS amount_sum, coalesce(sum(amount) FILTER (issue > 1), 0) AS later_amounts
  FROM issued GROUP BY month, voucher_id HAVING count(*) > 1
), counted AS (
  SELECT CAST(date_trunc('month', l.updated_at AT TIME ZONE 'UTC') AS DATE) AS month, l.t_id, count(*) AS pairs
  FROM voucher_links l JOIN payments p ON p.trx_id = l.trx_id
   AND date_trunc('month', p.updated_at AT TIME ZONE 'UTC') = date_trunc('month', l.updated_at AT TIME ZONE 'UTC')
  WHERE l.status = 1 AND p.accepted = 1 AND upper(p.merchant) LIKE '%IDV%'
  GROUP BY 1, 2
)
SELECT r.month, r.voucher_id, r.issues, r.distinct_amounts, CAST(r.amount_sum AS BIGINT) AS amount_sum,
       coalesce(c.pairs, 0) AS counted_links, coalesce(c.pairs, 0) * (r.issues - 1) AS extra_chain_rows,
       CAST(coalesce(c.pairs, 0) * r.later_amounts AS BIGINT) AS extra_voucher_amount
FROM repeated r LEFT JOIN counted c ON c.month = r.month AND c.t_id = r.voucher_id

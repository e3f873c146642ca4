-- Monthly cost per plan and member state over the silver_member_claims view,
-- with paid_to_billed_ratio before source_max_last_touched_at.
WITH totals AS (
  SELECT claim_month, plan_id, member_state, count(*) AS total_claims,
         count(DISTINCT member_id) AS distinct_members,
         count(DISTINCT provider_id) AS distinct_providers,
         CAST(sum(CAST(round(billed_amount * 100) AS BIGINT)) AS DECIMAL(38,0)) AS billed_c,
         CAST(sum(CAST(round(paid_amount * 100) AS BIGINT)) AS DECIMAL(38,0)) AS paid_c,
         CAST(count(paid_amount) AS DECIMAL(38,0)) AS paid_n,
         max(last_touched_at) AS source_max_last_touched_at
  FROM silver_member_claims
  GROUP BY claim_month, plan_id, member_state
)
SELECT claim_month, plan_id, member_state, total_claims, distinct_members, distinct_providers,
       CAST(billed_c AS DOUBLE) / 100 AS total_billed_amount,
       CAST(paid_c AS DOUBLE) / 100 AS total_paid_amount,
       CASE WHEN paid_n > 0 THEN
         sign(paid_c) * CAST(((2 * abs(paid_c) + paid_n) - pmod(2 * abs(paid_c) + paid_n, 2 * paid_n))
                             / (2 * paid_n) AS DECIMAL(38,0)) / 100.0 END AS average_paid_amount,
       CASE WHEN billed_c IS NULL OR paid_c IS NULL THEN NULL
            WHEN billed_c = 0 THEN 0.0
            ELSE sign(paid_c) * sign(billed_c)
                 * CAST(((2 * abs(paid_c) * 10000 + abs(billed_c))
                         - pmod(2 * abs(paid_c) * 10000 + abs(billed_c), 2 * abs(billed_c)))
                        / (2 * abs(billed_c)) AS DECIMAL(38,0)) / 10000.0 END AS paid_to_billed_ratio,
       source_max_last_touched_at
FROM totals

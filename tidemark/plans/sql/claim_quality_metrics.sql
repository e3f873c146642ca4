-- Monthly claim metrics by plan and status over the silver_member_claims view.
-- Money is summed in cents; means are rounded half up with exact integer
-- division: floor((2|s| + n) / 2n), signed.
WITH totals AS (
  SELECT claim_month, plan_id, claim_status, count(*) AS claim_count,
         sum(CAST(round(billed_amount * 100) AS BIGINT)) AS billed_c,
         sum(CAST(round(paid_amount * 100) AS BIGINT)) AS paid_c,
         CAST(sum(CAST(round(patient_responsibility * 100) AS BIGINT)) AS DECIMAL(38,0)) AS resp_c,
         CAST(count(patient_responsibility) AS DECIMAL(38,0)) AS resp_n,
         max(last_touched_at) AS source_max_last_touched_at
  FROM silver_member_claims
  GROUP BY claim_month, plan_id, claim_status
)
SELECT claim_month, plan_id, claim_status, claim_count,
       CAST(billed_c AS DOUBLE) / 100 AS total_billed_amount,
       CAST(paid_c AS DOUBLE) / 100 AS total_paid_amount,
       CASE WHEN resp_n > 0 THEN
         sign(resp_c) * CAST(((2 * abs(resp_c) + resp_n) - pmod(2 * abs(resp_c) + resp_n, 2 * resp_n))
                             / (2 * resp_n) AS DECIMAL(38,0)) / 100.0 END
         AS average_patient_responsibility,
       source_max_last_touched_at
FROM totals

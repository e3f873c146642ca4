-- Paid cost and high-cost claims per month, provider specialty and provider
-- state over the silver_member_claims view.
WITH totals AS (
  SELECT claim_month, provider_specialty, provider_state, count(*) AS total_claims,
         count(DISTINCT provider_id) AS distinct_providers,
         count(DISTINCT member_id) AS distinct_members,
         sum(CAST(round(paid_amount * 100) AS BIGINT)) AS paid_c,
         CAST(sum(CAST(round(patient_responsibility * 100) AS BIGINT)) AS DECIMAL(38,0)) AS resp_c,
         CAST(count(patient_responsibility) AS DECIMAL(38,0)) AS resp_n,
         count_if(is_high_cost_claim) AS high_cost_claim_count,
         max(last_touched_at) AS source_max_last_touched_at
  FROM silver_member_claims
  GROUP BY claim_month, provider_specialty, provider_state
)
SELECT claim_month, provider_specialty, provider_state, total_claims, distinct_providers,
       distinct_members, CAST(paid_c AS DOUBLE) / 100 AS total_paid_amount,
       CASE WHEN resp_n > 0 THEN
         sign(resp_c) * CAST(((2 * abs(resp_c) + resp_n) - pmod(2 * abs(resp_c) + resp_n, 2 * resp_n))
                             / (2 * resp_n) AS DECIMAL(38,0)) / 100.0 END
         AS average_patient_responsibility,
       high_cost_claim_count, source_max_last_touched_at
FROM totals

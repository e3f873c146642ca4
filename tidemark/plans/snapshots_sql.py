"""Reference SQL (DuckDB dialect) of the month-end reports.

States what the reports return by looking up every claim and member version for
every month, which is plain to read but far too slow for large feeds.
"""

from __future__ import annotations

from tidemark.plans.model import CLAIMS, MEMBERS
from tidemark.plans.reference_sql import _cents, _date, _history

_VERSIONS = f"""WITH members AS ({_history(MEMBERS, "bm")}),
claims AS (
  SELECT claim_id, member_id, provider_id, upper(trim(claim_status)) AS status, {_cents("paid_amount")} AS cents,
         date_trunc('month', {_date("service_date")}) AS month,
         CAST(valid_from AS TIMESTAMP) AS since, coalesce(CAST(valid_to AS TIMESTAMP), TIMESTAMP '9999-01-01') AS until
  FROM ({_history(CLAIMS, "bc")})
  WHERE member_id IS NOT NULL AND provider_id IS NOT NULL AND paid_amount >= 0
),
plans AS (
  SELECT member_id, plan_id, CAST(valid_from AS TIMESTAMP) AS since,
         coalesce(CAST(valid_to AS TIMESTAMP), TIMESTAMP '9999-01-01') AS until
  FROM members
),
arrivals AS (
  SELECT date_trunc('month', CAST(min(received_at) AS TIMESTAMP)) AS first, CAST(max(received_at) AS TIMESTAMP) AS last
  FROM claim_feed
)"""

MEMBER_COST_FEATURES = _VERSIONS + """,
snapshots AS (
  SELECT unnest(generate_series(first + INTERVAL 1 MONTH, last, INTERVAL 1 MONTH)) AS day, last FROM arrivals
),
enrolled AS (
  SELECT day, last, member_id, plan_id FROM snapshots JOIN plans ON since < day AND until >= day
),
past AS (
  SELECT day, member_id, count(*) AS claims, count(*) FILTER (status = 'DENIED') AS denied,
         count(DISTINCT provider_id) AS providers, sum(cents) AS cents
  FROM snapshots JOIN claims ON since < day AND until >= day AND month < day AND month >= day - INTERVAL 12 MONTH
  GROUP BY ALL
),
coming AS (
  SELECT day, member_id, sum(cents) AS cents
  FROM snapshots JOIN claims ON until = TIMESTAMP '9999-01-01' AND month >= day AND month < day + INTERVAL 6 MONTH
  GROUP BY ALL
)
SELECT CAST(day AS DATE) AS snapshot_date, member_id, plan_id,
       coalesce(p.claims, 0) AS claim_count, coalesce(p.denied, 0) AS denied_count,
       coalesce(p.providers, 0) AS provider_count, CAST(coalesce(p.cents, 0) AS DOUBLE) / 100 AS paid_amount,
       CASE WHEN day + INTERVAL 6 MONTH <= last THEN CAST(coalesce(c.cents, 0) AS DOUBLE) / 100 END AS next_paid_amount
FROM enrolled LEFT JOIN past p USING (day, member_id) LEFT JOIN coming c USING (day, member_id)"""

COST_PER_MEMBER_MONTH = _VERSIONS + """,
current_claims AS (SELECT * FROM claims WHERE until = TIMESTAMP '9999-01-01' AND month IS NOT NULL),
months AS (SELECT DISTINCT month FROM current_claims),
enrolled AS (
  SELECT month, member_id, plan_id
  FROM months JOIN plans ON since < month + INTERVAL 1 MONTH AND until >= month + INTERVAL 1 MONTH
),
members_by_plan AS (SELECT month, plan_id, true AS is_enrolled, count(*) AS members FROM enrolled GROUP BY ALL),
claims_by_plan AS (
  SELECT c.month, e.plan_id, e.member_id IS NOT NULL AS is_enrolled, count(*) AS claims, sum(cents) AS cents
  FROM current_claims c LEFT JOIN enrolled e ON c.month = e.month AND c.member_id = e.member_id
  GROUP BY ALL
)
SELECT CAST(coalesce(m.month, c.month) AS DATE) AS claim_month, coalesce(m.plan_id, c.plan_id) AS plan_id,
       coalesce(m.is_enrolled, c.is_enrolled) AS is_enrolled, coalesce(members, 0) AS member_count,
       coalesce(claims, 0) AS claim_count, CAST(coalesce(cents, 0) AS DOUBLE) / 100 AS total_paid_amount,
       CAST(coalesce(cents, 0) AS DOUBLE) / 100 / nullif(members, 0) AS paid_per_member
FROM members_by_plan m FULL JOIN claims_by_plan c
  ON m.month = c.month AND m.plan_id IS NOT DISTINCT FROM c.plan_id AND m.is_enrolled = c.is_enrolled"""

EXPECTED_FINAL_COST = _VERSIONS + """,
ends AS (
  SELECT unnest(generate_series(LEAST(first, (SELECT min(month) FROM claims)), last, INTERVAL 1 MONTH)) AS month_end,
         date_trunc('month', last) AS final
  FROM arrivals
),
known AS (
  SELECT month, date_diff('month', month, month_end) AS age, sum(cents) AS cents
  FROM ends JOIN claims ON month <= month_end AND since < month_end + INTERVAL 1 MONTH AND until >= month_end + INTERVAL 1 MONTH
  GROUP BY ALL
),
grid AS (
  SELECT s.month, date_diff('month', s.month, month_end) AS age, date_diff('month', s.month, final) AS age_now
  FROM (SELECT DISTINCT month FROM known) s JOIN ends ON s.month <= month_end
),
triangle AS (SELECT g.*, coalesce(cents, 0) AS cents FROM grid g LEFT JOIN known k ON g.month = k.month AND g.age = k.age),
growth AS (
  SELECT a.age, CASE WHEN sum(a.cents) = 0 THEN 1 ELSE CAST(sum(b.cents) AS DOUBLE) / sum(a.cents) END AS factor
  FROM triangle a JOIN triangle b ON a.month = b.month AND b.age = a.age + 1
  GROUP BY a.age
),
latest AS (
  SELECT month, age, CAST(cents AS DOUBLE) / 100 AS paid,
         coalesce((SELECT product(factor) FROM growth g WHERE g.age >= t.age), 1) AS factor
  FROM triangle t WHERE age = age_now
)
SELECT CAST(month AS DATE) AS service_month, CAST(age AS INTEGER) AS months_developed, paid AS paid_to_date,
       factor AS growth_factor, paid * factor AS expected_paid_amount
FROM latest"""

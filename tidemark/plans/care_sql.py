"""Reference SQL (DuckDB dialect) of the reports on care, the claims release and the alerts on pending claims."""

from __future__ import annotations

from tidemark.plans.model import CLAIMS
from tidemark.plans.reference_sql import WITH_MEMBER_CLAIMS, _cents, _history

EPISODES_OF_CARE = WITH_MEMBER_CLAIMS + f""",
dated AS (SELECT * FROM member_claims WHERE service_date IS NOT NULL),
firsts AS (
  SELECT DISTINCT member_id, service_date AS episode_start FROM dated d
  WHERE NOT EXISTS (
    SELECT 1 FROM dated e
    WHERE e.member_id = d.member_id AND e.service_date < d.service_date AND e.service_date >= d.service_date - 30
  )
)
SELECT d.member_id, f.episode_start, max(service_date) AS episode_end, count(*) AS claim_count,
       count(DISTINCT provider_id) AS provider_count, sum({_cents("paid_amount")})::DOUBLE / 100 AS total_paid_amount
FROM dated d ASOF JOIN firsts f ON d.member_id = f.member_id AND d.service_date >= f.episode_start
GROUP BY ALL"""

PROVIDER_COST_INDEX = WITH_MEMBER_CLAIMS + """,
paid AS (
  SELECT *, avg(paid_amount) OVER (PARTITION BY procedure_code) AS usual
  FROM member_claims WHERE claim_status = 'PAID' AND procedure_code IS NOT NULL
)
SELECT provider_id, provider_specialty, count(*) AS claim_count, sum(paid_amount) AS actual_paid_amount,
       sum(usual) AS expected_paid_amount,
       CASE WHEN sum(usual) <> 0 THEN sum(paid_amount) / sum(usual) END AS cost_index
FROM paid GROUP BY provider_id, provider_specialty"""

ANONYMOUS_CLAIMS_RELEASE = WITH_MEMBER_CLAIMS + """,
people AS (
  SELECT DISTINCT member_id, year(date_of_birth)::INT AS y, (year(date_of_birth) // 10 * 10)::INT AS d, member_state AS s, plan_id AS p
  FROM member_claims
),
level0 AS (SELECT *, count(*) OVER (PARTITION BY y, s, p) >= 5 AS placed FROM people),
level1 AS (SELECT * EXCLUDE placed, count(*) OVER (PARTITION BY d, s, p) >= 5 AS placed FROM level0 WHERE NOT placed),
level2 AS (SELECT * EXCLUDE placed, count(*) OVER (PARTITION BY d, p) >= 5 AS placed FROM level1 WHERE NOT placed),
level3 AS (SELECT * EXCLUDE placed, count(*) OVER (PARTITION BY p) >= 5 AS placed FROM level2 WHERE NOT placed),
released AS (
  SELECT member_id, 0 AS level, y AS birth_year_from, y AS birth_year_to, s AS state FROM level0 WHERE placed
  UNION ALL SELECT member_id, 1, d, d + 9, s FROM level1 WHERE placed
  UNION ALL SELECT member_id, 2, d, d + 9, NULL FROM level2 WHERE placed
  UNION ALL SELECT member_id, 3, NULL, NULL, NULL FROM level3 WHERE placed
)
SELECT level, birth_year_from, birth_year_to, state AS member_state, plan_id, claim_month, provider_specialty,
       diagnosis_code, procedure_code, claim_status, paid_amount
FROM member_claims JOIN released USING (member_id)"""

UNDECIDED_CLAIMS_ALERT = f"""WITH versions AS (
  SELECT claim_id, valid_from AS since, coalesce(upper(trim(claim_status)) = 'PENDING', false) AS pending
  FROM ({_history(CLAIMS, "bc")})
),
waits AS (
  SELECT claim_id, since,
         (SELECT min(d.since) FROM versions d WHERE d.claim_id = v.claim_id AND NOT d.pending AND d.since > v.since) AS decided
  FROM versions v
  WHERE pending AND NOT coalesce(
    (SELECT arg_max(b.pending, b.since) FROM versions b WHERE b.claim_id = v.claim_id AND b.since < v.since), false)
)
SELECT claim_id, since AS pending_since, since + INTERVAL 30 DAY AS alert_due_at
FROM waits
WHERE since + INTERVAL 30 DAY < (SELECT max(received_at) FROM claim_feed)
  AND (decided IS NULL OR decided > since + INTERVAL 30 DAY)"""


CLAIMS_AWAITING_MEMBER_ALERT = """WITH pairs AS (
  SELECT claim_id, member_id, min(received_at) AS first_received_at
  FROM claim_feed WHERE claim_id IS NOT NULL AND member_id IS NOT NULL GROUP BY ALL
)
SELECT *, first_received_at + INTERVAL 30 DAY AS alert_due_at
FROM pairs p
WHERE first_received_at + INTERVAL 30 DAY
      < greatest((SELECT max(received_at) FROM claim_feed), (SELECT max(received_at) FROM member_feed))
  AND NOT EXISTS (
    SELECT 1 FROM member_feed m
    WHERE m.member_id = p.member_id AND m.received_at <= p.first_received_at + INTERVAL 30 DAY
  )"""

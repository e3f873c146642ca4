-- Silver enrichment over the bronze views: valid claims joined to members and
-- providers.  claim_month is the timestamp of midnight UTC on the first day of
-- the service month.  The hint keeps claims where they are while providers are few.
WITH claims AS (
  SELECT claim_id, member_id, provider_id,
         CASE WHEN trim(service_date) RLIKE '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$'
              THEN try_to_date(trim(service_date), 'yyyy-M-d') END AS service_date,
         diagnosis_code, procedure_code, billed_amount, paid_amount,
         upper(trim(claim_status)) AS claim_status,
         source_file, ingested_at, record_source
  FROM bronze_claims
  WHERE claim_id IS NOT NULL AND member_id IS NOT NULL AND provider_id IS NOT NULL
    AND paid_amount IS NOT NULL AND paid_amount >= 0
),
members AS (
  SELECT member_id, full_name AS member_name,
         CASE WHEN trim(date_of_birth) RLIKE '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$'
              THEN try_to_date(trim(date_of_birth), 'yyyy-M-d') END AS date_of_birth,
         gender, initcap(trim(city)) AS member_city, upper(trim(state)) AS member_state,
         plan_id, ingested_at AS member_touched_at
  FROM bronze_members WHERE member_id IS NOT NULL
),
providers AS (
  SELECT provider_id, provider_name, initcap(trim(specialty)) AS provider_specialty, npi,
         initcap(trim(city)) AS provider_city, upper(trim(state)) AS provider_state,
         ingested_at AS provider_touched_at
  FROM bronze_providers WHERE provider_id IS NOT NULL
)
SELECT /*+ BROADCAST(p) */
       c.claim_id, c.member_id, m.member_name, m.date_of_birth, m.gender, m.member_city,
       m.member_state, m.plan_id, c.provider_id, p.provider_name, p.provider_specialty, p.npi,
       p.provider_city, p.provider_state, c.service_date,
       make_timestamp(year(c.service_date), month(c.service_date), 1, 0, 0, 0, 'UTC') AS claim_month,
       c.diagnosis_code, c.procedure_code, c.claim_status, c.billed_amount, c.paid_amount,
       CAST(CAST(round(c.billed_amount * 100) AS BIGINT) - CAST(round(c.paid_amount * 100) AS BIGINT)
            AS DOUBLE) / 100 AS patient_responsibility,
       c.paid_amount >= 200 AS is_high_cost_claim,
       c.source_file, c.ingested_at,
       greatest(coalesce(c.ingested_at, timestamp_seconds(-2208988800)),
                coalesce(m.member_touched_at, timestamp_seconds(-2208988800)),
                coalesce(p.provider_touched_at, timestamp_seconds(-2208988800))) AS last_touched_at,
       c.record_source
FROM claims c
LEFT JOIN members m ON c.member_id = m.member_id
LEFT JOIN providers p ON c.provider_id = p.provider_id

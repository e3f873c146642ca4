"""Reference SQL (DuckDB dialect) stating what the main reports return.

These statements run over the feed tables registered as views named
``claim_feed``, ``member_feed`` and ``provider_feed``.  They restate each
report in plain set-based SQL - the bronze rule, for instance, finds the start
of the current content's run from the last different accepted version rather
than with the window chain the Spark operator uses - so comparing the two is
a real check.  Money is summed in integer cents and rounded half up with
integer division, the same exact arithmetic the reports promise.
"""

from __future__ import annotations

from tidemark.plans.model import CLAIMS, MEMBERS, PROVIDERS
from tidemark.sources.spec import FeedSpec


def _bronze_ctes(spec: FeedSpec, prefix: str, cut: str | None = None) -> str:
    """Bronze state CTEs of one feed, over batches received at or before ``cut``."""
    source = (
        spec.feed_table
        if cut is None
        else f"(SELECT * FROM {spec.feed_table} WHERE received_at <= {cut}) AS {spec.feed_table}"
    )
    key = spec.key
    cols = ", ".join(spec.columns)
    hashed = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '<null>')" for c in spec.columns)
    content_cols = ", ".join(f"c.{c}" for c in spec.columns)
    return f"""
{prefix}_lines AS (
  SELECT {cols}, source_file, received_at,
         sha256(concat_ws('||', {hashed})) AS record_hash
  FROM {source}
),
{prefix}_batch AS (
  SELECT {key}, received_at, count(DISTINCT record_hash) AS n_contents
  FROM {prefix}_lines WHERE {key} IS NOT NULL GROUP BY {key}, received_at
),
{prefix}_accepted AS (
  SELECT l.{key}, l.received_at, l.record_hash, min(l.source_file) AS source_file
  FROM {prefix}_lines l JOIN {prefix}_batch b
    ON l.{key} = b.{key} AND l.received_at = b.received_at
  WHERE b.n_contents = 1
  GROUP BY l.{key}, l.received_at, l.record_hash
),
{prefix}_final AS (
  SELECT {key}, arg_max(record_hash, received_at) AS record_hash
  FROM {prefix}_accepted GROUP BY {key}
),
{prefix}_last_other AS (
  SELECT a.{key}, max(a.received_at) AS other_at
  FROM {prefix}_accepted a JOIN {prefix}_final f ON a.{key} = f.{key}
  WHERE a.record_hash <> f.record_hash GROUP BY a.{key}
),
{prefix}_start AS (
  SELECT a.{key}, min(a.received_at) AS start_at
  FROM {prefix}_accepted a LEFT JOIN {prefix}_last_other o ON a.{key} = o.{key}
  WHERE o.other_at IS NULL OR a.received_at > o.other_at
  GROUP BY a.{key}
),
{prefix}_keyed AS (
  SELECT a.{key}, a.record_hash, a.source_file, a.received_at AS ingested_at
  FROM {prefix}_accepted a JOIN {prefix}_start s
    ON a.{key} = s.{key} AND a.received_at = s.start_at
),
{prefix}_null_first AS (
  SELECT record_hash, min(received_at) AS ingested_at
  FROM {prefix}_lines WHERE {key} IS NULL GROUP BY record_hash
),
{prefix}_null_keyed AS (
  SELECT n.record_hash, min(l.source_file) AS source_file, n.ingested_at
  FROM {prefix}_null_first n JOIN {prefix}_lines l
    ON l.{key} IS NULL AND l.record_hash = n.record_hash AND l.received_at = n.ingested_at
  GROUP BY n.record_hash, n.ingested_at
),
{prefix}_content AS (
  SELECT DISTINCT {cols}, record_hash FROM {prefix}_lines
),
{prefix} AS (
  SELECT {content_cols}, k.source_file, k.record_hash, k.ingested_at,
         '{spec.name}' AS record_source
  FROM {prefix}_keyed k JOIN {prefix}_content c
    ON c.{key} = k.{key} AND c.record_hash = k.record_hash
  UNION ALL
  SELECT {content_cols}, k.source_file, k.record_hash, k.ingested_at,
         '{spec.name}' AS record_source
  FROM {prefix}_null_keyed k JOIN {prefix}_content c
    ON c.{key} IS NULL AND c.record_hash = k.record_hash
)"""


def _date(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({col}), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime(trim({col}), '%Y-%m-%d') AS DATE) END"
    )


def _title(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"string_split(lower(trim({col})), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END"
    )


def _mean_cents(col: str) -> str:
    """Mean of a 2-place amount, rounded half up to whole cents, in dollars."""
    return f"({_half_up(f'sum({_cents(col)})', f'count({col})', 0)}) / 100"


def _cents(col: str) -> str:
    return f"CAST(round({col} * 100) AS BIGINT)"


def _half_up(num: str, den: str, places: int) -> str:
    scale = 10**places
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"sign(({num})) * sign(({den})) * ((2 * abs(CAST(({num}) AS HUGEINT)) * {scale} + abs(({den}))) "
        f"// (2 * abs(({den})))) END)::DOUBLE / {scale}"
    )


_BRONZE = ",".join(
    [
        _bronze_ctes(CLAIMS, "bronze_claims"),
        _bronze_ctes(MEMBERS, "bronze_members"),
        _bronze_ctes(PROVIDERS, "bronze_providers"),
    ]
)

_MEMBER_CLAIMS_CTE = f""",
member_claims AS (
  SELECT c.claim_id, c.member_id, m.full_name AS member_name,
         {_date('m.date_of_birth')} AS date_of_birth, m.gender,
         {_title('m.city')} AS member_city, upper(trim(m.state)) AS member_state, m.plan_id,
         c.provider_id, p.provider_name, {_title('p.specialty')} AS provider_specialty, p.npi,
         {_title('p.city')} AS provider_city, upper(trim(p.state)) AS provider_state,
         {_date('c.service_date')} AS service_date,
         CAST(date_trunc('month', {_date('c.service_date')}) AS DATE) AS claim_month,
         c.diagnosis_code, c.procedure_code, upper(trim(c.claim_status)) AS claim_status,
         c.billed_amount, c.paid_amount,
         ({_cents('c.billed_amount')} - {_cents('c.paid_amount')})::DOUBLE / 100 AS patient_responsibility,
         c.paid_amount >= 200 AS is_high_cost_claim,
         c.source_file, c.ingested_at,
         greatest(coalesce(c.ingested_at, TIMESTAMPTZ '1900-01-01 00:00:00+00'),
                  coalesce(m.ingested_at, TIMESTAMPTZ '1900-01-01 00:00:00+00'),
                  coalesce(p.ingested_at, TIMESTAMPTZ '1900-01-01 00:00:00+00')) AS last_touched_at,
         c.record_source
  FROM bronze_claims c
  LEFT JOIN bronze_members m ON c.member_id = m.member_id
  LEFT JOIN bronze_providers p ON c.provider_id = p.provider_id
  WHERE c.claim_id IS NOT NULL AND c.member_id IS NOT NULL AND c.provider_id IS NOT NULL
    AND c.paid_amount IS NOT NULL AND c.paid_amount >= 0
)"""

WITH_MEMBER_CLAIMS = "WITH " + _BRONZE + _MEMBER_CLAIMS_CTE


def _bronze_only(prefix: str, spec: FeedSpec) -> str:
    return "WITH " + _bronze_ctes(spec, prefix) + f"\nSELECT * FROM {prefix}"


BRONZE_CLAIMS = _bronze_only("bronze_claims", CLAIMS)
BRONZE_MEMBERS = _bronze_only("bronze_members", MEMBERS)
BRONZE_PROVIDERS = _bronze_only("bronze_providers", PROVIDERS)

MEMBER_CLAIMS = WITH_MEMBER_CLAIMS + "\nSELECT * FROM member_claims"

CLAIM_QUALITY_METRICS = WITH_MEMBER_CLAIMS + f"""
SELECT claim_month, plan_id, claim_status, count(*) AS claim_count,
       sum({_cents('billed_amount')})::DOUBLE / 100 AS total_billed_amount,
       sum({_cents('paid_amount')})::DOUBLE / 100 AS total_paid_amount,
       {_mean_cents('patient_responsibility')}
         AS average_patient_responsibility,
       max(last_touched_at) AS source_max_last_touched_at
FROM member_claims GROUP BY claim_month, plan_id, claim_status"""

_MONTHLY_COST_SELECT = f"""
SELECT claim_month, plan_id, member_state, count(*) AS total_claims,
       count(DISTINCT member_id) AS distinct_members,
       count(DISTINCT provider_id) AS distinct_providers,
       sum({_cents('billed_amount')})::DOUBLE / 100 AS total_billed_amount,
       sum({_cents('paid_amount')})::DOUBLE / 100 AS total_paid_amount,
       {_mean_cents('paid_amount')} AS average_paid_amount,
       max(last_touched_at) AS source_max_last_touched_at,
       CASE WHEN sum({_cents('billed_amount')}) IS NULL OR sum({_cents('paid_amount')}) IS NULL THEN NULL
            WHEN sum({_cents('billed_amount')}) = 0 THEN 0.0
            ELSE {_half_up(f"sum({_cents('paid_amount')})", f"sum({_cents('billed_amount')})", 4)} END
         AS paid_to_billed_ratio
FROM member_claims GROUP BY claim_month, plan_id, member_state"""

MONTHLY_COST = WITH_MEMBER_CLAIMS + _MONTHLY_COST_SELECT

PROVIDER_SPECIALTY = WITH_MEMBER_CLAIMS + f"""
SELECT claim_month, provider_specialty, provider_state, count(*) AS total_claims,
       count(DISTINCT provider_id) AS distinct_providers,
       count(DISTINCT member_id) AS distinct_members,
       sum({_cents('paid_amount')})::DOUBLE / 100 AS total_paid_amount,
       {_mean_cents('patient_responsibility')}
         AS average_patient_responsibility,
       sum(CASE WHEN is_high_cost_claim THEN 1 ELSE 0 END)::BIGINT AS high_cost_claim_count,
       max(last_touched_at) AS source_max_last_touched_at
FROM member_claims GROUP BY claim_month, provider_specialty, provider_state"""

PROFILE_CLAIMS = "WITH " + _bronze_ctes(CLAIMS, "bronze_claims") + """
SELECT claim_status, count(*) AS claim_count,
       sum(CASE WHEN claim_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_claim_id_count,
       sum(CASE WHEN member_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_member_id_count,
       sum(CASE WHEN provider_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_provider_id_count,
       sum(CASE WHEN paid_amount < 0 THEN 1 ELSE 0 END)::BIGINT AS negative_paid_amount_count
FROM bronze_claims GROUP BY claim_status"""

REJECTED_CLAIMS = "WITH " + _bronze_ctes(CLAIMS, "bronze_claims") + """
SELECT claim_id, record_hash, member_id, provider_id, paid_amount, source_file, ingested_at,
       CASE WHEN claim_id IS NULL THEN 'missing_claim_id'
            WHEN member_id IS NULL THEN 'missing_member_id'
            WHEN provider_id IS NULL THEN 'missing_provider_id'
            WHEN paid_amount IS NULL THEN 'missing_paid_amount'
            ELSE 'negative_paid_amount' END AS reject_reason
FROM bronze_claims
WHERE claim_id IS NULL OR member_id IS NULL OR provider_id IS NULL
   OR paid_amount IS NULL OR paid_amount < 0"""

FEED_WATERMARKS = """
SELECT 'claims' AS feed, count(DISTINCT source_file) AS file_count, count(*) AS row_count,
       max(received_at) AS watermark FROM claim_feed
UNION ALL
SELECT 'members', count(DISTINCT source_file), count(*), max(received_at) FROM member_feed
UNION ALL
SELECT 'providers', count(DISTINCT source_file), count(*), max(received_at) FROM provider_feed"""

SQL_MEMBER_CLAIMS = WITH_MEMBER_CLAIMS + """
SELECT * REPLACE (CAST(claim_month AS TIMESTAMPTZ) AS claim_month) FROM member_claims"""

SQL_CLAIM_QUALITY_METRICS = CLAIM_QUALITY_METRICS

SQL_MONTHLY_COST = (
    "WITH report AS (" + MONTHLY_COST.replace("WITH ", "WITH ", 1) + ")\n"
    "SELECT claim_month, plan_id, member_state, total_claims, distinct_members, "
    "distinct_providers, total_billed_amount, total_paid_amount, average_paid_amount, "
    "paid_to_billed_ratio, source_max_last_touched_at FROM report"
)

SQL_PROVIDER_SUMMARY = PROVIDER_SPECIALTY

PROFILE_MEMBERS = "WITH " + _bronze_ctes(MEMBERS, "bronze_members") + """
SELECT plan_id, count(*) AS member_count,
       sum(CASE WHEN member_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_member_id_count,
       sum(CASE WHEN full_name IS NULL OR trim(full_name) = '' THEN 1 ELSE 0 END)::BIGINT
         AS missing_full_name_count,
       sum(CASE WHEN date_of_birth IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_date_of_birth_count,
       sum(CASE WHEN state IS NULL OR trim(state) = '' THEN 1 ELSE 0 END)::BIGINT AS missing_state_count
FROM bronze_members GROUP BY plan_id"""

PROFILE_PROVIDERS = "WITH " + _bronze_ctes(PROVIDERS, "bronze_providers") + """
SELECT specialty, count(*) AS provider_count,
       sum(CASE WHEN provider_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_provider_id_count,
       sum(CASE WHEN provider_name IS NULL OR trim(provider_name) = '' THEN 1 ELSE 0 END)::BIGINT
         AS missing_provider_name_count,
       sum(CASE WHEN npi IS NULL OR trim(npi) = '' THEN 1 ELSE 0 END)::BIGINT AS missing_npi_count,
       sum(CASE WHEN state IS NULL OR trim(state) = '' THEN 1 ELSE 0 END)::BIGINT AS missing_state_count
FROM bronze_providers GROUP BY specialty"""

ORPHAN_CLAIMS = WITH_MEMBER_CLAIMS + """
SELECT mc.claim_id, mc.member_id, mc.provider_id, mc.claim_month,
       NOT EXISTS (SELECT 1 FROM bronze_members m WHERE m.member_id = mc.member_id) AS missing_member,
       NOT EXISTS (SELECT 1 FROM bronze_providers p WHERE p.provider_id = mc.provider_id)
         AS missing_provider
FROM member_claims mc
WHERE NOT EXISTS (SELECT 1 FROM bronze_members m WHERE m.member_id = mc.member_id)
   OR NOT EXISTS (SELECT 1 FROM bronze_providers p WHERE p.provider_id = mc.provider_id)"""

PROVIDER_DENIAL_RATES = WITH_MEMBER_CLAIMS + f"""
SELECT provider_id, max(provider_specialty) AS provider_specialty, count(*) AS total_claims,
       sum(CASE WHEN claim_status = 'DENIED' THEN 1 ELSE 0 END)::BIGINT AS denied_claims,
       {_half_up("sum(CASE WHEN claim_status = 'DENIED' THEN 1 ELSE 0 END)", 'count(*)', 4)}
         AS denial_rate,
       coalesce(sum(CASE WHEN claim_status = 'DENIED' THEN {_cents('billed_amount')} END), 0)::DOUBLE / 100
         AS denied_billed_amount
FROM member_claims GROUP BY provider_id"""

OUT_OF_STATE_CLAIMS = WITH_MEMBER_CLAIMS + f"""
SELECT claim_month, plan_id, count(*) AS total_claims,
       sum(CASE WHEN member_state <> provider_state THEN 1 ELSE 0 END)::BIGINT AS out_of_state_claims,
       coalesce(sum(CASE WHEN member_state <> provider_state THEN {_cents('paid_amount')} END), 0)::DOUBLE
         / 100 AS out_of_state_paid_amount,
       {_half_up('sum(CASE WHEN member_state <> provider_state THEN 1 ELSE 0 END)', 'count(*)', 4)}
         AS out_of_state_share
FROM member_claims GROUP BY claim_month, plan_id"""

TOP_MEMBERS_BY_PAID = WITH_MEMBER_CLAIMS + f"""
, per_member AS (
  SELECT year(service_date)::INTEGER AS service_year, plan_id, member_id,
         coalesce(sum({_cents('paid_amount')}), 0) AS paid_c, count(*) AS claim_count
  FROM member_claims WHERE service_date IS NOT NULL
  GROUP BY year(service_date), plan_id, member_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY service_year, plan_id
                               ORDER BY paid_c DESC, member_id ASC) AS rank
  FROM per_member
)
SELECT service_year, plan_id, rank::INTEGER AS rank, member_id,
       paid_c::DOUBLE / 100 AS total_paid_amount, claim_count
FROM ranked WHERE rank <= 10"""

TOP_DIAGNOSES_BY_PAID = WITH_MEMBER_CLAIMS + f"""
, per_code AS (
  SELECT year(service_date)::INTEGER AS service_year, upper(trim(diagnosis_code)) AS diagnosis_code,
         coalesce(sum({_cents('paid_amount')}), 0) AS paid_c, count(*) AS claim_count
  FROM member_claims WHERE service_date IS NOT NULL AND diagnosis_code IS NOT NULL
  GROUP BY year(service_date), upper(trim(diagnosis_code))
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY service_year
                               ORDER BY paid_c DESC, diagnosis_code ASC) AS rank
  FROM per_code
)
SELECT service_year, rank::INTEGER AS rank, diagnosis_code,
       paid_c::DOUBLE / 100 AS total_paid_amount, claim_count
FROM ranked WHERE rank <= 10"""

MONTHLY_COST_ROLLUP = WITH_MEMBER_CLAIMS + f"""
SELECT CASE GROUPING(claim_month, plan_id, member_state)
         WHEN 0 THEN 'month_plan_state' WHEN 1 THEN 'month_plan'
         WHEN 3 THEN 'month' ELSE 'all' END AS grouping_level,
       claim_month, plan_id, member_state, count(*) AS total_claims,
       count(DISTINCT member_id) AS distinct_members,
       count(DISTINCT provider_id) AS distinct_providers,
       sum({_cents('billed_amount')})::DOUBLE / 100 AS total_billed_amount,
       sum({_cents('paid_amount')})::DOUBLE / 100 AS total_paid_amount
FROM member_claims
GROUP BY ROLLUP (claim_month, plan_id, member_state)"""

MEMBER_YEAR_TO_DATE_PAID = WITH_MEMBER_CLAIMS + f"""
SELECT claim_id, member_id, year(service_date)::INTEGER AS service_year, service_date, paid_amount,
       coalesce(sum({_cents('paid_amount')}) OVER (
         PARTITION BY member_id, year(service_date) ORDER BY service_date, claim_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::DOUBLE / 100 AS ytd_paid_amount
FROM member_claims WHERE service_date IS NOT NULL"""

SUSPECTED_DUPLICATE_BILLING = WITH_MEMBER_CLAIMS + """
, grouped AS (
  SELECT claim_id, member_id, provider_id, service_date, procedure_code, billed_amount,
         count(*) OVER (PARTITION BY member_id, provider_id, service_date, procedure_code,
                        billed_amount) AS group_size
  FROM member_claims
  WHERE service_date IS NOT NULL AND procedure_code IS NOT NULL AND billed_amount IS NOT NULL
)
SELECT * FROM grouped WHERE group_size >= 2"""

CLAIM_LAG_PROFILE = WITH_MEMBER_CLAIMS + f"""
, first_seen AS (
  SELECT claim_id, min(received_at) AS first_received FROM claim_feed
  WHERE claim_id IS NOT NULL GROUP BY claim_id
), lagged AS (
  SELECT mc.claim_month, mc.paid_amount,
         date_diff('day', mc.service_date,
                   CAST(timezone('UTC', f.first_received) AS DATE)) AS lag_days
  FROM member_claims mc LEFT JOIN first_seen f ON mc.claim_id = f.claim_id
  WHERE mc.service_date IS NOT NULL
)
SELECT claim_month,
       CASE WHEN lag_days < 0 THEN 'negative' WHEN lag_days <= 30 THEN '0-30'
            WHEN lag_days <= 90 THEN '31-90' WHEN lag_days <= 180 THEN '91-180'
            WHEN lag_days <= 365 THEN '181-365' ELSE '366+' END AS lag_bucket,
       count(*) AS claim_count,
       sum({_cents('paid_amount')})::DOUBLE / 100 AS total_paid_amount
FROM lagged GROUP BY 1, 2"""


def _lines_only(spec: FeedSpec, prefix: str) -> str:
    return _bronze_ctes(spec, prefix).split(f"\n{prefix}_batch AS")[0].rstrip().rstrip(",")


STAMP_LINEAGE = "WITH " + _lines_only(CLAIMS, "l") + f"""
SELECT {", ".join(CLAIMS.columns)}, source_file, record_hash, received_at AS ingested_at,
       'claims' AS record_source
FROM l_lines"""

CLEAN_CLAIMS = "WITH " + _bronze_ctes(CLAIMS, "bronze_claims") + f"""
SELECT claim_id, member_id, provider_id, {_date('service_date')} AS service_date,
       diagnosis_code, procedure_code, billed_amount, paid_amount,
       upper(trim(claim_status)) AS claim_status, source_file, ingested_at
FROM bronze_claims
WHERE claim_id IS NOT NULL AND member_id IS NOT NULL AND provider_id IS NOT NULL
  AND paid_amount IS NOT NULL AND paid_amount >= 0"""

STANDARDIZE_MEMBERS = "WITH " + _bronze_ctes(MEMBERS, "bronze_members") + f"""
SELECT member_id, record_hash, full_name, {_date('date_of_birth')} AS date_of_birth, gender,
       {_title('city')} AS city, upper(trim(state)) AS state, plan_id, ingested_at
FROM bronze_members"""

STANDARDIZE_PROVIDERS = "WITH " + _bronze_ctes(PROVIDERS, "bronze_providers") + f"""
SELECT provider_id, record_hash, provider_name, {_title('specialty')} AS specialty, npi,
       {_title('city')} AS city, upper(trim(state)) AS state, ingested_at
FROM bronze_providers"""


def _accepted_versions(spec: FeedSpec, prefix: str) -> str:
    """Accepted (key, batch) contents with the previously stored fingerprint."""
    return "WITH " + _bronze_ctes(spec, prefix) + f""",
{prefix}_seq AS (
  SELECT a.*, lag(a.record_hash) OVER (PARTITION BY a.{spec.key} ORDER BY a.received_at) AS previous_hash
  FROM {prefix}_accepted a
),
{prefix}_changes AS (
  SELECT * FROM {prefix}_seq WHERE previous_hash IS NULL OR previous_hash <> record_hash
)"""


CLAIM_CHANGE_FEED = _accepted_versions(CLAIMS, "bc") + """
SELECT claim_id, received_at,
       CASE WHEN previous_hash IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       record_hash, previous_hash
FROM bc_changes"""


def _history(spec: FeedSpec, prefix: str) -> str:
    cols = ", ".join(f"c.{col}" for col in spec.columns)
    return _accepted_versions(spec, prefix) + f"""
SELECT {cols}, h.record_hash, h.received_at AS valid_from,
       lead(h.received_at) OVER (PARTITION BY h.{spec.key} ORDER BY h.received_at) AS valid_to,
       lead(h.received_at) OVER (PARTITION BY h.{spec.key} ORDER BY h.received_at) IS NULL AS is_current
FROM {prefix}_changes h
JOIN {prefix}_content c ON c.{spec.key} = h.{spec.key} AND c.record_hash = h.record_hash"""


MEMBER_HISTORY = _history(MEMBERS, "bm")
PROVIDER_HISTORY = _history(PROVIDERS, "bp")


def _conflicts(spec: FeedSpec, prefix: str) -> str:
    return f"""
SELECT '{spec.name}' AS feed, {spec.key} AS key_value, received_at,
       count(*) AS line_count, count(DISTINCT record_hash) AS version_count
FROM {prefix}_lines WHERE {spec.key} IS NOT NULL
GROUP BY {spec.key}, received_at HAVING count(DISTINCT record_hash) > 1"""


CONFLICTING_DUPLICATES = (
    "WITH "
    + ",".join(
        [
            _lines_only(CLAIMS, "c"),
            _lines_only(MEMBERS, "m"),
            _lines_only(PROVIDERS, "p"),
        ]
    )
    + _conflicts(CLAIMS, "c")
    + "\nUNION ALL"
    + _conflicts(MEMBERS, "m")
    + "\nUNION ALL"
    + _conflicts(PROVIDERS, "p")
)

PLAN_STATE_COST_TREND = "WITH report AS (" + MONTHLY_COST + f"""
)
SELECT cur.plan_id, cur.member_state, cur.claim_month, cur.total_paid_amount,
       prev.total_paid_amount AS previous_month_paid_amount,
       CASE WHEN prev.total_paid_amount IS NULL OR {_cents('prev.total_paid_amount')} = 0 THEN NULL
            ELSE {_half_up(f"{_cents('cur.total_paid_amount')} - {_cents('prev.total_paid_amount')}",
                           _cents('prev.total_paid_amount'), 4)} END AS change_ratio
FROM report cur
LEFT JOIN report prev
  ON cur.plan_id IS NOT DISTINCT FROM prev.plan_id
 AND cur.member_state IS NOT DISTINCT FROM prev.member_state
 AND prev.claim_month = CAST(cur.claim_month - INTERVAL 1 MONTH AS DATE)
WHERE cur.claim_month IS NOT NULL"""

MASK_MEMBER_CLAIMS = WITH_MEMBER_CLAIMS + """
SELECT claim_id, sha256('made-up salt' || '|' || member_id) AS member_key,
       CAST(year(date_of_birth) AS INTEGER) AS birth_year, gender, member_state, plan_id,
       provider_id, claim_month, claim_status, billed_amount, paid_amount
FROM member_claims"""

LATE_CLAIMS_ALERT = f"""
SELECT DISTINCT claim_id, received_at, {_date('service_date')} AS service_date,
       CAST(date_diff('day', {_date('service_date')}, CAST(timezone('UTC', received_at) AS DATE))
            AS INTEGER) AS lag_days,
       source_file
FROM claim_feed
WHERE claim_id IS NOT NULL AND {_date('service_date')} IS NOT NULL
  AND date_diff('day', {_date('service_date')}, CAST(timezone('UTC', received_at) AS DATE)) > 90"""

INTAKE_COUNTS_BY_HOUR = """
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, received_at) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT source_file) AS file_count, count(*) AS line_count,
       count(DISTINCT claim_id) AS distinct_claim_count
FROM claim_feed GROUP BY 1, 2"""


def arrival_quantile_sql(q: float) -> str:
    """The batch time at rank ceil(q * n) of the n distinct batch times."""
    return f"""(SELECT received_at FROM (
  SELECT received_at, row_number() OVER (ORDER BY received_at) AS rn, count(*) OVER () AS n
  FROM (SELECT DISTINCT received_at FROM (
    SELECT received_at FROM claim_feed UNION ALL SELECT received_at FROM member_feed
    UNION ALL SELECT received_at FROM provider_feed))) WHERE rn = ceil({q} * n))"""


def _chain(tag: str, cut: str | None) -> str:
    """Bronze and member_claims CTEs over feeds cut at ``cut``, names prefixed by ``tag``."""
    bronze = ",".join(
        [
            _bronze_ctes(CLAIMS, f"{tag}_bronze_claims", cut),
            _bronze_ctes(MEMBERS, f"{tag}_bronze_members", cut),
            _bronze_ctes(PROVIDERS, f"{tag}_bronze_providers", cut),
        ]
    )
    mc = (
        _MEMBER_CLAIMS_CTE.replace("bronze_claims", f"{tag}_bronze_claims")
        .replace("bronze_members", f"{tag}_bronze_members")
        .replace("bronze_providers", f"{tag}_bronze_providers")
        .replace("member_claims AS (", f"{tag}_member_claims AS (")
    )
    return bronze + mc


def _monthly_cost_over(name: str) -> str:
    return _MONTHLY_COST_SELECT.replace("FROM member_claims", f"FROM {name}")


MEMBER_CLAIMS_AS_OF = "WITH " + _chain("a", arrival_quantile_sql(0.5)) + """
SELECT * FROM a_member_claims"""

RESTATED_MONTHLY_COST = (
    "WITH "
    + _chain("b", arrival_quantile_sql(0.5))
    + ","
    + _chain("a", arrival_quantile_sql(0.75))
    + ",\nb_cost AS ("
    + _monthly_cost_over("b_member_claims")
    + "),\na_cost AS ("
    + _monthly_cost_over("a_member_claims")
    + """)
SELECT coalesce(b.claim_month, a.claim_month) AS claim_month,
       coalesce(b.plan_id, a.plan_id) AS plan_id,
       coalesce(b.member_state, a.member_state) AS member_state,
       b.total_claims AS total_claims_before, a.total_claims AS total_claims_after,
       b.total_paid_amount AS total_paid_before, a.total_paid_amount AS total_paid_after
FROM b_cost b FULL OUTER JOIN a_cost a
  ON b.claim_month IS NOT DISTINCT FROM a.claim_month
 AND b.plan_id IS NOT DISTINCT FROM a.plan_id
 AND b.member_state IS NOT DISTINCT FROM a.member_state
WHERE b.total_claims IS NULL OR a.total_claims IS NULL
   OR b.total_claims <> a.total_claims
   OR b.total_paid_amount IS DISTINCT FROM a.total_paid_amount"""
)


def _impacted_keys_sql(tag: str, watermark: str) -> str:
    return f"""
  SELECT DISTINCT c.claim_id FROM {tag}_bronze_claims c
  WHERE c.claim_id IS NOT NULL AND (
        c.ingested_at > {watermark}
     OR c.member_id IN (SELECT member_id FROM {tag}_bronze_members
                        WHERE member_id IS NOT NULL AND ingested_at > {watermark})
     OR c.provider_id IN (SELECT provider_id FROM {tag}_bronze_providers
                          WHERE provider_id IS NOT NULL AND ingested_at > {watermark}))"""


IMPACTED_CLAIM_KEYS = "WITH " + _chain("a", None) + _impacted_keys_sql(
    "a", arrival_quantile_sql(0.5)
).replace("\n  SELECT", "\nSELECT", 1)

IMPACTED_CLAIM_MONTHS = (
    "WITH "
    + _chain("b", arrival_quantile_sql(0.5))
    + ","
    + _chain("a", None)
    + ",\nkeys AS ("
    + _impacted_keys_sql("a", arrival_quantile_sql(0.5))
    + """)
SELECT DISTINCT claim_month FROM (
  SELECT claim_month FROM b_member_claims WHERE claim_id IN (SELECT claim_id FROM keys)
  UNION ALL
  SELECT claim_month FROM a_member_claims WHERE claim_id IN (SELECT claim_id FROM keys))
WHERE claim_month IS NOT NULL"""
)

GOLD_CATCH_UP_MONTHS = (
    "WITH "
    + _chain("g", arrival_quantile_sql(0.75))
    + ","
    + _chain("a", None)
    + """
SELECT DISTINCT claim_month FROM a_member_claims
WHERE claim_month IS NOT NULL
  AND last_touched_at > (SELECT max(last_touched_at) FROM g_member_claims)"""
)


def _check_rows(table: str, checks: list[tuple[str, str | None, str]]) -> str:
    """One row per check: (type, column, SQL counting the rows that break it)."""
    parts = []
    for check_type, column, broken in checks:
        col = "NULL" if column is None else f"'{column}'"
        parts.append(
            f"SELECT '{check_type}' AS check_type, CAST({col} AS VARCHAR) AS column_name, "
            f"CAST(({broken}) AS BIGINT) AS unexpected_count FROM {table}"
        )
    body = "\nUNION ALL ".join(parts)
    return f"SELECT *, unexpected_count = 0 AS success FROM ({body})"


def _nn(c: str):
    return ("not_null", c, f"count(*) FILTER (WHERE {c} IS NULL)")


def _in(c: str, values: str):
    return ("in_set", c, f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({values}))")


def _ge(c: str, low: int):
    return ("between", c, f"count(*) FILTER (WHERE {c} < {low})")


def _rx(c: str, pattern: str):
    return ("regex", c, f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '{pattern}'))")


def _has(c: str, value: str):
    return ("contains_set", c, f"CASE WHEN count(*) FILTER (WHERE {c} = '{value}') = 0 THEN 1 ELSE 0 END")


_COLUMNS_OK = ("columns_match", None, "0 * count(*)")
_STATE = "[A-Z]{2}"
_NPI = "[0-9]{10}"

QUALITY_CHECKS = {
    ("bronze", "claims"): ("bronze_claims", [
        _COLUMNS_OK, _nn("claim_id"), _nn("member_id"), _nn("provider_id"), _nn("service_date"),
        _nn("paid_amount"), _nn("record_hash"), _nn("ingested_at"),
        _in("claim_status", "'paid', 'denied', 'pending', 'PAID', 'DENIED', 'PENDING'"),
        _ge("billed_amount", 0), _ge("paid_amount", 0), _has("record_source", "claims"),
    ]),
    ("bronze", "members"): ("bronze_members", [
        _COLUMNS_OK, _nn("member_id"), _nn("full_name"), _nn("plan_id"), _nn("record_hash"),
        _in("gender", "'F', 'M', 'U', 'O'"), _rx("state", _STATE), _has("record_source", "members"),
    ]),
    ("bronze", "providers"): ("bronze_providers", [
        _COLUMNS_OK, _nn("provider_id"), _nn("provider_name"), _nn("specialty"), _nn("npi"),
        _nn("record_hash"), _rx("npi", _NPI), _rx("state", _STATE), _has("record_source", "providers"),
    ]),
    ("silver", "member_claims"): ("member_claims", [
        _COLUMNS_OK, _nn("claim_id"), _nn("member_id"), _nn("provider_id"), _nn("member_name"),
        _nn("provider_name"), _nn("plan_id"), _nn("claim_month"),
        _in("claim_status", "'PAID', 'DENIED', 'PENDING'"),
        ("in_set", "is_high_cost_claim", "count(*) FILTER (WHERE is_high_cost_claim IS NOT NULL AND is_high_cost_claim NOT IN (true, false))"),
        _ge("paid_amount", 0), _ge("patient_responsibility", 0),
        _rx("member_state", _STATE), _rx("provider_state", _STATE), _rx("npi", _NPI),
        _has("record_source", "claims"),
    ]),
    ("silver", "claim_quality_metrics"): ("claim_metrics", [
        _COLUMNS_OK, _nn("claim_month"), _nn("plan_id"), _nn("claim_status"),
        _in("claim_status", "'PAID', 'DENIED', 'PENDING'"), _ge("claim_count", 1),
        _ge("total_billed_amount", 0), _ge("total_paid_amount", 0),
        _ge("average_patient_responsibility", 0),
    ]),
    ("gold", "monthly_cost_by_plan_state"): ("monthly_cost", [
        _COLUMNS_OK, _nn("claim_month"), _nn("plan_id"), _nn("member_state"),
        _ge("total_claims", 1), _ge("distinct_members", 1), _ge("distinct_providers", 1),
        _ge("total_billed_amount", 0), _ge("total_paid_amount", 0), _ge("average_paid_amount", 0),
        ("between", "paid_to_billed_ratio",
         "count(*) FILTER (WHERE paid_to_billed_ratio < 0 OR paid_to_billed_ratio > 1)"),
        _rx("member_state", _STATE),
    ]),
    ("gold", "provider_specialty_summary"): ("provider_specialty", [
        _COLUMNS_OK, _nn("claim_month"), _nn("provider_specialty"), _nn("provider_state"),
        _ge("total_claims", 1), _ge("distinct_providers", 1), _ge("distinct_members", 1),
        _ge("total_paid_amount", 0), _ge("average_patient_responsibility", 0),
        _ge("high_cost_claim_count", 0), _rx("provider_state", _STATE),
    ]),
}

_LAYER_CTES = (
    WITH_MEMBER_CLAIMS
    + ",\nclaim_metrics AS ("
    + CLAIM_QUALITY_METRICS.split(_MEMBER_CLAIMS_CTE)[1]
    + "),\nmonthly_cost AS ("
    + _MONTHLY_COST_SELECT
    + "),\nprovider_specialty AS ("
    + PROVIDER_SPECIALTY.split(_MEMBER_CLAIMS_CTE)[1]
    + ")"
)


def quality_report_sql(layer: str, dataset: str) -> str:
    table, checks = QUALITY_CHECKS[(layer, dataset)]
    return _LAYER_CTES + "\n" + _check_rows(table, checks)


def _verdicts_sql(tables: list[tuple[str, str]]) -> str:
    parts = []
    for layer, dataset in tables:
        table, checks = QUALITY_CHECKS[(layer, dataset)]
        parts.append(
            f"SELECT '{layer}' AS layer, '{dataset}' AS dataset_name, count(*) AS checks, "
            f"coalesce(list_sort(list_distinct(list(check_type) FILTER (WHERE NOT success))), []) "
            f"AS failed_checks FROM ({_check_rows(table, checks)})"
        )
    body = "\nUNION ALL ".join(parts)
    return _LAYER_CTES + f"\nSELECT *, len(failed_checks) = 0 AS success FROM ({body})"


QUALITY_BRONZE_CLAIMS = quality_report_sql("bronze", "claims")
QUALITY_BRONZE_MEMBERS = quality_report_sql("bronze", "members")
QUALITY_BRONZE_PROVIDERS = quality_report_sql("bronze", "providers")
QUALITY_SILVER_MEMBER_CLAIMS = quality_report_sql("silver", "member_claims")
QUALITY_SILVER_CLAIM_METRICS = quality_report_sql("silver", "claim_quality_metrics")
QUALITY_GOLD_MONTHLY_COST = quality_report_sql("gold", "monthly_cost_by_plan_state")
QUALITY_GOLD_PROVIDER_SPECIALTY = quality_report_sql("gold", "provider_specialty_summary")
QUALITY_GATE_SILVER = _verdicts_sql([("silver", "member_claims"), ("silver", "claim_quality_metrics")])
LAYERED_DAILY_RUN = _verdicts_sql(list(QUALITY_CHECKS))

MONTHLY_PAID_WITH_LATENESS_BOUND = f"""
WITH lines AS (
  SELECT CAST(date_trunc('month', {_date('service_date')}) AS DATE) AS service_month,
         date_diff('day', {_date('service_date')}, CAST(timezone('UTC', received_at) AS DATE)) AS lag_days,
         {_cents('paid_amount')} AS paid_cents
  FROM claim_feed
  WHERE claim_id IS NOT NULL AND paid_amount IS NOT NULL
)
SELECT service_month, count(*) AS line_count, sum(paid_cents)::DOUBLE / 100 AS total_paid_amount
FROM lines WHERE service_month IS NOT NULL AND lag_days <= 90
GROUP BY service_month"""

MEMBER_PROVIDER_COMPONENTS = WITH_MEMBER_CLAIMS.replace("WITH ", "WITH RECURSIVE ", 1) + """,
edges AS (SELECT DISTINCT member_id, provider_id FROM member_claims),
adjacent AS (
  SELECT 'member' AS a_type, member_id AS a_id, 'provider' AS b_type, provider_id AS b_id FROM edges
  UNION ALL
  SELECT 'provider', provider_id, 'member', member_id FROM edges
),
nodes AS (SELECT DISTINCT a_type AS node_type, a_id AS node_id FROM adjacent),
reach(src_type, src_id, dst_type, dst_id) AS (
  SELECT node_type, node_id, node_type, node_id FROM nodes
  UNION
  SELECT r.src_type, r.src_id, a.b_type, a.b_id
  FROM reach r JOIN adjacent a ON r.dst_type = a.a_type AND r.dst_id = a.a_id
)
SELECT src_type AS node_type, src_id AS node_id, min(dst_id) AS component_id,
       count(*) AS component_size
FROM reach GROUP BY src_type, src_id"""

PAID_OUTLIERS_BY_PROCEDURE = WITH_MEMBER_CLAIMS + f""",
paid AS (
  SELECT claim_id, procedure_code, paid_amount, {_cents('paid_amount')} AS c FROM member_claims
  WHERE claim_status = 'PAID' AND paid_amount IS NOT NULL AND procedure_code IS NOT NULL
),
sums AS (
  SELECT procedure_code, count(*) AS n, sum(c) AS s, sum(CAST(c AS HUGEINT) * c) AS ss
  FROM paid GROUP BY procedure_code
),
stats AS (
  SELECT procedure_code, s::DOUBLE / n::DOUBLE / 100.0 AS procedure_mean_paid,
         sqrt((n::HUGEINT * ss - s::HUGEINT * s)::DOUBLE / (n * n)::DOUBLE / 10000.0)
           AS procedure_stddev_paid
  FROM sums WHERE n >= 30 AND n::HUGEINT * ss - s::HUGEINT * s > 0
)
SELECT p.claim_id, p.procedure_code, p.paid_amount, s.procedure_mean_paid, s.procedure_stddev_paid,
       (p.paid_amount - s.procedure_mean_paid) / s.procedure_stddev_paid AS z_score
FROM paid p JOIN stats s ON p.procedure_code = s.procedure_code
WHERE (p.paid_amount - s.procedure_mean_paid) / s.procedure_stddev_paid > 3"""


def _versions_sql(spec: FeedSpec, prefix: str) -> str:
    """CTEs listing each key's accepted content changes with valid_from / valid_to."""
    cols = ", ".join(f"c.{col}" for col in spec.columns)
    return _accepted_versions(spec, prefix).replace("WITH ", "", 1) + f""",
{prefix}_versions AS (
  SELECT {cols}, h.received_at AS valid_from,
         lead(h.received_at) OVER (PARTITION BY h.{spec.key} ORDER BY h.received_at) AS valid_to
  FROM {prefix}_changes h
  JOIN {prefix}_content c ON c.{spec.key} = h.{spec.key} AND c.record_hash = h.record_hash
)"""


PENDING_MONTHS = (
    "WITH "
    + _versions_sql(CLAIMS, "vc")
    + ","
    + _versions_sql(MEMBERS, "vm")
    + ","
    + _versions_sql(PROVIDERS, "vp")
    + f""",
gold_at AS (SELECT {arrival_quantile_sql(0.75)} AS t),
claim_versions AS (
  SELECT claim_id, member_id, provider_id, valid_from, valid_to,
         claim_id IS NOT NULL AND member_id IS NOT NULL AND provider_id IS NOT NULL
           AND paid_amount IS NOT NULL AND paid_amount >= 0 AS in_silver,
         CAST(date_trunc('month', {_date('service_date')}) AS DATE) AS claim_month
  FROM vc_versions
),
sequenced AS (
  SELECT *, lag(in_silver) OVER (PARTITION BY claim_id ORDER BY valid_from) AS prev_in,
         lag(claim_month) OVER (PARTITION BY claim_id ORDER BY valid_from) AS prev_month
  FROM claim_versions
),
marks AS (
  SELECT claim_month FROM sequenced WHERE in_silver AND valid_from > (SELECT t FROM gold_at)
  UNION ALL
  SELECT prev_month FROM sequenced WHERE prev_in AND valid_from > (SELECT t FROM gold_at)
  UNION ALL
  SELECT v.claim_month FROM claim_versions v JOIN vm_versions m ON v.member_id = m.member_id
  WHERE v.in_silver AND m.valid_from > (SELECT t FROM gold_at)
    AND m.valid_from >= v.valid_from AND (v.valid_to IS NULL OR m.valid_from < v.valid_to)
  UNION ALL
  SELECT v.claim_month FROM claim_versions v JOIN vp_versions p ON v.provider_id = p.provider_id
  WHERE v.in_silver AND p.valid_from > (SELECT t FROM gold_at)
    AND p.valid_from >= v.valid_from AND (v.valid_to IS NULL OR p.valid_from < v.valid_to)
)
SELECT DISTINCT claim_month FROM marks"""
)

FILE_LOAD_AUDIT = _accepted_versions(CLAIMS, "fc") + """,
outcomes AS (
  SELECT claim_id, received_at,
         CASE WHEN previous_hash IS NULL THEN 'insert'
              WHEN previous_hash <> record_hash THEN 'update' ELSE 'unchanged' END AS outcome
  FROM fc_seq
  UNION ALL
  SELECT claim_id, received_at, 'quarantined' FROM fc_batch WHERE n_contents > 1
),
file_keys AS (
  SELECT DISTINCT source_file, claim_id, received_at FROM claim_feed WHERE claim_id IS NOT NULL
),
per_file AS (
  SELECT f.source_file,
         count(*) FILTER (WHERE o.outcome = 'insert') AS inserted_count,
         count(*) FILTER (WHERE o.outcome = 'update') AS updated_count,
         count(*) FILTER (WHERE o.outcome = 'unchanged') AS unchanged_count,
         count(*) FILTER (WHERE o.outcome = 'quarantined') AS quarantined_count
  FROM file_keys f LEFT JOIN outcomes o ON f.claim_id = o.claim_id AND f.received_at = o.received_at
  GROUP BY f.source_file
),
lines AS (
  SELECT source_file, min(received_at) AS received_at, count(*) AS line_count,
         count(*) FILTER (WHERE claim_id IS NULL) AS null_key_count
  FROM claim_feed GROUP BY source_file
),
distinct_lines AS (
  SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM claim_feed) GROUP BY source_file
)
SELECT l.source_file, l.received_at, l.line_count, l.line_count - d.n AS repeated_line_count,
       l.null_key_count,
       coalesce(p.inserted_count, 0) AS inserted_count, coalesce(p.updated_count, 0) AS updated_count,
       coalesce(p.unchanged_count, 0) AS unchanged_count,
       coalesce(p.quarantined_count, 0) AS quarantined_count
FROM lines l JOIN distinct_lines d ON l.source_file = d.source_file
LEFT JOIN per_file p ON l.source_file = p.source_file"""

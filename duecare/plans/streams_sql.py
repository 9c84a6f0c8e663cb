"""DuckDB reference queries for :mod:`duecare.plans.streams` after all input is processed."""

from __future__ import annotations

from duecare.plans import shared_sql as sql
from duecare.plans.cohort_sql import PREGNANCY_STAGE_SQL, build_replayed_cohorts_sql
from duecare.plans.ingest_sql import LOG_ENTRIES

STREAM_TRIGGERED_RUNS_SQL = build_replayed_cohorts_sql(
    f"SELECT DISTINCT {sql.local_day('published_at')} AS run_date FROM run_triggers"
)

STREAM_PREGNANCY_STAGE_SQL = PREGNANCY_STAGE_SQL

STREAM_EXCLUSION_REGISTER_SQL = f"""
SELECT key_kind, key_value, min(last_updated) AS first_updated, max(last_updated) AS last_updated,
       max(updated_on) + 286 AS excluded_through
FROM (SELECT *, unnest(['identifier', 'telecom']) AS key_kind,
             unnest([identifier, telecom]) AS key_value
      FROM ({sql.CONDITION_CONTACTS}))
WHERE key_value IS NOT NULL GROUP BY ALL
"""

STREAM_DAILY_SUPPRESSION_SQL = """
SELECT template, logged_at::DATE AS local_date, 'identifier' AS key_kind, identifier AS key_value
FROM send_ledger WHERE identifier IS NOT NULL
UNION
SELECT template, logged_at::DATE, 'mobile', mobile_no FROM send_ledger
"""

STREAM_GATEWAY_DAILY_COUNTS_SQL = f"""
SELECT send_day, template_id, count(DISTINCT broadcast_id) AS broadcasts
FROM ({LOG_ENTRIES}) WHERE broadcast_id IS NOT NULL AND send_day IS NOT NULL GROUP BY ALL
"""

STREAM_GATEWAY_FAILURE_WINDOWS_SQL = """
SELECT to_timestamp(600 * slot) AS window_start, to_timestamp(600 * (slot + 3)) AS window_end,
       count(*) AS replies, replies - count(*) FILTER (http_status < 400) AS failures,
       failures / replies AS failure_rate, replies >= 5 AND 2 * failures > replies AS outage
FROM (SELECT *, floor(epoch_us(replied_at) / 600e6)::BIGINT - unnest([0, 1, 2]) AS slot
      FROM (SELECT DISTINCT * FROM send_attempts))
GROUP BY slot
"""

STREAM_REMINDER_VISITS_SQL = f"""
SELECT identifier, template, send_date, visit_date, (visit_date - send_date)::INT AS days_after
FROM (SELECT DISTINCT identifier, template, logged_at::DATE AS send_date
      FROM send_ledger WHERE status = 'sent')
JOIN (SELECT DISTINCT identifier, visit_date FROM ({sql.VISITS})) USING (identifier)
WHERE days_after BETWEEN 1 AND 7
"""

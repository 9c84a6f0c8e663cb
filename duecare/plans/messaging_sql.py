"""DuckDB reference queries giving exact results for :mod:`duecare.plans.messaging`."""

from __future__ import annotations

from duecare.plans import shared_sql as sql
from duecare.plans.cohort_sql import DUE_COHORT_SQL, DUE_PATIENTS_SQL
from duecare.plans.ingest_sql import LOG_ENTRIES, REPORT_IMPORT_SQL, TODAYS_LOG_ENTRIES
from duecare.plans.shared_sql import DISTINCT_LEDGER, TEMPLATE, TODAY

_LIVE_REPORT = "SELECT * FROM report_sheet WHERE mode IS DISTINCT FROM 'Testing'"


def _date_spine(date_col: str) -> str:
    return f"unnest(generate_series(min({date_col}), max({date_col}), INTERVAL 1 DAY))::DATE"


DECODED_REPLIES = """
SELECT *, CASE WHEN http_status < 400 THEN 200
               WHEN json_type(body, '$.error.code') IN ('BIGINT', 'UBIGINT')
               THEN coalesce(try_cast(json_extract_string(body, '$.error.code') AS INT), 500)
               ELSE 500 END AS status
FROM (SELECT *, if(json_valid(detail), detail, NULL) AS body FROM send_attempts)
"""

DELIVERY_OUTCOMES_SQL = f"""
WITH counted AS (
    SELECT DISTINCT ON (message_key, attempt) * FROM ({DECODED_REPLIES}) WHERE attempt IN (1, 2)
    ORDER BY replied_at DESC, status, to_number
),
paired AS (
    SELECT *, max(status) FILTER (attempt = 1) OVER (PARTITION BY message_key) AS first_status
    FROM counted
)
SELECT DISTINCT ON (message_key)
       message_key, first_status, attempt AS final_attempt, status AS final_status, to_number,
       replied_at, if(status = 200, 'sent', 'failed') AS ledger_status,
       {sql.label("status::VARCHAR")} AS status_label
FROM paired WHERE attempt = 1 OR coalesce(first_status, 500) = 500
ORDER BY attempt DESC
"""

REPLY_ATTRIBUTION_SQL = f"""
WITH messages AS (
    SELECT DISTINCT ON (message_key) message_key, a.to_number, a.replied_at AS first_reply_at,
           ledger_status AS gateway_status
    FROM send_attempts a JOIN ({DELIVERY_OUTCOMES_SQL}) USING (message_key)
    WHERE attempt IN (1, 2) ORDER BY a.replied_at, a.to_number
),
logged AS (
    SELECT DISTINCT * EXCLUDE (part), {sql.dialled("part")} AS number
    FROM (SELECT *, unnest(string_split(mobile_no, ' ')) AS part FROM send_ledger)
)
SELECT DISTINCT ON (message_key) messages.*,
       count(logged_at) OVER (PARTITION BY message_key) AS candidates,
       patient_id, template, status AS ledger_status, logged_at,
       CASE WHEN status IS NULL THEN 'unrecorded' WHEN status = gateway_status THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM messages LEFT JOIN logged ON number = to_number
 AND epoch_us(logged_at - INTERVAL 7 HOUR) - epoch_us(first_reply_at) BETWEEN 0 AND 60000000
ORDER BY logged_at, patient_id NULLS LAST, template, status
"""

FALLBACK_EFFECTIVENESS_SQL = f"""
SELECT {sql.local_day("replied_at")} AS local_date, count(*) AS messages,
       count(*) FILTER (first_status = 200) AS first_ok,
       count(*) FILTER (first_status = 500) AS first_failed,
       count(first_status) - first_ok - first_failed AS first_refused,
       count(*) FILTER (final_attempt = 2) AS fallbacks,
       count(*) FILTER (final_attempt = 2 AND final_status = 200) AS rescued,
       rescued / nullif(fallbacks, 0) AS rescue_rate,
       (first_ok + rescued) / messages AS delivery_rate
FROM ({DELIVERY_OUTCOMES_SQL}) GROUP BY local_date
"""

LEDGER_DAILY_TREND_SQL = f"""
WITH ledger AS ({DISTINCT_LEDGER}),
calendar AS (
    SELECT template, {_date_spine("local_date")} AS local_date FROM ledger GROUP BY template
),
daily AS (
    SELECT template, local_date, count(status) AS handled,
           count(*) FILTER (status = 'sent') AS sent,
           count(*) FILTER (status = 'failed') AS failed,
           count(*) FILTER (status = 'NA') AS no_number
    FROM calendar LEFT JOIN ledger USING (template, local_date) GROUP BY ALL
)
SELECT *, sum(sent) OVER week / nullif(sum(handled) OVER week, 0) AS sent_rate_7d,
       (sum(sent) OVER (PARTITION BY template ORDER BY local_date))::BIGINT AS sent_to_date
FROM daily
WINDOW week AS (PARTITION BY template ORDER BY local_date RANGE INTERVAL 6 DAY PRECEDING)
"""

DUPLICATE_SENDS_SQL = f"""
SELECT template, local_date, key_kind, key_value, count(*) AS messages,
       count(DISTINCT nullif(patient_id, 'None')) AS patients,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM (SELECT *, unnest(['identifier', 'mobile']) AS key_kind,
             unnest([identifier, mobile_no]) AS key_value
      FROM ({DISTINCT_LEDGER}) WHERE status = 'sent')
WHERE key_value NOT IN ('', 'None')
GROUP BY ALL HAVING messages >= 2
"""

UNREACHABLE_PATIENTS_SQL = f"""
SELECT patient_id, count(*) AS misses, count(*) FILTER (status = 'NA') AS no_number,
       min(logged_at) AS first_miss_at, max(logged_at) AS last_miss_at, last_sent_at,
       last(mobile_no ORDER BY logged_at, mobile_no) AS mobile_no
FROM (SELECT *, max(logged_at) FILTER (status = 'sent') OVER (PARTITION BY patient_id)
               AS last_sent_at
      FROM ({DISTINCT_LEDGER}) WHERE patient_id <> 'None')
WHERE coalesce(logged_at > last_sent_at, true)
GROUP BY ALL HAVING misses >= 3
"""

# Exact counts for validating the plan's approximate counts.
EXACT_MONTHLY_REACH_SQL = """
SELECT template, date_trunc('month', logged_at)::DATE AS send_month, count(*) AS messages,
       count(DISTINCT identifier) FILTER (identifier NOT IN ('', 'None')) AS patients,
       count(DISTINCT nullif(mobile_no, '')) AS phones
FROM send_ledger WHERE status = 'sent' GROUP BY template, ROLLUP (send_month)
"""

REMINDER_ATTENDANCE_SQL = f"""
WITH reminders AS (
    SELECT patient_id, logged_at::DATE AS send_date, bool_or(status = 'sent') AS delivered
    FROM send_ledger WHERE template = {TEMPLATE} AND patient_id <> 'None' GROUP BY ALL
),
visits AS (SELECT DISTINCT patient_id, visit_date FROM ({sql.VISITS}) WHERE visit_date <= {TODAY})
SELECT patient_id, send_date, delivered,
       max(visit_date) FILTER (visit_date <= send_date) AS previous_visit,
       min(visit_date) FILTER (visit_date > send_date) AS next_visit,
       CASE WHEN next_visit - send_date <= 7 THEN true WHEN send_date + 7 < {TODAY} THEN false END
         AS attended
FROM reminders LEFT JOIN visits USING (patient_id)
GROUP BY patient_id, send_date, delivered
"""

REPORT_MONTHLY_PIVOT_SQL = f"""
SELECT report_month, server_name, count(*) FILTER (status = '200') AS success,
       count(*) FILTER (status = '500') AS failed,
       count(*) FILTER (status = 'Not Executed') AS not_executed,
       count(*) - success - failed - not_executed AS other_status, count(*) AS total,
       success / total AS success_rate
FROM ({REPORT_IMPORT_SQL}) WHERE mode IS DISTINCT FROM 'Testing'
GROUP BY report_month, server_name
"""

REPORT_AREA_ROLLUP_SQL = f"""
SELECT (3 - grouping(city) - grouping(district) - grouping(trimester))::INT AS depth,
       city, district, trimester, count(*) AS messages,
       count(DISTINCT nullif(patient_id, '')) AS patients,
       count(DISTINCT nullif(patient_id, '')) FILTER (status = '200') AS reached,
       reached / nullif(patients, 0) AS reach_rate
FROM ({_LIVE_REPORT}) GROUP BY ROLLUP (city, district, trimester) HAVING messages > 0
"""

RUN_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM ({DUE_COHORT_SQL})) AS cohort_rows,
       (SELECT count(*) FROM ({LOG_ENTRIES})) AS gateway_entries,
       (SELECT count(*) FROM report_sheet) AS report_rows
"""

GATEWAY_NAME_CHECK_SQL = f"""
SELECT identifier, patient_id, name, EXISTS (
    SELECT 1 FROM ({TODAYS_LOG_ENTRIES})
    WHERE json_exists(extra, '$.customer_name') AND customer_name IS NOT DISTINCT FROM name
) AS already_logged
FROM ({DUE_PATIENTS_SQL})
"""

LEDGER_GATEWAY_RECONCILIATION_SQL = f"""
WITH recorded AS (
    SELECT local_date::VARCHAR AS send_day, template, name, count(*) AS n
    FROM ({DISTINCT_LEDGER}) WHERE status = 'sent' AND name <> 'None' GROUP BY ALL
),
logged AS (
    SELECT send_day, template_id AS template, customer_name AS name,
           count(DISTINCT broadcast_id) AS n
    FROM ({LOG_ENTRIES})
    WHERE broadcast_id || send_day || template_id IS NOT NULL AND customer_name <> 'None'
    GROUP BY ALL
)
SELECT send_day, template, name, coalesce(recorded.n, 0) AS ledger_sent,
       coalesce(logged.n, 0) AS gateway_sent,
       CASE WHEN logged.n IS NULL THEN 'ledger_only' WHEN recorded.n IS NULL THEN 'gateway_only'
            ELSE 'count_differs' END AS verdict
FROM recorded FULL JOIN logged USING (send_day, template, name)
WHERE ledger_sent <> gateway_sent
"""

LEDGER_REPORT_RECONCILIATION_SQL = f"""
WITH recorded AS (
    SELECT local_date::VARCHAR AS run_day, patient_id, count(*) AS n,
           count(*) FILTER (status = 'sent') AS sent
    FROM ({DISTINCT_LEDGER}) WHERE template = {TEMPLATE} GROUP BY ALL
),
reported AS (
    SELECT {sql.parse_date_prefix("reported_at")} AS run_day, patient_id, count(*) AS n,
           count(*) FILTER (status = '200') AS sent
    FROM ({_LIVE_REPORT}) WHERE run_day IS NOT NULL GROUP BY ALL
)
SELECT run_day, patient_id, coalesce(recorded.n, 0) AS ledger_rows,
       coalesce(reported.n, 0) AS report_rows,
       coalesce(recorded.sent, 0) AS ledger_sent, coalesce(reported.sent, 0) AS report_sent
FROM recorded FULL JOIN reported USING (run_day, patient_id)
WHERE patient_id NOT IN ('', 'None') AND (ledger_rows, ledger_sent) <> (report_rows, report_sent)
"""

MISSED_RUN_DAYS_SQL = f"""
WITH started AS (SELECT *, {sql.local_day("published_at")} AS on_day FROM run_triggers),
recorded AS (SELECT local_date AS on_day FROM ({DISTINCT_LEDGER}) WHERE template = {TEMPLATE}),
daily AS (
    SELECT local_date,
           (SELECT count(DISTINCT trigger_id) FROM started
            WHERE on_day = local_date) AS trigger_count,
           (SELECT count(*) FROM started WHERE on_day = local_date) AS deliveries,
           (SELECT count(*) FROM recorded WHERE on_day = local_date) AS ledger_rows
    FROM (SELECT {_date_spine("on_day")} AS local_date
          FROM (SELECT on_day FROM started UNION SELECT on_day FROM recorded))
)
SELECT *, if(trigger_count > 0, if(ledger_rows > 0, 'ran', 'no_output'),
             if(ledger_rows > 0, 'untriggered', 'missed')) AS verdict
FROM daily
"""

SENT_AFTER_EXCLUSION_SQL = f"""
SELECT DISTINCT ON (identifier, template, logged_at)
       identifier, template, logged_at, condition_id, last_updated,
       logged_at::DATE - updated_on AS days_since
FROM send_ledger JOIN ({sql.CODED_CONDITIONS}) USING (identifier)
WHERE status = 'sent' AND epoch_us(last_updated) <= epoch_us(logged_at - INTERVAL 7 HOUR)
  AND updated_on > logged_at::DATE - 287
ORDER BY last_updated DESC, condition_id
"""

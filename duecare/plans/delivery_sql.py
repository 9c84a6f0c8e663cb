"""DuckDB reference queries for :mod:`duecare.plans.delivery`, assuming the simulated gateway."""

from __future__ import annotations

from duecare.plans import shared_sql as sql
from duecare.plans.cohort_sql import DUE_COHORT_SQL
from duecare.plans.ingest_sql import REPORT_IMPORT_SQL
from duecare.plans.shared_sql import TEMPLATE, TODAY

_SERVER_NAME_PATTERN = "'^https://([^.]+)[.]example[.]org($|[/:?#])'"
_REMAINDER = """
list_reduce([digit::INT FOR digit IN string_split(to_number, '')],
            lambda rest, digit: (10 * rest + digit) % 19)"""


def build_delivery_ctes(cohort_sql: str) -> str:
    """Build a WITH clause with a cohort's delivery steps, from ``outbox`` to ``outcomes``."""
    return f"""
WITH outbox AS (
    SELECT * REPLACE ({sql.normalize_city("city")} AS city),
           sha256(json_merge_patch(json_object('template', {TEMPLATE}, 'day', {TODAY}),
                                   to_json(patient))::VARCHAR) AS message_key,
           {sql.phone("telecom", 1)} AS mobile, {sql.phone("telecom", 2)} AS mobile2,
           coalesce(nullif(regexp_extract(source, {_SERVER_NAME_PATTERN}, 1), ''), source) AS server_name
    FROM (SELECT DISTINCT * FROM ({cohort_sql})) patient
),
requests AS (
    SELECT *, {sql.dialled("number")} AS to_number
    FROM (SELECT *, unnest([1, 2]) AS attempt, unnest([mobile, mobile2]) AS number FROM outbox)
    WHERE number <> ''
),
replies AS (
    SELECT *, CASE WHEN rest IN (0, 1, 3, 5, 11) THEN 500
                   WHEN rest = 12 THEN 422 ELSE 200 END AS status
    FROM (SELECT *, {_REMAINDER} AS rest FROM requests)
),
sent AS (
    SELECT * FROM replies
    QUALIFY attempt = 1 OR lag(status) OVER (PARTITION BY message_key ORDER BY attempt) = 500
),
outcomes AS (
    SELECT o.*, coalesce(tries, 0)::INT AS attempts,
           coalesce(number, '') AS last_mobile, final_status,
           CASE WHEN tries IS NULL THEN 'NA' WHEN final_status = 200 THEN 'sent' ELSE 'failed' END
             AS ledger_status
    FROM outbox o LEFT JOIN (
        SELECT message_key, count(*) AS tries, arg_max(number, attempt) AS number,
               arg_max(status, attempt) AS final_status
        FROM sent GROUP BY ALL) USING (message_key)
)
"""


_DELIVERY_CTES = build_delivery_ctes(DUE_COHORT_SQL)


def _build_report_rows_sql(mobile: str, status_code: str, mode: str) -> str:
    return f"""{_DELIVERY_CTES}
SELECT '2024-01-15 08:00:00' AS reported_at, server_name, patient_id, identifier,
       {mobile} AS mobile, name, district, city, last_mens_date, last_visit_date,
       next_visit_date::VARCHAR AS next_visit_date, gestational_age, trimester,
       coalesce({status_code}::VARCHAR, 'Not Executed') AS status, '2024-01-15' AS report_date,
       '2024-01-01' AS report_month, {sql.label("status")} AS status_label, {mode}::VARCHAR AS mode
FROM outcomes
"""


MESSAGE_OUTBOX_SQL = f"""{_DELIVERY_CTES}
SELECT identifier, message_key, patient_id, name, telecom, mobile, mobile2,
       mobile <> '' AS contactable, server_name, city
FROM outbox
"""

MESSAGE_PAYLOADS_SQL = f"""{_DELIVERY_CTES}
SELECT identifier, attempt, to_number, json_object(
    'to_name', name, 'to_number', to_number, 'message_template_id', {TEMPLATE},
    'channel_integration_id', 'chn-main', 'language', json_object('code', 'en'),
    'parameters', json_object('body', json_array(
        json_object('key', '1', 'value_text', name, 'value', 'customer_name'),
        json_object('key', '2', 'value_text', next_visit_date, 'value', 'next_visit_date')))
    )::VARCHAR AS payload
FROM requests
"""

COHORT_PREVIEW_EXPORT_SQL = f"""
SELECT concat_ws('|', *COLUMNS(*)) AS line
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, 'None') FROM ({DUE_COHORT_SQL}))
"""

DISPATCH_ATTEMPTS_SQL = f"""{_DELIVERY_CTES}
SELECT identifier, attempt, to_number, status,
       if(status = 200, printf('{{"data": {{"id": "%s-%d"}}}}', message_key, attempt),
          printf('{{"error": {{"code": %d}}}}', status)) AS detail
FROM sent
"""

REMINDER_RUN_SQL = f"""{_DELIVERY_CTES}
SELECT identifier, patient_id, name, attempts, last_mobile, final_status, ledger_status
FROM outcomes
"""

REMINDER_RUN_RESTART_SQL = f"""{_DELIVERY_CTES}
SELECT identifier, attempts, 1::BIGINT AS ledger_rows, 1::BIGINT AS report_rows, ledger_status
FROM outcomes
"""

LEDGER_APPEND_SQL = f"""{_DELIVERY_CTES}
SELECT *, logged_at::DATE AS local_date FROM send_ledger
UNION ALL
SELECT patient_id, identifier, name, trim(mobile || ' ' || mobile2), {TEMPLATE}, ledger_status,
       TIMESTAMP '2024-01-15 08:00:00', {TODAY}
FROM outcomes
"""

REPORT_APPEND_SQL = _build_report_rows_sql("last_mobile", "final_status", "NULL")

REPORT_SHEET_EXPORT_SQL = f"""
SELECT row_no, coalesce(COLUMNS(* EXCLUDE (row_no))::VARCHAR, '') FROM (
    SELECT typed.* REPLACE (sheet.gestational_age AS gestational_age, sheet.trimester AS trimester)
    FROM ({REPORT_IMPORT_SQL}) typed JOIN report_sheet sheet ON typed.row_no = sheet.row_no
    UNION ALL BY NAME
    SELECT *, (SELECT coalesce(max(row_no), 0) FROM report_sheet)
              + row_number() OVER (ORDER BY identifier NULLS LAST) AS row_no
    FROM ({REPORT_APPEND_SQL}))
"""

REMINDER_DRY_RUN_SQL = _build_report_rows_sql(
    "mobile", "if(mobile = '', NULL, 200)", "'Testing'"
)

"""DuckDB reference queries for :mod:`duecare.plans.ingest`."""

from __future__ import annotations

from duecare.plans import shared_sql as sql
from duecare.plans.shared_sql import TEMPLATE, json_scalar, parse_date

_READINGS = sql.raw_readings("(SELECT DISTINCT * FROM observations)")

OBSERVATION_READINGS_SQL = f"""
SELECT observation_id, last_updated, position, source, patient_id, identifier,
       {parse_date("last_visit_date")} AS visit_date, code_system, code,
       {parse_date("date_text")} AS date_value,
       CASE WHEN regexp_full_match(number_text, {sql.DECIMAL_PATTERN})
            THEN number_text::DOUBLE END AS amount
FROM ({_READINGS})
"""

OBSERVATION_REJECTS_SQL = f"""
WITH readings AS (SELECT * FROM ({_READINGS}) WHERE code_system = {sql.LOINC})
SELECT DISTINCT observation_id, last_updated, 0 AS position, 'visit_date' AS problem,
       last_visit_date AS raw_value, source
FROM observations WHERE last_visit_date IS NOT NULL AND {parse_date("last_visit_date")} IS NULL
UNION ALL
SELECT observation_id, last_updated, position, 'lmp', date_text, source
FROM readings
WHERE code = {sql.LMP_CODE} AND date_text IS NOT NULL AND {parse_date("date_text")} IS NULL
UNION ALL
SELECT observation_id, last_updated, position, 'age', number_text, source
FROM readings
WHERE code IN {sql.AGE_CODES}
  AND (NOT regexp_full_match(number_text, {sql.DECIMAL_PATTERN})
       OR position > 0 AND regexp_matches(number_text, '[.]0*[1-9]'))
"""

OBSERVATION_UPSERT_SQL = f"""
SELECT observation_id, last_updated, identifier, last_visit_date, components, value_x, code,
       CASE WHEN bool_and(early) OVER versions THEN 'kept'
            WHEN bool_or(early) OVER versions THEN 'updated' ELSE 'inserted' END AS outcome
FROM (SELECT *, {sql.utc_day("last_updated")} < DATE '2024-01-01' AS early FROM observations)
WINDOW versions AS (PARTITION BY observation_id)
QUALIFY row_number() OVER (versions ORDER BY last_updated DESC) = 1
"""

LOG_ENTRIES = f"""
SELECT response_id, position::INT AS position, {json_scalar("entry", "$.id")} AS broadcast_id,
       {json_scalar("entry", "$.send_at")} AS send_at, {sql.parse_date_prefix("send_at")} AS send_day,
       {json_scalar("entry", "$.message_template.id")} AS template_id,
       {json_scalar("entry", "$.contact_extra.customer_name")} AS customer_name,
       {json_scalar("entry", "$.contact_extra.next_visit_date")} AS next_visit_date,
       json_extract(entry, '$.contact_extra') AS extra
FROM (
    SELECT response_id, generate_subscripts(entries, 1) AS position, unnest(entries) AS entry
    FROM (SELECT response_id, json_extract(if(json_valid(body), body, NULL), '$.data[*]') AS entries
          FROM gateway_log WHERE http_status = 200))
"""

TODAYS_LOG_ENTRIES = f"""
SELECT * FROM ({LOG_ENTRIES}) WHERE send_day = '2024-01-15' AND template_id = {TEMPLATE}
"""

GATEWAY_LOG_INGEST_SQL = f"SELECT * EXCLUDE (extra) FROM ({LOG_ENTRIES})"

GATEWAY_DAY_PARAMETERS_SQL = f"""
SELECT response_id, position, param_name, {json_scalar("param", "$")} AS param_value
FROM (
    SELECT *,
           json_extract(extra, '/' || replace(replace(param_name, '~', '~0'), '/', '~1')) AS param
    FROM (SELECT *, unnest(if(len(json_keys(extra)) > 0, json_keys(extra), [NULL])) AS param_name
          FROM ({TODAYS_LOG_ENTRIES})))
"""

LEDGER_INGEST_SQL = """
SELECT nullif(patient_id, 'None') AS patient_id, nullif(identifier, 'None') AS identifier,
       nullif(name, 'None') AS name, mobile_no, template, status, logged_at,
       split_part(mobile_no, ' ', 1) AS mobile,
       regexp_extract(mobile_no, '(?s) (.*)', 1) AS mobile2,
       logged_at::DATE AS local_date, count(*) AS copies
FROM send_ledger GROUP BY ALL
"""


def _parse_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]{{1,18}}') THEN {expr}::BIGINT END"


REPORT_IMPORT_SQL = f"""
SELECT * EXCLUDE (mode) REPLACE ({_parse_integer("gestational_age")} AS gestational_age,
                                 {_parse_integer("trimester")} AS trimester),
       coalesce({sql.parse_date_prefix("reported_at")}, '') AS report_date,
       if(report_date = '', '', report_date[:7] || '-01') AS report_month,
       {sql.label("status")} AS status_label, mode
FROM report_sheet
"""

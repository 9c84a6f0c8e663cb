"""DuckDB reference queries for the labelled examples used by :mod:`duecare.plans.learning`."""

from __future__ import annotations

from duecare.plans.ingest_sql import OBSERVATION_READINGS_SQL
from duecare.plans.shared_sql import AGE_CODES, LOINC

SENDS_SQL = """
SELECT patient_id, template, logged_at::DATE AS send_date, bool_and(status = 'failed') AS failed
FROM send_ledger WHERE status IN ('sent', 'failed') AND patient_id <> 'None' GROUP BY ALL
"""

MEASURED_VISITS_SQL = f"""
SELECT patient_id, visit_date,
       max(amount) FILTER (code = 'X4000-0' AND amount BETWEEN 5 AND 50) AS height_cm,
       max(amount) FILTER (code IN {AGE_CODES} AND amount BETWEEN 1 AND 42) AS recorded_weeks
FROM ({OBSERVATION_READINGS_SQL})
WHERE code_system = {LOINC} AND patient_id IS NOT NULL AND visit_date IS NOT NULL
GROUP BY ALL HAVING height_cm IS NOT NULL
"""

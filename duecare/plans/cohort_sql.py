"""DuckDB reference queries for :mod:`duecare.plans.cohort`."""

from __future__ import annotations

from duecare.plans import shared_sql as sql
from duecare.plans.shared_sql import TEMPLATE, TODAY

_COHORT_COLUMNS = """source, patient_id, identifier, name, telecom, district, city, last_mens_date,
    gestational_age, trimester, last_visit_date, next_visit_date"""
_ESTIMATE_ORDER_BY = """gestational_age DESC NULLS LAST, last_mens_date DESC, last_visit_date DESC,
    telecom, name, patient_id, source, district, city"""
_LAST_FOUR_WEEKS = f"SELECT {TODAY} - n::INT AS run_date FROM range(28) days(n)"


def _due_rule(today: str, lead_days: str) -> str:
    return f"""
    CASE WHEN day_diff > 0 AND day_diff % (7 * week_range) = 0 THEN 'cadence'
         WHEN day_diff < 0 AND dayofweek({today}) + 2 = trimester + {lead_days}
           THEN 'weekday' END"""


def build_selection_ctes(runs_sql: str, stored_at: str = "last_updated") -> str:
    """Build a WITH clause that evaluates every cohort selection step per row of ``runs_sql``.

    Each run has ``run_date``, ``template_id``, ``lookback_weeks``, ``lead_days`` and ``stored_by``,
    the inclusive cutoff for health records in epoch microseconds (null includes all records).
    """
    return f"""
WITH runs AS MATERIALIZED ({runs_sql}),
datings AS MATERIALIZED (
    SELECT *, {sql.parse_date("last_visit_date")} AS visit_date, {sql.parse_date("date_text")} AS lmp,
           CASE WHEN regexp_full_match(number_text, {sql.DECIMAL_PATTERN})
                THEN try_cast(number_text AS DECIMAL(38, 18)) END AS weeks
    FROM ({sql.raw_readings("observations")})
    WHERE code_system = {sql.LOINC} AND (code = {sql.LMP_CODE} OR code IN {sql.AGE_CODES})
      AND coalesce(active = 'true', position > 0)
),
aged AS (
    SELECT *, CASE WHEN code = {sql.LMP_CODE} THEN date_text ELSE '' END AS last_mens_date,
           CASE WHEN code = {sql.LMP_CODE} THEN {sql.sundays_between("run_date", "lmp")}
                WHEN position = 0 OR weeks = trunc(weeks)
                THEN try_cast(round(weeks) AS BIGINT)
                     + {sql.sundays_between("run_date", "visit_date")}
           END AS gestational_age
    FROM datings JOIN runs ON run_date - visit_date < 7 * lookback_weeks
    WHERE (code <> {sql.LMP_CODE} OR run_date - lmp < 287)
      AND coalesce(epoch_us({stored_at}) <= stored_by, true)
),
estimates AS (
    SELECT *, {sql.json_scalar("name_item", "$.text")} AS name,
           {sql.json_scalar("phone_item", "$.value")} AS telecom,
           {sql.trimester("gestational_age")} AS trimester
    FROM (SELECT *, unnest(telecoms) AS phone_item
          FROM (SELECT *, unnest(names) AS name_item FROM aged))
),
stages AS (
    SELECT *, [4, 2, 1][trimester]::BIGINT AS week_range
    FROM estimates
    QUALIFY trimester > 0 AND 1 = row_number() OVER (
        PARTITION BY run_date, template_id, identifier ORDER BY {_ESTIMATE_ORDER_BY})
),
due AS (
    SELECT *, run_date + lead_days AS next_visit_date,
           {_due_rule("run_date", "lead_days")} AS due_rule
    FROM (SELECT *, if(last_mens_date = '', -1, run_date - lmp + lead_days) AS day_diff FROM stages)
    WHERE due_rule IS NOT NULL
),
excluding AS (
    SELECT * FROM ({sql.CONDITION_CONTACTS}) JOIN runs ON run_date - updated_on < 287
    WHERE coalesce(epoch_us(last_updated) <= stored_by, true)
),
audit AS (
    SELECT *, CASE WHEN ledger_by_identifier OR ledger_by_phone THEN 0
                   WHEN own_conditions + phone_conditions + unlinked_conditions = 0 THEN 1
                   ELSE unlinked_conditions END AS cohort_rows
    FROM (
        SELECT d.*,
               {_count_conditions("e.identifier = d.identifier")} AS own_conditions,
               {_count_conditions("e.telecom = d.telecom AND e.identifier IS NOT NULL"
                            " AND e.identifier IS DISTINCT FROM d.identifier")} AS phone_conditions,
               {_count_conditions("e.telecom = d.telecom AND e.identifier IS NULL")}
                 AS unlinked_conditions,
               {_exists_in_ledger("l.identifier = d.identifier")} AS ledger_by_identifier,
               {_exists_in_ledger("l.mobile_no = d.telecom")} AS ledger_by_phone
        FROM due d)
),
cohort AS (SELECT *, unnest(range(cohort_rows)) AS copy_number FROM audit)
"""


def _count_conditions(predicate: str) -> str:
    same_run = "e.run_date = d.run_date AND e.template_id = d.template_id"
    return f"(SELECT count(*) FROM excluding e WHERE {same_run} AND {predicate})"


def _exists_in_ledger(predicate: str) -> str:
    same_run = "l.logged_at::DATE = d.run_date AND l.template = d.template_id"
    return f"EXISTS (SELECT 1 FROM send_ledger l WHERE {same_run} AND {predicate})"


def _build_single_run_ctes(lookback_weeks: int) -> str:
    run_sql = f"""
    SELECT {TODAY} AS run_date, {TEMPLATE} AS template_id, {lookback_weeks} AS lookback_weeks,
           1 AS lead_days, NULL::BIGINT AS stored_by"""
    return build_selection_ctes(run_sql)


def _build_past_runs_sql(run_dates_sql: str) -> str:
    return f"""
    SELECT run_date, {TEMPLATE} AS template_id, 1 AS lookback_weeks, 1 AS lead_days,
           epoch_us(run_date + INTERVAL 1 HOUR) AS stored_by
    FROM ({run_dates_sql})"""


def build_replayed_cohorts_sql(
    run_dates_sql: str, stored_at: str = "last_updated"
) -> str:
    """Build a query for the cohort as of 01:00 UTC on each ``run_date`` in ``run_dates_sql``."""
    return build_cohorts_sql(_build_past_runs_sql(run_dates_sql), stored_at)


def build_cohorts_sql(runs_sql: str, stored_at: str = "last_updated") -> str:
    """Build a query for each run's cohort and ``run_date``, using :func:`build_selection_ctes`."""
    return f"{build_selection_ctes(runs_sql, stored_at)} SELECT run_date, {_COHORT_COLUMNS} FROM cohort"


_TODAY_CTES = _build_single_run_ctes(lookback_weeks=1)

GESTATIONAL_ESTIMATES_SQL = f"""{_TODAY_CTES}
SELECT observation_id, if(position = 0, 'value', 'component') AS origin, source, patient_id,
       identifier, name, telecom, district, city, last_mens_date, last_visit_date, gestational_age
FROM estimates
"""

PREGNANCY_STAGE_SQL = f"""{_TODAY_CTES}
SELECT identifier, source, patient_id, name, telecom, district, city, last_mens_date,
       last_visit_date, gestational_age, trimester, week_range
FROM stages
"""

DUE_PATIENTS_SQL = (
    f"{_TODAY_CTES} SELECT {_COHORT_COLUMNS}, day_diff, due_rule FROM due"
)

EXCLUDING_CONDITIONS_SQL = f"""
SELECT condition_id, identifier, telecom, code, updated_on
FROM ({sql.CONDITION_CONTACTS}) WHERE {TODAY} - updated_on < 287
"""

SENT_IDENTIFIERS_TODAY_SQL = f"""
SELECT identifier, mobile_no FROM send_ledger
WHERE logged_at::DATE = {TODAY} AND template = {TEMPLATE}
"""

DUE_COHORT_SQL = f"{_TODAY_CTES} SELECT {_COHORT_COLUMNS} FROM cohort"

DUE_COHORT_EITHER_KEY_SQL = f"""{_TODAY_CTES}
SELECT {_COHORT_COLUMNS} FROM audit WHERE cohort_rows = 1 AND unlinked_conditions = 0
"""

_CAMPAIGN_RUNS = f"""
SELECT {TODAY} AS run_date, template_id, channel_id, coalesce(lookback_weeks, 1) AS lookback_weeks,
       coalesce(lead_days, 1) AS lead_days, NULL::BIGINT AS stored_by
FROM campaigns
"""

ALL_CAMPAIGNS_COHORT_SQL = f"""{build_selection_ctes(_CAMPAIGN_RUNS)}
SELECT template_id, channel_id, {_COHORT_COLUMNS} FROM cohort
"""

COHORT_BACKFILL_SQL = build_replayed_cohorts_sql(_LAST_FOUR_WEEKS)

VISIT_ESTIMATE_MAXIMA_SQL = f"""{_TODAY_CTES}
SELECT source, patient_id, identifier, name, district, city, telecom, last_visit_date,
       max(last_mens_date) AS last_mens_date, max(gestational_age) AS gestational_age,
       max(trimester) AS trimester
FROM estimates GROUP BY ALL
"""

LATEST_LMP_PER_PATIENT_SQL = f"""
SELECT DISTINCT ON (identifier)
       identifier, last_mens_date, gestational_age, trimester, patient_id, last_visit_date
FROM ({VISIT_ESTIMATE_MAXIMA_SQL})
ORDER BY ALL DESC NULLS LAST
"""

COHORT_FUNNEL_SQL = f"""{_TODAY_CTES},
steps(step, stage, patients) AS (
    SELECT 1, 'observed', count(DISTINCT [identifier]) FROM observations
    UNION ALL SELECT 2, 'recent_visit', count(DISTINCT [identifier])
              FROM ({sql.VISITS}) WHERE visit_date > {TODAY} - 7
    UNION ALL SELECT 3, 'estimated', count(DISTINCT [identifier]) FROM estimates
    UNION ALL SELECT 4, 'staged', count(DISTINCT [identifier]) FROM stages
    UNION ALL SELECT 5, 'due', count(DISTINCT [identifier]) FROM due
    UNION ALL SELECT 6, 'selected', count(DISTINCT [identifier]) FROM cohort
)
SELECT *, coalesce(lag(patients) OVER (ORDER BY step) - patients, 0) AS dropped FROM steps
"""

EXCLUSION_AUDIT_SQL = f"""{_TODAY_CTES}
SELECT identifier, telecom, own_conditions, phone_conditions, unlinked_conditions,
       ledger_by_identifier, ledger_by_phone, cohort_rows
FROM audit
"""

REMINDER_CALENDAR_SQL = f"""{_TODAY_CTES},
days AS (
    SELECT identifier, district, {TODAY} + n::INT AS send_date,
           gestational_age + {sql.sundays_between("send_date", TODAY)} AS age,
           if(last_mens_date = '', -1, send_date - lmp + 1) AS day_diff
    FROM (SELECT *, unnest(range(28)) AS n FROM stages)
),
banded AS (SELECT *, {sql.trimester("age")} AS trimester, [4, 2, 1][trimester] AS week_range
           FROM days)
SELECT identifier, send_date, send_date + 1 AS next_visit_date, district, age AS gestational_age,
       trimester, {_due_rule("send_date", "1")} AS due_rule
FROM banded WHERE trimester > 0 AND due_rule IS NOT NULL
"""

DISTRICT_CASELOAD_SQL = f"""{_TODAY_CTES}
SELECT {sql.normalize_city("s.city")} AS city, s.district, count(*) AS patients,
       count(*) FILTER (s.trimester = 1) AS trimester_1,
       count(*) FILTER (s.trimester = 2) AS trimester_2,
       count(*) FILTER (s.trimester = 3) AS trimester_3,
       count(a.cohort_rows) AS due, count(*) FILTER (a.cohort_rows > 0) AS selected,
       median(s.gestational_age::DOUBLE) AS median_age
FROM stages s LEFT JOIN audit a ON s.identifier IS NOT DISTINCT FROM a.identifier
GROUP BY 1, 2
"""

OVERDUE_PATIENTS_SQL = f"""{_build_single_run_ctes(lookback_weeks=41)},
seen AS (
    SELECT identifier, max(visit_date) AS last_seen FROM ({sql.VISITS})
    WHERE visit_date <= {TODAY} GROUP BY ALL
)
SELECT identifier, patient_id, name, telecom, district, gestational_age, trimester, last_seen,
       {TODAY} - last_seen - 7 * week_range AS days_overdue
FROM stages s JOIN seen USING (identifier)
WHERE days_overdue > 0
  AND NOT EXISTS (SELECT 1 FROM excluding e WHERE e.identifier = s.identifier)
  AND NOT EXISTS (SELECT 1 FROM excluding e WHERE e.telecom = s.telecom)
"""

SHADOWED_PATIENTS_SQL = f"""{_TODAY_CTES},
records AS (
    SELECT *, rank() OVER (PARTITION BY identifier ORDER BY {_ESTIMATE_ORDER_BY}) AS place,
           [4, 2, 1][trimester] AS week_range, run_date + 1 AS next_visit_date,
           if(last_mens_date = '', -1, run_date - lmp + 1) AS day_diff,
           if(identifier IN {sql.PLACEHOLDER_VALUES}, NULL, identifier) AS real_identifier
    FROM estimates
    QUALIFY 1 = row_number() OVER (
        PARTITION BY identifier, source, patient_id ORDER BY {_ESTIMATE_ORDER_BY})
)
SELECT {_COHORT_COLUMNS}, if(real_identifier IS NULL, 'no_identifier', 'shared_identifier') AS cause
FROM records r
ANTI JOIN (SELECT * FROM records WHERE place = 1) w
  ON w.source IS NOT DISTINCT FROM r.source AND w.patient_id = r.patient_id
WHERE place > 1 AND trimester > 0 AND {_due_rule("run_date", "1")} IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM (SELECT identifier, telecom FROM excluding UNION {SENT_IDENTIFIERS_TODAY_SQL}) b
    WHERE b.identifier = r.real_identifier OR b.telecom = r.telecom)
"""

_STORED_BY_MIDNIGHT = """least(make_timestamp(epoch_us(last_updated)), CASE WHEN NOT EXISTS (
    SELECT 1 FROM observations earlier WHERE earlier.observation_id = datings.observation_id
    AND earlier.last_updated < datings.last_updated) THEN visit_date + INTERVAL 17 HOUR END)"""

LATE_RECORD_MISSES_SQL = f"""
SELECT DISTINCT prompt.* FROM ({build_replayed_cohorts_sql(_LAST_FOUR_WEEKS, _STORED_BY_MIDNIGHT)}) prompt
ANTI JOIN ({build_selection_ctes(_build_past_runs_sql(_LAST_FOUR_WEEKS))} SELECT * FROM due) seen
  ON prompt.run_date = seen.run_date AND prompt.identifier IS NOT DISTINCT FROM seen.identifier
"""

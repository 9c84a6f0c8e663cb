"""DuckDB reference queries giving exact results for :mod:`duecare.plans.records`."""

from __future__ import annotations

from duecare.plans import shared_sql as sql
from duecare.plans.ingest_sql import OBSERVATION_READINGS_SQL
from duecare.plans.shared_sql import AGE_CODES, LMP_CODE, LOINC, TODAY, json_scalar

OBSERVATION_CODE_PROFILE_SQL = f"""
SELECT source, if(position = 0, 'value', 'component') AS origin, code_system, code,
       count(*) AS readings, count(DISTINCT patient_id) AS patients, count(date_value) AS with_date,
       count(amount) AS with_amount, min(amount) AS min_amount, max(amount) AS max_amount,
       coalesce(code_system = {LOINC} AND (code = {LMP_CODE} OR code IN {AGE_CODES}), false)
         AS used_for_dating
FROM ({OBSERVATION_READINGS_SQL}) GROUP BY ALL
"""

PREGNANCY_EPISODES_SQL = f"""
WITH dates AS (
    SELECT identifier, date_value, count(*) AS n FROM ({OBSERVATION_READINGS_SQL})
    WHERE code_system = {LOINC} AND code = {LMP_CODE}
      AND date_value IS NOT NULL AND identifier IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT *, coalesce(date_value - lag(date_value) OVER dated > 90, true) AS starts_episode
    FROM dates WINDOW dated AS (PARTITION BY identifier ORDER BY date_value)
),
numbered AS (
    SELECT *, sum(starts_episode::INT) OVER (PARTITION BY identifier ORDER BY date_value)::INT
             AS episode
    FROM starts
),
episodes AS (
    SELECT identifier, episode, first(date_value ORDER BY n DESC, date_value) AS lmp,
           min(date_value) AS first_lmp, max(date_value) AS last_lmp, sum(n)::BIGINT AS readings
    FROM numbered GROUP BY ALL
)
SELECT *, (SELECT min(updated_on) FROM ({sql.CODED_CONDITIONS}) c
           WHERE c.identifier = e.identifier AND updated_on - lmp BETWEEN 1 AND 287) AS ended_on
FROM episodes e
"""

VISIT_COVERAGE_SQL = f"""
WITH seen AS (
    SELECT *, upper(trim(district, ' ')) AS place FROM ({sql.VISITS}) WHERE identifier IS NOT NULL
),
cared_for AS (
    SELECT count(DISTINCT visit_date) FILTER (during) AS visits,
           min(visit_date - lmp) FILTER (during) AS wait,
           first(place ORDER BY during DESC, visit_date DESC, place DESC NULLS LAST) AS district,
           lmp + 84 >= (SELECT min(visit_date) FROM seen) AS observable
    FROM (SELECT *, visit_date BETWEEN lmp AND coalesce(ended_on, lmp + 287) AS during
          FROM ({PREGNANCY_EPISODES_SQL}) LEFT JOIN seen USING (identifier))
    WHERE identifier NOT IN {sql.PLACEHOLDER_VALUES} AND coalesce(ended_on, lmp + 287) <= {TODAY}
    GROUP BY identifier, episode, lmp
)
SELECT district, count(*) AS pregnancies, count(*) FILTER (visits = 0) AS without_visit,
       count(*) FILTER (NOT observable) AS early_unobservable,
       count(*) FILTER (observable) AS early_observable,
       count(*) FILTER (observable AND wait <= 84) AS early_first_visit,
       count(*) FILTER (visits >= 4) AS four_visits, count(*) FILTER (visits >= 8) AS eight_visits,
       avg(visits) AS mean_visits
FROM cared_for GROUP BY district
"""

DATING_DISAGREEMENT_SQL = f"""
SELECT patient_id, visit_date, lmp, {sql.sundays_between("visit_date", "lmp")} AS lmp_weeks,
       recorded_weeks, recorded_weeks - lmp_weeks AS difference
FROM (
    SELECT patient_id, visit_date, min(date_value) FILTER (code = {LMP_CODE}) AS lmp,
           max(amount) FILTER (code IN {AGE_CODES}) AS recorded_weeks
    FROM ({OBSERVATION_READINGS_SQL})
    WHERE code_system = {LOINC} AND patient_id IS NOT NULL AND visit_date IS NOT NULL
    GROUP BY ALL)
WHERE abs(difference) > 2
"""

VISIT_GAPS_SQL = f"""
SELECT identifier, count(*) AS visits, min(visit_date) AS first_visit,
       max(visit_date) AS last_visit,
       max(gap) AS longest_gap, median(gap::DOUBLE) AS median_gap,
       count(*) FILTER (gap > 28) AS long_gaps
FROM (
    SELECT *, visit_date - lag(visit_date) OVER (PARTITION BY identifier ORDER BY visit_date) AS gap
    FROM (SELECT DISTINCT identifier, visit_date FROM ({sql.VISITS})
          WHERE identifier IS NOT NULL AND visit_date <= {TODAY}))
GROUP BY ALL
"""

CONTACT_DIRECTORY_SQL = f"""
SELECT identifier, name, telecom, {sql.phone("telecom", 1)} AS mobile,
       {sql.phone("telecom", 2)} AS mobile2, {sql.dialled("mobile")} AS to_number,
       trim(mobile || ' ' || mobile2) AS mobile_no, observation_count, last_seen
FROM (
    SELECT identifier, {json_scalar("name_item", "$.text")} AS name,
           {json_scalar("phone_item", "$.value")} AS telecom,
           count(DISTINCT observation_id) AS observation_count, max(last_updated) AS last_seen
    FROM (SELECT *, unnest(telecoms) AS phone_item
          FROM (SELECT *, unnest(names) AS name_item FROM observations))
    GROUP BY ALL)
"""

SHARED_NUMBERS_SQL = f"""
SELECT ltrim(if(number LIKE '62%', number[3:], number), '0') AS subscriber,
       count(DISTINCT identifier) AS identifiers, count(DISTINCT telecom) AS spellings,
       min(identifier) AS first_identifier, max(last_seen) AS last_seen
FROM (SELECT *, unnest([mobile, mobile2]) AS number FROM ({CONTACT_DIRECTORY_SQL}))
WHERE identifier IS NOT NULL AND subscriber <> ''
GROUP BY ALL HAVING identifiers >= 2
"""

_CURRENT_RECORDS = """
SELECT DISTINCT ON (source, patient_id) * FROM observations WHERE patient_id IS NOT NULL
ORDER BY last_updated DESC, observation_id DESC
"""

PHONE_REPAIRS_SQL = rf"""
WITH texts AS (
    SELECT source, patient_id, {json_scalar("item", "$.value")} AS telecom,
           {sql.phone("telecom", 1)} AS dialled, {sql.phone("telecom", 2)} AS fallback,
           regexp_replace(translate(telecom, '０１２３４５６７８９', '0123456789'),
                          '((?:\d-?){{8}}\d)-(\d{{9}}|(?:0|62)(?:-?\d){{8}})',
                          '\1|\2', 'g') AS apart,
           regexp_replace(replace(apart, '-', ''), '\b([0-9]{{1,5}}) ', '\1', 'g') AS digits
    FROM (SELECT *, unnest(telecoms) AS item FROM ({_CURRENT_RECORDS}))
)
SELECT DISTINCT source, patient_id, telecom,
       CASE WHEN dialled = '' THEN 'rejected' WHEN length(dialled) < 9 THEN 'fragment_dialled'
            WHEN number IN (dialled, fallback) AND regexp_matches(number, '^(62)?0')
              THEN 'leading_zero' END AS problem,
       regexp_replace(number, '^(62)?0*', '62') AS suggested_number
FROM (SELECT *, unnest(regexp_extract_all(digits, '[0-9]{{9,}}')) AS number FROM texts)
WHERE problem IS NOT NULL AND number NOT IN {sql.PLACEHOLDER_VALUES} AND suggested_number <> '62'
"""

SOURCE_CONTACT_QUALITY_SQL = f"""
WITH latest AS (
    SELECT *, coalesce(len(telecoms), 0) > 0 AS listed,
           coalesce(list_bool_or([regexp_matches({json_scalar("item", "$.value")},
                                                 {sql.VALID_TELECOM_PATTERN})
                                  FOR item IN telecoms]), false) AS dialable
    FROM ({_CURRENT_RECORDS})
)
SELECT source, count(*) AS patients,
       count(*) FILTER (identifier IS NULL OR identifier = '') AS no_identifier,
       count(*) FILTER (names IS NULL OR len(names) = 0) AS no_name,
       count(*) FILTER (NOT listed) AS no_telecom, count(*) FILTER (dialable) AS usable,
       count(*) FILTER (listed AND NOT dialable) AS unusable, usable / patients AS usable_rate
FROM latest GROUP BY source
"""

IDENTIFIER_COLLISIONS_SQL = """
SELECT upper(trim(identifier, ' ')) AS identifier_key,
       count(DISTINCT [source, patient_id]) AS records,
       count(DISTINCT source) AS sources, count(DISTINCT identifier) AS spellings,
       count(DISTINCT observation_id) AS observation_count, max(last_updated) AS last_seen
FROM observations WHERE identifier IS NOT NULL AND patient_id IS NOT NULL
GROUP BY ALL HAVING records >= 2
"""

# One row per match key in each observation row.
MATCH_KEYS_SQL = f"""
SELECT patient_id, 'identifier' AS key_kind, identifier AS key_value
FROM observations WHERE identifier IS NOT NULL
UNION ALL
SELECT patient_id, 'telecom',
       unnest(list_distinct([{json_scalar("item", "$.value")} FOR item IN telecoms]))
FROM observations
"""

IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE holders AS MATERIALIZED (
    SELECT DISTINCT * FROM ({MATCH_KEYS_SQL})
    WHERE patient_id IS NOT NULL AND key_value NOT IN {sql.PLACEHOLDER_VALUES}
),
reached(origin, patient_id) AS (
    SELECT DISTINCT patient_id, patient_id FROM observations WHERE patient_id IS NOT NULL
    UNION
    SELECT origin, b.patient_id
    FROM reached JOIN holders a USING (patient_id) JOIN holders b USING (key_kind, key_value)
    WHERE b.patient_id > origin
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT patient_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
"""

# Exact lags for validating the plan's approximate quantiles.
SYNC_LAGS_SQL = f"""
SELECT source,
       floor((epoch_us(last_updated) - epoch_us(visit_date - INTERVAL 7 HOUR)) / 60e6)::BIGINT
         AS lag
FROM ({sql.VISITS})
"""

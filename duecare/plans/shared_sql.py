"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules hold reference queries that validate results under the plans' default settings. They
favour readability over performance and share no code with the Spark implementation.
"""

from __future__ import annotations

TODAY = "DATE '2024-01-15'"
TEMPLATE = "'tpl-anc'"
LOINC = "'http://loinc.org'"
LMP_CODE = "'8665-2'"
AGE_CODES = "('11885-1', '11888-5')"
EXCLUDING_CODES = "('234234234', '86569001')"
PLACEHOLDER_VALUES = "('', '0', '-', 'none', '0000000000', '0800000000000')"
DECIMAL_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"

_WHITESPACE_PATTERN = r"[ \t\n\r\f\v]*"
VALID_TELECOM_PATTERN = f"'^{_WHITESPACE_PATTERN}([0-9]+){_WHITESPACE_PATTERN}(?:[|,; ]{_WHITESPACE_PATTERN}([0-9]+){_WHITESPACE_PATTERN})?$'"


def json_scalar(text: str, path: str) -> str:
    """Return SQL that extracts the scalar at a JSON path as a string, or null if there is none."""
    document = f"(CASE WHEN json_valid({text}) THEN {text} END)"
    return (
        f"(CASE WHEN json_type({document}, '{path}') NOT IN ('OBJECT', 'ARRAY', 'NULL') "
        f"THEN json_extract_string({document}, '{path}') END)"
    )


def parse_date(text: str) -> str:
    """Return SQL that parses a year-month-day string as a date, or null if it is invalid."""
    return (
        f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?') "
        f"AND {text} NOT LIKE '0000%' THEN try_cast({text} AS DATE) END)"
    )


def utc_day(timestamp: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def local_day(timestamp: str) -> str:
    """Return SQL that converts a timestamp to its local date (UTC+7)."""
    return f"(make_timestamp(epoch_us({timestamp})) + INTERVAL 7 HOUR)::DATE"


def parse_date_prefix(text: str) -> str:
    """Return SQL that extracts a string's ``YYYY-MM-DD`` prefix, or null if there is none."""
    return f"nullif(regexp_extract({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), '')"


def sundays_between(end: str, start: str) -> str:
    """Return SQL for the signed number of Sunday week boundaries between two dates."""
    return f"((({end} - dayofweek({end})::INT) - ({start} - dayofweek({start})::INT)) // 7)"


def trimester(age_weeks: str) -> str:
    """Return SQL that maps a gestational age in weeks to a trimester."""
    return (
        f"(CASE WHEN {age_weeks} IS NULL OR {age_weeks} > 40 THEN -1 WHEN {age_weeks} > 35 THEN 3 "
        f"WHEN {age_weeks} > 27 THEN 2 ELSE ({age_weeks} <> 0)::INT END)::BIGINT"
    )


def phone(telecom: str, position: int) -> str:
    """Return SQL that extracts the first or second number of a valid telecom, otherwise ``''``."""
    return (
        f"regexp_extract(coalesce({telecom}, ''), {VALID_TELECOM_PATTERN}, {position})"
    )


def dialled(number: str) -> str:
    """Return SQL that prefixes a phone number with the country code if it is missing."""
    return (
        f"(CASE WHEN {number} LIKE '62%' THEN '' ELSE '62' END || nullif({number}, ''))"
    )


def normalize_city(city: str) -> str:
    """Return SQL that sentence-cases a city name and replaces underscores with spaces."""
    return f"replace(upper({city}[1:1]) || lower({city}[2:]), '_', ' ')"


def label(status: str) -> str:
    """Return SQL that maps a status string to its pivot label."""
    return f"(CASE {status} WHEN '200' THEN 'Success' WHEN '500' THEN 'Failed' ELSE {status} END)"


def raw_readings(observations: str) -> str:
    """Return SQL that flattens observation components and top-level values into raw strings."""
    passthrough_cols = (
        "* EXCLUDE (code, code_system, components, value_x, position, item)"
    )
    return f"""
    SELECT {passthrough_cols}, position::INT AS position,
           {json_scalar("item", "$.code.coding[0].system")} AS code_system,
           {json_scalar("item", "$.code.coding[0].code")} AS code,
           {json_scalar("item", "$.valueDateTime")} AS date_text,
           {json_scalar("item", "$.valueQuantity.value")} AS number_text
    FROM (SELECT *, generate_subscripts(components, 1) AS position, unnest(components) AS item
          FROM {observations})
    UNION ALL
    SELECT {passthrough_cols}, position, code_system, code,
           {json_scalar("item", "$")}, {json_scalar("item", "$.value")}
    FROM (SELECT *, 0 AS position, value_x AS item FROM {observations} WHERE code IS NOT NULL)
    """


VISITS = f"""
SELECT *, {parse_date("last_visit_date")} AS visit_date FROM observations
WHERE visit_date IS NOT NULL
"""

CODED_CONDITIONS = f"""
SELECT condition_id, identifier, telecoms, last_updated, {utc_day("last_updated")} AS updated_on,
       {json_scalar("coding", "$.code")} AS code
FROM (SELECT *, unnest(codings) AS coding FROM conditions)
WHERE code IN {EXCLUDING_CODES}
"""

CONDITION_CONTACTS = f"""
SELECT * EXCLUDE (telecoms, item), {json_scalar("item", "$.value")} AS telecom
FROM (SELECT *, unnest(telecoms) AS item FROM ({CODED_CONDITIONS}))
"""

DISTINCT_LEDGER = "SELECT DISTINCT *, logged_at::DATE AS local_date FROM send_ledger"

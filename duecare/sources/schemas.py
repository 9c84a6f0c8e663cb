"""Declared schemas of the input tables. Array elements and ``value_x`` hold JSON strings."""

OBSERVATIONS = """
    observation_id bigint, source string, patient_id string, identifier string, district string,
    city string, last_visit_date string, components array<string>, names array<string>,
    telecoms array<string>, active string, value_x string, code string, code_system string,
    last_updated timestamp
"""

# Loaded observations are partitioned by the first day of the visit month, as a string. Rows
# without a valid visit date go to the quarantine partition.
VISIT_MONTH = "visit_month"
QUARANTINE = "quarantine"

CONDITIONS = """
    condition_id bigint, identifier string, codings array<string>, telecoms array<string>,
    last_updated timestamp
"""

# logged_at is local wall-clock time, so its date needs no time zone conversion.
SEND_LEDGER = """
    patient_id string, identifier string, name string, mobile_no string, template string,
    status string, logged_at timestamp_ntz
"""

SEND_ATTEMPTS = """
    message_key string, attempt int, to_number string, http_status int, detail string,
    replied_at timestamp
"""

GATEWAY_LOG = "response_id bigint, fetched_at timestamp, http_status int, body string"

REPORT_SHEET = """
    row_no bigint, reported_at string, server_name string, patient_id string, identifier string,
    mobile string, name string, district string, city string, last_mens_date string,
    last_visit_date string, next_visit_date string, gestational_age string, trimester string,
    status string, mode string
"""

CAMPAIGNS = """
    template_id string, channel_id string, lookback_weeks int, lead_days int, test_number string
"""

RUN_TRIGGERS = "trigger_id bigint, published_at timestamp, payload string"

BY_TABLE = {
    "observations": OBSERVATIONS,
    "conditions": CONDITIONS,
    "send_ledger": SEND_LEDGER,
    "send_attempts": SEND_ATTEMPTS,
    "gateway_log": GATEWAY_LOG,
    "report_sheet": REPORT_SHEET,
    "campaigns": CAMPAIGNS,
    "run_triggers": RUN_TRIGGERS,
}


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a DDL schema. Structs and maps are not supported."""
    return tuple(field.split()[0] for field in schema.split(","))

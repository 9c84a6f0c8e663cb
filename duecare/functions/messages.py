"""Build gateway request payloads and derive statuses from the responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecare.functions.json_text import parse_struct

# Gateway statuses. Only UNDELIVERED triggers a fallback to the second number.
DELIVERED = 200
UNDELIVERED = 500
FIRST_HTTP_ERROR = 400

# Ledger statuses.
SENT = "sent"
FAILED = "failed"
NO_NUMBER = "NA"

# Report values: the status when there is no usable number, the test run mode, and pivot labels.
NOT_EXECUTED = "Not Executed"
TEST_MODE = "Testing"
STATUS_LABELS = {str(DELIVERED): "Success", str(UNDELIVERED): "Failed"}

# The message template's language and the names of its two parameters.
LANGUAGE = "en"
NAME_PARAMETER = "customer_name"
VISIT_PARAMETER = "next_visit_date"


def _build_struct(**fields: Column | str) -> Column:
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def build_request_payload(
    to_number: Column,
    name: Column,
    next_visit_date: Column,
    template_id: str,
    channel_id: str,
) -> Column:
    """Build the JSON body of a send request. A missing name is serialized as null, not omitted."""
    body = F.array(
        _build_struct(key="1", value_text=name, value=NAME_PARAMETER),
        _build_struct(
            key="2", value_text=next_visit_date.cast("string"), value=VISIT_PARAMETER
        ),
    )
    request = _build_struct(
        to_name=name,
        to_number=to_number,
        message_template_id=template_id,
        channel_integration_id=channel_id,
        language=_build_struct(code=LANGUAGE),
        parameters=_build_struct(body=body),
    )
    return F.to_json(request, {"ignoreNullFields": "false"})


def request_failed(http_status: Column) -> Column:
    """Check whether a request got no response or returned an HTTP error."""
    return http_status.isNull() | (http_status >= FIRST_HTTP_ERROR)


def parse_reply_status(http_status: Column, response_body: Column) -> Column:
    """Return 200 for any success, otherwise the error code in the body, defaulting to 500."""
    error_code = parse_struct(response_body, "error struct<code int>")["error"]["code"]
    return F.when(
        request_failed(http_status), F.coalesce(error_code, F.lit(UNDELIVERED))
    ).otherwise(DELIVERED)


def ledger_status(final_status: Column) -> Column:
    """Map the final gateway status (null if no send was attempted) to a ledger status."""
    return (
        F.when(final_status.isNull(), NO_NUMBER)
        .when(final_status == DELIVERED, SENT)
        .otherwise(FAILED)
    )


def status_label(status: Column) -> Column:
    """Map a status string to its pivot label. Unmapped statuses pass through unchanged."""
    labels = (F.when(status == code, label) for code, label in STATUS_LABELS.items())
    return F.coalesce(*labels, status)

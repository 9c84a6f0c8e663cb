"""The seam to the messaging gateway. The library itself opens no connection."""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle


class Request(NamedTuple):
    """One message to one number.

    A task that is lost after sending is run again. ``message_key`` and ``attempt`` are the same
    then, so a sender should pass them to the gateway as its idempotency key.
    """

    message_key: str
    attempt: int
    to_number: str
    payload: str


# Posts a request and returns the gateway's raw reply: the HTTP status and the body.
Sender = Callable[[Request], tuple[int, str]]

# The rehearsal gateway's error codes, by the remainder of the dialled number.
_SIMULATION_MODULUS = 19
_SIMULATED_ERRORS = {0: 500, 1: 500, 3: 500, 5: 500, 11: 500, 12: 422}


def rehearsal_sender(request: Request) -> tuple[int, str]:
    """A stand-in that sends nothing and fails a fixed share of numbers, to rehearse a live run."""
    remainder = reduce(
        lambda rest, digit: (10 * rest + int(digit)) % _SIMULATION_MODULUS,
        request.to_number,
        0,
    )
    if code := _SIMULATED_ERRORS.get(remainder):
        return code, json.dumps({"error": {"code": code}})
    return 200, json.dumps({"data": {"id": f"{request.message_key}-{request.attempt}"}})


def send_batches(
    sender: Sender, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send one task's requests in turn, and yield them with their replies."""
    for batch in batches:
        if not batch.num_rows:
            continue
        replies = (_try_send(sender, Request(**row)) for row in batch.to_pylist())
        statuses, details, times = zip(*replies)
        yield (
            batch.drop_columns("payload")
            .append_column("http_status", pa.array(statuses, pa.int32()))
            .append_column("detail", pa.array(details, pa.string()))
            .append_column("replied_at", pa.array(times, pa.timestamp("us", "UTC")))
        )


def _try_send(sender: Sender, request: Request) -> tuple[int | None, str, datetime]:
    """A request that breaks off is a reply without a status; it must not stop the others."""
    try:
        http_status, detail = sender(request)
    except Exception as error:
        http_status, detail = None, f"{type(error).__name__}: {error}"
    return http_status, detail, datetime.now(timezone.utc)


# This module travels with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

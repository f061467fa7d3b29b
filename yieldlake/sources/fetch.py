"""Call the remote services for a table of requests and land every reply.

Requests are spread over tasks with ``mapInPandas``; each task calls the
injected transport for its rows, with a per-call timeout and exponential
backoff on failures (status 429, 5xx or an exception).  The final status is
a column, so failures are data to quarantine, not job failures.  This is the
only step that runs Python on executors: it waits on the network, not on
computation.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from yieldlake.schemas import LANDING_SCHEMA, PAGED_LANDING_SCHEMA

Transport = Callable[[dict, float], tuple[int, "str | None"]]
#: Recorded for a call that raised: a timeout or a connection error.
NO_REPLY = 599
#: Characters of replies that a task holds before it passes them on.
HELD_TEXT = 8_000_000
RETRYABLE = {429, 500, 502, 503, 504, NO_REPLY}


class HttpTransport:
    """GET, or POST of the request's ``body`` as JSON, with the standard library."""

    @staticmethod
    def call(request: dict) -> urllib.request.Request:
        body = request.get("body")
        return urllib.request.Request(
            request["url"],
            data=None if body is None else body.encode(),
            headers={} if body is None else {"Content-Type": "application/json"},
            method="GET" if body is None else "POST",
        )

    def __call__(self, request: dict, timeout: float) -> tuple[int, str | None]:
        try:
            with urllib.request.urlopen(self.call(request), timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace") if err.fp else None


def call_with_backoff(transport: Transport, request: dict, timeout: float, retries: int, backoff: float, sleep=time.sleep):
    """The reply of the last attempt: (status, body, fetched_at)."""
    status, body, fetched = NO_REPLY, None, None
    for attempt in range(retries + 1):
        fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        try:
            status, body = transport(request, timeout)
        except Exception as err:  # a timeout or connection error is recorded, not raised
            status, body = NO_REPLY, f"{type(err).__name__}: {err}"
        if status not in RETRYABLE or attempt == retries:
            break
        sleep(backoff * (2**attempt))
    return status, body, fetched


def _ship_by_value(transport) -> None:
    """Send this module and the transport's module with the tasks, so executors
    need neither installed (only pandas and pyspark)."""
    for name in {__name__, type(transport).__module__}:
        module = sys.modules.get(name)
        if module is not None and name not in ("__main__", "builtins"):
            cloudpickle.register_pickle_by_value(module)


def in_frames(replies: Iterator[dict], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Pass replies on whenever ``HELD_TEXT`` characters of them are there, so that a task never holds many large ones."""
    out, held = [], 0
    for reply in replies:
        out.append(reply)
        held += len(reply["body"] or "")
        if held >= HELD_TEXT:
            yield pd.DataFrame(out, columns=columns)
            out, held = [], 0
    yield pd.DataFrame(out, columns=columns)


def fetch_payloads(
    requests: DataFrame,
    transport: Transport,
    timeout: float = 20.0,
    retries: int = 3,
    backoff: float = 1.0,
    partitions: int | None = None,
) -> DataFrame:
    """Landing rows (feed, key, batch_id, fetched_at, landed_at, status, body) for ``requests``.

    ``requests`` needs feed, key and batch_id plus whatever the transport
    reads (for ``HttpTransport``: url, and body for a POST).  The replies to
    paged requests keep their ``page``.  ``partitions`` bounds the number of
    concurrent callers.
    """
    columns = requests.columns
    schema = PAGED_LANDING_SCHEMA if "page" in columns else LANDING_SCHEMA
    asked = [name for name in schema.fieldNames() if name in columns and name != "body"]
    _ship_by_value(transport)

    def answer(row: dict) -> dict:
        status, body, fetched = call_with_backoff(transport, row, timeout, retries, backoff)
        landed = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        return {name: row[name] for name in asked} | {"fetched_at": fetched, "landed_at": landed, "status": status, "body": body}

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = frame[columns].astype(object).where(frame.notna(), None).to_dict("records")
            yield from in_frames(map(answer, rows), schema.fieldNames())

    source = requests.repartition(partitions) if partitions else requests
    return source.mapInPandas(run, schema)

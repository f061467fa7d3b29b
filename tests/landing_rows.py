"""Build small landing tables in tests."""

from __future__ import annotations

import datetime as dt

from yieldlake.schemas import LANDING_SCHEMA

T0 = dt.datetime(2025, 6, 1, 0, 0, 0)


def reply(feed, batch_id, body, key=None, status=200, landed_after=10, fetched_after=0):
    fetched = T0 + dt.timedelta(seconds=batch_id - 1_748_736_000 + fetched_after)
    return (feed, key, batch_id, fetched, fetched + dt.timedelta(seconds=landed_after), status, body)


def landing(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)

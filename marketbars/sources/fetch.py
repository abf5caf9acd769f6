"""Fetching request lists from the price API on the executors.

The request list is split into partitions and each task works through its
share with its own slice of the overall rate limit.  Every attempt is
returned as a row (status, body, error), successes and failures alike, so
the caller lands the raw answers once and parses them later: a task that
Spark re-runs fetches again, but nothing downstream reads the network.

HTTP 429 answers are retried with exponential back-off up to
``max_attempts``, and again after the task's other requests until a deadline;
any other failure is final for that request and shows up with a null body.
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
from pyspark.sql import types as T

from marketbars.functions.timecols import MARKET_UTC_OFFSET_HOURS

# This module's functions run on the executors.  Shipping them by value means
# Python workers need only pandas and PySpark, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A transport answers one attempt of one request: (status, body, error).
Answer = tuple[int | None, str | None, str | None]
Transport = Callable[[dict, int], Answer]

LANDED_ATTEMPT = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

RATE_LIMITED = 429


class HttpTransport:
    """GET the request's url with a timeout; network errors become a null status."""

    def __init__(self, timeout: float = 10.0):
        self.timeout = timeout

    def __call__(self, request: dict, attempt: int) -> Answer:
        try:
            with urllib.request.urlopen(request["url"], timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", errors="replace") if exc.fp is not None else None
            return exc.code, body or None, f"HTTP {exc.code} {exc.reason}"
        except Exception as exc:  # transport failure: timeout, refused, DNS, TLS
            return None, None, f"{type(exc).__name__}: {exc}"


def _market_now() -> dt.datetime:
    now = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=MARKET_UTC_OFFSET_HOURS)
    return now.replace(tzinfo=None)


def _fetch_partition(
    batches: Iterator[pd.DataFrame],
    transport: Transport,
    max_attempts: int,
    backoff: float,
    min_interval: float,
    sleep: Callable[[float], None],
    deadline: float,
) -> Iterator[pd.DataFrame]:
    last, give_up = 0.0, time.monotonic() + deadline
    for batch in batches:
        rows = []
        waiting = [(request, 0) for request in batch.to_dict("records")]
        while waiting:
            limited = []
            for request, before in waiting:
                for attempt in range(before + 1, before + max_attempts + 1):
                    wait = last + min_interval - time.monotonic()
                    if wait > 0:
                        sleep(wait)
                    last = time.monotonic()
                    status, body, error = transport(request, attempt)
                    rows.append(
                        {
                            "ticker": request.get("ticker"),
                            "url": request.get("url"),
                            "attempt": attempt,
                            "status": status,
                            "body": body,
                            "error": error,
                            "fetched_at": _market_now(),
                        }
                    )
                    if status != RATE_LIMITED:
                        break
                    sleep(backoff * (2 ** (attempt - before - 1)))
                else:
                    limited.append((request, before + max_attempts))
            waiting = limited if time.monotonic() < give_up else []
        out = pd.DataFrame(rows, columns=LANDED_ATTEMPT.fieldNames())
        out["attempt"] = out["attempt"].astype("Int32")
        out["status"] = out["status"].astype("Int32")
        yield out


def fetch_payloads(
    requests: DataFrame,
    transport: Transport | None = None,
    max_attempts: int = 5,
    rate: float = 10.0,
    partitions: int = 8,
    backoff: float = 0.1,
    sleep: Callable[[float], None] = time.sleep,
    deadline: float = 3600.0,
) -> DataFrame:
    """Fetch every request of ``requests`` (ticker, url, ...) and return every attempt.

    ``rate`` is the overall number of requests per second; each of the
    ``partitions`` tasks keeps to ``rate / partitions``.  A request that is
    still rate limited after ``max_attempts`` attempts is tried again after
    the others, until it is answered or the task is ``deadline`` seconds old.  Extra columns of
    ``requests`` are passed to the transport with the url.
    """
    transport = transport or HttpTransport()
    min_interval = partitions / rate if rate > 0 else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _fetch_partition(batches, transport, max_attempts, backoff, min_interval, sleep, deadline)

    return requests.repartition(partitions).mapInPandas(run, LANDED_ATTEMPT)

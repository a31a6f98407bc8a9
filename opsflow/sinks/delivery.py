"""Delivery of rows to an HTTP receiver, with a ledger row per input row.

Posting runs on the executors (``mapInPandas``), a bounded number of
requests in flight per task, so throughput grows with the number of
tasks instead of one request at a time from one process.  Every row gets
a ledger entry (status, ok, error) even when the receiver fails or times
out; the ledger is written once and read back, so a second action never
posts again.  Task retries may repeat a post: delivery is at-least-once,
and each post carries an idempotency key the receiver can use.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_TIMEOUT = 2.5
EVENT_SUCCESS = (200,)
INCIDENT_SUCCESS = (200, 201)


class HttpTransport:
    """POST JSON bodies to one URL.  Picklable: only plain settings are kept."""

    def __init__(self, url: str, headers: dict | None = None):
        self.url = url
        self.headers = dict(headers or {})

    def post(self, body: str, timeout: float, key: str | None = None, token: str | None = None) -> int | None:
        headers = {"Content-Type": "application/json", **self.headers}
        if key is not None:
            headers["Idempotency-Key"] = key
        if token is not None:
            headers["Authorization"] = f"Bearer {token}"
        request = urllib.request.Request(self.url, data=body.encode("utf-8"), headers=headers, method="POST")
        try:
            with urllib.request.urlopen(request, timeout=timeout) as reply:
                return int(reply.status)
        except urllib.error.HTTPError as err:
            return int(err.code)


def _ledger_schema(df: DataFrame) -> T.StructType:
    fields = list(df.schema.fields) + [
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
    return T.StructType(fields)


def deliver(df: DataFrame, payload_col: str, key_col: str, transport, timeout: float = DEFAULT_TIMEOUT,
            success: Iterable[int] = EVENT_SUCCESS, token: Callable[[], str | None] | None = None,
            in_flight: int = 8) -> DataFrame:
    """Post each row's payload; return the rows with ``status`` (NULL without a reply), ``ok`` and ``error``.

    ``token`` is called once per task; when it gives nothing, nothing is
    sent and every row of the task is recorded as not delivered.
    """
    ok_codes = tuple(success)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bearer = token() if token is not None else None
        missing_token = token is not None and not bearer
        with ThreadPoolExecutor(max_workers=max(1, in_flight)) as pool:
            for pdf in batches:
                def one(pair):
                    payload, key = pair
                    if missing_token:
                        return None, "no token: not sent"
                    try:
                        return transport.post(payload, timeout=timeout, key=None if key is None else str(key),
                                              token=bearer), None
                    except Exception as exc:
                        return None, f"{type(exc).__name__}: {exc}"
                results = list(pool.map(one, zip(pdf[payload_col], pdf[key_col])))
                out = pdf.copy()
                out["status"] = pd.array([r[0] for r in results], dtype="Int32")
                out["error"] = [r[1] for r in results]
                yield out

    ledger = df.mapInPandas(send, _ledger_schema(df))
    return ledger.withColumn("ok", F.coalesce(F.col("status").isin(list(ok_codes)), F.lit(False)))


def write_ledger(ledger: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the ledger once and return a read of it (a second action must not resend)."""
    ledger.write.mode(mode).parquet(path)
    return ledger.sparkSession.read.parquet(path)

"""Live current-weather lookup as a distributed table operation.

One GET per input row, run inside Python workers by ``mapInPandas``: the row
count of the input sets the work, and its partition count sets the number of
concurrent requests. Failures never raise; they are recorded in the same
columns as the response log (``http_status``, ``body``, ``error``), so the same
parser handles live and logged replies. Task retries can repeat a request, so
write the result once before using it.
"""

from __future__ import annotations

import socket
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, types as T

Fetch = Callable[[str, float], tuple[int, str]]

_RESULT_FIELDS = [
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
]


def urlopen_fetch(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url``; an HTTP error status is returned, not raised."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", errors="replace")


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _lookup_batches(fetch: Fetch, url_col: str, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = {name: [] for name in ("requested_at", "received_at", "logged_at", "http_status", "body", "error")}
            for url in batch[url_col]:
                sent = _now()
                status, body, error, received = None, None, None, None
                try:
                    status, body = fetch(url, timeout)
                    received = _now()
                    if not 200 <= int(status) <= 299:
                        error = f"HTTP Error {status}"
                except (TimeoutError, socket.timeout):
                    error = "timed out"
                except Exception as exc:
                    error = f"connection error: {exc}"
                out["requested_at"].append(sent)
                out["received_at"].append(received)
                out["logged_at"].append(_now())
                out["http_status"].append(status)
                out["body"].append(body)
                out["error"].append(error)
            result = batch.copy()
            for name, values in out.items():
                result[name] = pd.Series(values, index=batch.index, dtype="object")
            result["http_status"] = pd.array(out["http_status"], dtype="Int32")
            yield result

    return run


def http_lookup(
    requests: DataFrame,
    url_col: str = "url",
    fetch: Fetch = urlopen_fetch,
    timeout: float = 15.0,
    concurrency: int | None = None,
) -> DataFrame:
    """Add one lookup attempt per row: request and reply times, status, body, error.

    ``concurrency`` repartitions the requests so that many run at once; ``fetch``
    must be importable by the workers (a module-level function).
    """
    df = requests.repartition(concurrency) if concurrency else requests
    schema = T.StructType(df.schema.fields + _RESULT_FIELDS)
    return df.mapInPandas(_lookup_batches(fetch, url_col, timeout), schema)

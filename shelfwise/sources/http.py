"""Fetching report documents from URLs, in parallel on the executors."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.error import HTTPError, URLError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame

FETCH_SCHEMA = "url string, http_status int, body string, error string"


def _fetch_one(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    try:
        with urlopen(url, timeout=timeout) as r:
            status = getattr(r, "status", None) or 200
            return status, r.read().decode("utf-8", errors="replace"), None
    except HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace"), None
    except (URLError, OSError, ValueError) as e:
        return None, None, f"{type(e).__name__}: {e}"


def api_fetch(urls: DataFrame, url_column: str = "url", timeout: float = 30.0) -> DataFrame:
    """GET every URL of ``urls`` and keep the response body as text.

    Fetching runs in ``mapInPandas`` tasks, so the list is spread over the
    executors by its partitions; repartition ``urls`` to set the parallelism.
    Failures are recorded per row (``error``), not raised.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [(u, *_fetch_one(u, timeout)) for u in pdf[url_column]]
            yield pd.DataFrame(out, columns=["url", "http_status", "body", "error"]).astype(
                {"http_status": "Int32"}
            )

    return urls.select(url_column).mapInPandas(fetch, FETCH_SCHEMA)

"""Fetching pages of a JSON API inside Spark tasks.

The page list is a DataFrame (for a paged API, :func:`page_urls` builds it with
``spark.range``), so fetching is spread over the executors and no response passes through
the driver. Responses come back in the shape of the ``user_api_pages`` table
(page_id, url, fetched_at, status, body) and are parsed by :mod:`marquee.sources.api_pages`.
Persist them before parsing: every action on an unpersisted fetch calls the API again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from marquee.sources.tables import USER_API_PAGE_SCHEMA

# Statuses worth another try after a pause: rate limiting and temporary server trouble.
RETRY_STATUSES = (429, 500, 502, 503, 504)


def page_urls(
    spark: SparkSession, url_template: str, pages: int, first_page_id: int = 0
) -> DataFrame:
    """page_id and url for pages 1..pages; ``url_template`` holds one ``%d`` for the page."""
    numbers = spark.range(1, pages + 1).withColumnRenamed("id", "page")
    return numbers.select(
        (F.col("page") + F.lit(first_page_id - 1)).alias("page_id"),
        F.format_string(url_template, F.col("page")).alias("url"),
    )


def _fetch_one(url: str, timeout: float, retries: int, backoff: float):
    import urllib.error
    import urllib.request

    status, body = None, None
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                status = getattr(response, "status", None) or 200
                body = response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as error:
            status = error.code
            body = error.read().decode("utf-8", errors="replace")
        except Exception:
            status, body = None, None
        if status is not None and status not in RETRY_STATUSES:
            break
        if attempt < retries:
            time.sleep(backoff * (2**attempt))
    return status, body


def fetch_pages(
    urls: DataFrame, timeout: float = 30.0, retries: int = 2, backoff: float = 1.0
) -> DataFrame:
    """Fetch every ``url`` of ``urls`` (columns page_id, url) in the tasks.

    A call that times out or cannot connect gives a null status and body; an HTTP error keeps
    its status and body. Rate limits and server errors are retried with exponential backoff.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, times = [], [], []
            for url in batch["url"]:
                times.append(pd.Timestamp.now(tz="UTC"))
                status, body = _fetch_one(url, timeout, retries, backoff)
                statuses.append(status)
                bodies.append(body)
            yield pd.DataFrame(
                {
                    "page_id": batch["page_id"],
                    "url": batch["url"],
                    "fetched_at": pd.Series(times, dtype="datetime64[us, UTC]"),
                    "status": pd.Series(statuses, dtype="Int32"),
                    "body": pd.Series(bodies, dtype=object),
                }
            )

    return urls.select("page_id", "url").mapInPandas(fetch, USER_API_PAGE_SCHEMA)


#: Sends one request for every row (url, attempt) and gives the responses: url, attempt, fetched_at,
#: status, body. A url without a row in the result is not asked again.
Requests = Callable[[DataFrame], DataFrame]


def http_requests(timeout: float = 30.0) -> Requests:
    """Requests over HTTP, sent by the tasks, each with a ``timeout`` in seconds."""

    def request(pending: DataFrame) -> DataFrame:
        asked = pending.withColumnRenamed("attempt", "page_id")
        return fetch_pages(asked, timeout, retries=0).withColumn("attempt", F.col("page_id").cast("int")).drop("page_id")

    return request


def is_final(status: Column | str) -> Column:
    """Whether asking again is pointless: the call was answered, and not by a rate limit or a server error."""
    status = F.col(status) if isinstance(status, str) else status
    return status.isNotNull() & (status != 429) & ~status.between(500, 599)


def fetch_until_final(
    urls: DataFrame, path: str, request: Requests | None = None, max_attempts: int | None = 5, pause: float = 1.0
) -> DataFrame:
    """Ask for each distinct ``url`` until its answer is final, at most ``max_attempts`` times.

    Urls are asked in waves: one Spark job asks for all that have no final answer yet, and the next one
    starts after a ``pause`` in seconds that doubles each time, so no task sleeps. Each wave is written to
    ``path``, a new folder, before the next one, so every response is kept, and reading the result asks
    nothing again. Returns all responses."""
    spark = urls.sparkSession
    request = request or http_requests()
    pending = urls.filter("url IS NOT NULL").select("url").distinct()
    attempt = 1
    while True:
        wave = f"{path}/wave={attempt}"
        request(pending.withColumn("attempt", F.lit(attempt))).write.parquet(wave)
        pending = spark.read.parquet(wave).filter(~is_final("status")).select("url")
        if attempt == max_attempts or pending.isEmpty():
            break
        time.sleep(pause * 2 ** (attempt - 1))
        attempt += 1
    return spark.read.parquet(*[f"{path}/wave={n}" for n in range(1, attempt + 1)])


# The same fetch as a Spark data source, for ``spark.read.format("paged_json_api")``. Each
# input partition is a range of page numbers: the driver plans only the ranges, and every
# page is fetched inside a task.


class PagedJsonApiSource(DataSource):
    """Options: ``url_template`` (with one ``%d`` for the page number), ``pages``,
    ``pages_per_partition`` (default 50), ``first_page_id`` (default 0), ``timeout``
    (seconds, default 30), ``retries`` (default 2)."""

    @classmethod
    def name(cls) -> str:
        return "paged_json_api"

    def schema(self) -> str:
        return "page_id BIGINT, url STRING, fetched_at TIMESTAMP, status INT, body STRING"

    def reader(self, schema) -> DataSourceReader:
        return _PagedJsonApiReader(self.options)


class _PagedJsonApiReader(DataSourceReader):
    def __init__(self, options) -> None:
        self.template = options["url_template"]
        self.pages = int(options["pages"])
        self.per_partition = int(options.get("pages_per_partition", 50))
        self.first_page_id = int(options.get("first_page_id", 0))
        self.timeout = float(options.get("timeout", 30))
        self.retries = int(options.get("retries", 2))

    def partitions(self):
        return [
            InputPartition((start, min(start + self.per_partition - 1, self.pages)))
            for start in range(1, self.pages + 1, self.per_partition)
        ]

    def read(self, partition):
        import datetime as dt

        first, last = partition.value
        for page in range(first, last + 1):
            url = self.template % page
            fetched_at = dt.datetime.now(dt.timezone.utc)
            status, body = _fetch_one(url, self.timeout, self.retries, 1.0)
            yield (self.first_page_id + page - 1, url, fetched_at, status, body)


def register_sources(spark: SparkSession) -> None:
    """Make ``spark.read.format("paged_json_api")`` available in this session."""
    spark.dataSource.register(PagedJsonApiSource)

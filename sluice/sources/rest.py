"""Paged JSON APIs, read in parallel up to each feed's end.

A feed serves a JSON array of records per request, addressed by ``$limit``, ``$offset`` and
``$order``.  How long it is becomes known only at its end, the empty page ``[]``.  So pages are
requested in waves: each wave asks every unfinished feed for its next pages, all in parallel, and
is twice as long as the wave before.  Pages beyond a feed's end are ignored.  Responses are stored
as they come, so nothing is requested again when they are read.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.sources.pages import EMPTY_PAGE, well_formed

#: Asks an endpoint for a page: (endpoint, offset, limit, attempt from 0) -> (HTTP status, body).
Request = Callable[[str, int, int, int], tuple[int, str]]

RESPONSES = "endpoint string, page_limit int, request_offset bigint, http_status int, body string"
FIRST_WAVE = 16


class FeedError(RuntimeError):
    """A feed could not be read up to its end."""


def request_page(endpoint: str, offset: int, limit: int, attempt: int, order: str = "animal_id", timeout: float = 60.0) -> tuple[int, str]:
    """Request a page over HTTP; a request without a response has status 0.

    ``order`` should be a total order of the feed: with ties, a record can move across a page
    boundary between requests.
    """
    params = urllib.parse.urlencode({"$limit": limit, "$offset": offset, "$order": order})
    try:
        with urllib.request.urlopen(f"{endpoint}{'&' if '?' in endpoint else '?'}{params}", timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", "replace")
    except OSError as error:
        return 0, str(error)


def read_feeds(feeds: DataFrame, path: str, request: Request = request_page, attempts: int = 5, pause: float = 1.0) -> DataFrame:
    """All pages of ``feeds`` (``endpoint``, ``page_limit``): ``endpoint``, ``request_offset`` and ``body``.

    Responses are stored in the new folder ``path``.  A request answered by another status than 200
    is repeated after ``pause`` seconds, then twice as many, up to ``attempts`` times in all.  Raises
    :class:`FeedError` if a page before a feed's end has no response that is a JSON array.
    """
    spark = feeds.sparkSession

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for endpoint, limit, offset in frame.itertuples(index=False):
                for attempt in range(attempts):
                    status, body = request(endpoint, int(offset), int(limit), attempt)
                    if status == 200:
                        break
                    if attempt + 1 < attempts:
                        time.sleep(pause * 2**attempt)
                yield pd.DataFrame({"endpoint": [endpoint], "page_limit": [limit], "request_offset": [offset], "http_status": [status], "body": [body]})

    pending, first, size, wave = feeds.select("endpoint", F.col("page_limit").cast("int")).dropDuplicates(["endpoint"]), 0, FIRST_WAVE, 0
    while not pending.isEmpty():
        pages = F.sequence(F.lit(first).cast("bigint"), F.lit(first + size - 1).cast("bigint"))
        asked = pending.select("endpoint", "page_limit", F.explode(pages).alias("page")).select("endpoint", "page_limit", F.col("page") * F.col("page_limit"))
        found = asked.repartition(spark.sparkContext.defaultParallelism).mapInPandas(ask, RESPONSES)
        usable = (F.col("http_status") == 200) & well_formed(F.col("body"))
        found.withColumn("usable", usable).withColumn("is_end", usable & (F.regexp_replace("body", r"\s", "") == EMPTY_PAGE)).write.parquet(f"{path}/wave={wave}")
        state = _ends(spark.read.parquet(f"{path}/wave={wave}"))
        broken = state.where(F.col("bad_offset") < F.coalesce("end_offset", F.lit(2**63 - 1))).limit(5).collect()
        if broken:
            raise FeedError("no usable response from " + ", ".join(f"{r['endpoint']} at offset {r['bad_offset']}" for r in broken))
        pending = pending.join(state.where(F.col("end_offset").isNull()).select("endpoint"), "endpoint", "left_semi")
        first, size, wave = first + size, 2 * size, wave + 1
    if wave == 0:
        return spark.createDataFrame([], "endpoint string, request_offset bigint, body string")
    stored = spark.read.parquet(path)
    return stored.join(_ends(stored), "endpoint").where(F.col("request_offset") < F.col("end_offset")).select("endpoint", "request_offset", "body")


def _ends(responses: DataFrame) -> DataFrame:
    """Per endpoint, the offset of its first empty page and of its first page without a usable response."""
    return responses.groupBy("endpoint").agg(
        F.min(F.when(F.col("is_end"), F.col("request_offset"))).alias("end_offset"),
        F.min(F.when(~F.col("usable"), F.col("request_offset"))).alias("bad_offset"),
    )

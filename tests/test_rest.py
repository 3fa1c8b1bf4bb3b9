"""Reading paged feeds up to their end, with a made-up API in place of a live one."""

from __future__ import annotations

import json

import pytest
from sluice.sources.rest import  read_feeds


def api(sizes, broken=None, odd_body=None):
    """Feeds of invented records; every third page fails at first, ``broken`` is (endpoint, offset) that always fails."""

    def request(endpoint, offset, limit, attempt):
        if (endpoint, offset) == broken or (offset // limit % 3 == 1 and attempt == 0):
            return 503, '{"error": true}'
        if (endpoint, offset) == odd_body:
            return 200, '{"not": "an array"}'
        ids = range(offset, min(offset + limit, sizes[endpoint]))
        # Odd records lack the name and carry an extra key.
        return 200, json.dumps([{"animal_id": f"{endpoint}{n}", "age": 3, **({"extra": "x"} if n % 2 else {"name": f"Pet{n}"})} for n in ids])

    return request


@pytest.fixture(scope="module")
def feeds(spark):
    return spark.createDataFrame([("a", 3), ("b", 2), ("none", 5), ("a", 3)], "endpoint string, page_limit int")


def test_failures_beyond_the_end_do_not_matter(feeds, work):
    pages = read_feeds(feeds, f"{work}/r", request=api({"a": 7, "b": 9, "none": 0}, broken=("a", 12)), attempts=2, pause=0)
    assert sorted((r.endpoint, r.request_offset) for r in pages.collect()) == [("a", 0), ("a", 3), ("a", 6), *(("b", n) for n in (0, 2, 4, 6, 8))]


def test_no_feeds(feeds, work):
    assert read_feeds(feeds.limit(0), f"{work}/r").count() == 0

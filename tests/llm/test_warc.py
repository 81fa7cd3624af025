"""Round-trip tests for writing and reading WARC archives."""

import struct
from pathlib import Path

import pytest
import zstandard

from aislewise.llm.warc import read_archives, write_archives
from tests.support import to_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_only_duplicates_meeting_min_size_become_revisits_of_lowest_id(spark, tmp_path):
    short_html, long_html = "x" * 99, "é" * 50
    rows = [
        (1, short_html),
        (2, short_html),
        (5, long_html),
        (3, long_html),
        (3, long_html),
        (None, long_html),
    ]
    pages = spark.createDataFrame(
        [(page_id, None, html) for page_id, html in rows], PAGES_SCHEMA
    )
    records = read_archives(write_archives(pages, str(tmp_path)))
    assert to_sorted_tuples(
        records, "page_id", "record_type", "refers_to", "payload_bytes"
    ) == [
        (None, "revisit", 3, 100),
        (1, "response", None, 99),
        (2, "response", None, 99),
        (3, "response", None, 100),
        (3, "response", None, 100),
        (5, "revisit", 3, 100),
    ]

"""All pages and URLs in this file are synthetic test data."""

import gzip
import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tableguard.llm import queries, warc
from tableguard.llm.warc import coalesce_ranges, write_warc
from tests.llm.brute_force import sha256
from tests.llm.texts import generate_text, with_conflicting_columns
from tests.support import to_multiset, create_df

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
HUNDRED_BYTES = "é" * 50
LONG = generate_text(1, 300_000)
PAGES = [
    (5, "http://example.org/5", HUNDRED_BYTES),
    (3, "http://example.org/ü ?\r\nWARC-Type: forged", HUNDRED_BYTES),
    (8, None, HUNDRED_BYTES),
    (1, "http://example.org/1", "x" * 99),
    (2, "http://example.org/2", "x" * 99),
    (6, "http://example.org/6", None),
    (7, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (9, "http://example.org/9", LONG),
]


@pytest.fixture
def collection(spark, tmp_path):
    pages_df = with_conflicting_columns(
        create_df(
            spark,
            PAGE_SCHEMA,
            *PAGES,
            PAGES[0],
            (None, "http://example.org/", HUNDRED_BYTES),
        )
    )
    return write_warc(
        pages_df,
        str(tmp_path / "a crawl"),
        datetime(2025, 1, 2, tzinfo=UTC),
        file_bytes=1000,
    )


def test_read_pages_returns_all_written_pages(collection):
    expected = [*PAGES, PAGES[0], (None, "http://example.org/", HUNDRED_BYTES)]
    assert to_multiset(collection.read_pages(collection.index())) == to_multiset(
        (page_id, url, html or "") for page_id, url, html in expected
    )
    assert to_multiset(
        collection.read_pages(collection.index().filter("page_id = 8"))
    ) == to_multiset([PAGES[2]])


def test_archives_can_be_read_sequentially_without_index(collection, tmp_path):
    records = []
    for path in tmp_path.glob("*/archives/*.warc.gz"):
        with gzip.open(path) as archive:
            while version := archive.readline():
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(archive.readline, b"\r\n")
                )
                archive.read(int(headers["Content-Length"]))
                assert (version, archive.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert re.fullmatch("<urn:uuid:.{36}>", headers["WARC-Record-ID"])
                records.append(headers)
    (original,) = (record for record in records if record.get("Page-ID") == "3")
    assert (
        original["WARC-Target-URI"]
        == "http://example.org/%C3%BC%20?%0D%0AWARC-Type:%20forged"
    )
    assert original["WARC-Date"] == "2025-01-02T00:00:00Z"
    revisit_targets = [
        record["WARC-Refers-To"]
        for record in records
        if record["WARC-Type"] == "revisit"
    ]
    assert revisit_targets == [original["WARC-Record-ID"]] * 3


def test_parses_only_selected_records_and_raises_on_corruption(collection, tmp_path):
    entry = collection.index().filter("page_id = 1").first()
    # Deliberately corrupt the record by zeroing its gzip CRC.
    with open(tmp_path / "a crawl/archives" / entry.file, "r+b") as archive:
        archive.seek(entry.offset + entry.length - 8)
        archive.write(b"\0" * 4)
    assert len(
        collection.read_records(collection.index().filter("page_id != 1")).collect()
    ) == len(PAGES)
    with pytest.raises(PythonException, match="CRC"):
        collection.read_records(collection.index()).collect()


def test_coalesces_nearby_ranges_into_one_read():
    offset_past_gap = 20 + warc.MAX_GAP_BYTES + 1
    max_length = warc.MAX_READ_BYTES
    entries = [
        ("a", 0, 10),
        ("a", 15, 5),
        ("a", offset_past_gap, 5),
        ("a", offset_past_gap + 5, max_length),
        ("b", 0, 1),
        ("b", 0, 1),
    ]
    assert list(coalesce_ranges(entries)) == [
        ("a", [(0, 10), (15, 20)]),
        ("a", [(offset_past_gap, offset_past_gap + 5)]),
        ("a", [(offset_past_gap + 5, offset_past_gap + 5 + max_length)]),
        ("b", [(0, 1), (0, 1)]),
    ]


@pytest.mark.parametrize("pages", [PAGES, []])
def test_round_trip_reports_metadata_for_every_page(spark, tmp_path, pages):
    create_df(spark, PAGE_SCHEMA, *pages).write.parquet(f"{tmp_path}/pages.parquet")

    def build_expected_row(page_id, html):
        original_id = min(
            other_id for other_id, _, text in pages if (text or "") == html
        )
        is_revisit = len(html.encode()) >= 100 and original_id != page_id
        return (
            page_id,
            len(html.encode()),
            sha256(html),
            *(("revisit", original_id) if is_revisit else ("response", None)),
        )

    assert to_multiset(queries.warc_round_trip(spark, str(tmp_path))) == to_multiset(
        build_expected_row(page_id, html or "") for page_id, _, html in pages
    )

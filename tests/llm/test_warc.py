"""Tests for lossless WARC round trips and the handling of corrupt archives."""

import base64
import gzip
import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from crossfoot.llm.queries import archived_pages
from crossfoot.llm.warc import read_archives, resolve_revisits, write_archives
from crossfoot.llm.warc_format import (
    HTTP_RESPONSE_HEADER,
    decode_records,
    decode_response,
    encode_records,
    encode_response,
)
from tests.llm.corpus import random_text
from tests.support import assert_same_rows, create_df

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(payload):
    return hashlib.sha256(payload).hexdigest()


def build_expected_records(
    page_id, payload, segment_bytes=100, block=None, record_type="response"
):
    fields = {
        "WARC-Type": record_type,
        "WARC-Date": "2020-01-01T00:00:00Z",
        "WARC-Target-URI": "http://a.test/",
        "WARC-Payload-Digest": f"sha256:{digest(payload)}",
        "Page-ID": page_id,
    }
    encoded = encode_records(fields, block or encode_response(payload), segment_bytes)
    return [record + b"\r\n\r\n" for record in encoded]


@given(st.binary(max_size=400), st.integers(1, 30), st.integers(40, 3000))
def test_framing_and_segmentation_round_trip_arbitrary_bytes(
    pattern, repeats, segment_bytes
):
    payload = pattern * repeats
    archive = b"".join(build_expected_records(1, payload, segment_bytes))
    assert (
        decode_response(b"".join(block for _, block in decode_records(archive)))
        == payload
    )


@pytest.mark.parametrize(
    "block, payload",
    [
        (
            HTTP_RESPONSE_HEADER
            + b"A;a=b\r\n0123456789\r\n1\nx\n0\r\nTrailer: 1\r\n\r\n",
            b"0123456789x",
        ),
        (b"HTTP/1.0 200 OK\r\n\r\n1\r\nplain", b"1\r\nplain"),
        (HTTP_RESPONSE_HEADER + b"5\r\nabc", None),
        (HTTP_RESPONSE_HEADER + b"3\r\nabc\r\n", None),
        (HTTP_RESPONSE_HEADER + b"-3\r\nabc\r\n0\r\n\r\n", None),
        (b"no status line", None),
    ],
)
def test_decode_response_handles_transfer_encoding(block, payload):
    assert decode_response(block) == payload


@pytest.mark.parametrize("segment_bytes", [61, 1 << 20])
def test_edge_case_pages_round_trip(spark, tmp_path, segment_bytes):
    adversarial_html = (
        "é😀\x00\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n" * 200
    )
    cases = [
        (1, None, None),
        (2, "", None),
        (3, "x" * 99, None),
        (4, "x" * 99, None),
        (5, "é" * 50, None),
        (5, "é" * 50, None),
        (6, "é" * 50, 5),
        (6, "é" * 50, 5),
        (None, "é" * 50, 5),
        (8, adversarial_html, 7),
        (7, adversarial_html, None),
        (None, random_text(random.Random(1), 30_000), None),
    ]
    urls = {1: None, 2: "http://a.test/\r\nPage-ID: 9"}
    default_url = "http://a.test/?q=%20"
    rows = [
        (page_id, urls.get(page_id, default_url), html) for page_id, html, _ in cases
    ]
    pages_df = create_df(spark, PAGES_SCHEMA, rows).withColumns(
        dict.fromkeys(("payload", "n"), lit(1))
    )
    write_archives(pages_df, str(tmp_path / "out"), segment_bytes, archive_bytes=30_000)
    captures_df = resolve_revisits(read_archives(spark, str(tmp_path / "out"))).drop(
        "record_id"
    )
    expected_urls = {1: "about:blank", 2: "http://a.test/%0D%0APage-ID:%209"}
    expected = []
    for page_id, html, original_id in cases:
        payload = (html or "").encode()
        url = expected_urls.get(page_id, default_url)
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        metadata = (len(payload), digest(payload), None, None, original_id)
        expected.append((record_type, page_id, url, stored_payload, *metadata))
    assert_same_rows(captures_df, expected)


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    # The corruption is synthetic and injected for this test.
    payload = random.Random(2).randbytes(450)
    intact, missing_middle, missing_last, wrong_length = (
        build_expected_records(page_id, payload) for page_id in range(4)
    )
    wrong_length[-1] = wrong_length[-1].replace(b"Total-Length: ", b"Total-Length: 1")
    records = [
        *intact,
        intact[2],
        *missing_middle[:2],
        *missing_middle[3:],
        *missing_last[:-1],
        *wrong_length,
        *build_expected_records(4, b"abc", block=HTTP_RESPONSE_HEADER + b"9\r\nabc"),
        *build_expected_records(5, b"abc", block=encode_response(b"abd")),
        *build_expected_records(
            6, b"never stored", block=HTTP_RESPONSE_HEADER, record_type="revisit"
        ),
        *build_expected_records(
            7, b"", block=b"software: test", record_type="warcinfo"
        ),
    ]
    random.Random(3).shuffle(records)
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2]) + build_expected_records(8, b"cut", 999)[0][:-9]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [b"junk\n", *records[1::2]]))
    )
    captures_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    problems = {
        1: "missing segments",
        2: "missing segments",
        3: "wrong total length",
        4: "bad framing",
        5: "wrong digest",
        6: "missing response",
        8: "damaged archive",
        None: "damaged archive",
    }
    expected = [(0, None, payload), *((*case, None) for case in problems.items())]
    assert_same_rows(captures_df.select("page_id", "problem", "payload"), expected)


def test_resolves_revisits_across_digest_algorithms(spark, tmp_path):
    def build_sha1_archive(page_id, payload, **options):
        sha1 = b"sha1:" + base64.b32encode(hashlib.sha1(payload).digest())
        archive = b"".join(build_expected_records(page_id, payload, **options))
        return archive.replace(f"sha256:{digest(payload)}".encode(), sha1)

    payload = b"<p>stored</p>" * 30
    revisit_options = {"block": HTTP_RESPONSE_HEADER, "record_type": "revisit"}
    records = [
        build_sha1_archive(1, payload),
        build_sha1_archive(2, payload, **revisit_options),
    ]
    records += [
        *build_expected_records(3, payload, **revisit_options),
        build_sha1_archive(4, b"never stored", **revisit_options),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    captures_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    actual_df = captures_df.select(
        "page_id", "refers_to", "payload_bytes", "payload_digest", "problem"
    )
    metadata = (len(payload), digest(payload), None)
    expected = [(1, None, *metadata), (2, 1, *metadata), (3, 1, *metadata)]
    assert_same_rows(actual_df, [*expected, (4, None, None, None, "missing response")])


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "out"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "out"))).collect() == []


def test_sample_pages_round_trip(spark, sample_dir):
    first_id_by_payload, expected = {}, []
    for page in (
        spark.read.parquet(f"{sample_dir}/pages.parquet").orderBy("page_id").collect()
    ):
        payload = (page.html or "").encode()
        original_id = first_id_by_payload.get(payload) if len(payload) >= 100 else None
        record_type = "response" if original_id is None else "revisit"
        expected.append(
            (
                page.page_id,
                len(payload),
                digest(payload),
                record_type,
                original_id,
                None,
            )
        )
        first_id_by_payload.setdefault(payload, page.page_id)
    assert_same_rows(archived_pages(spark, sample_dir), expected)

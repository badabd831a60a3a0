import base64
import gzip
import hashlib
import zlib
from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import frame, local_path
from tests.llm.corpus import generate_text, read_column, with_conflicting_columns
from tickloom.llm import jobs, read_archives, write_archives
from tickloom.llm.warc.framing import (
    FramingError,
    extract_http_payload,
    build_http_response,
)
from tickloom.llm.warc.writing import ArchiveLayout

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS + b"2;note=1\r\nhe\r\n3\r\nllo\r\n0\r\nExpires: never\r\n\r\n"
)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(kind, name, block, **fields):
    fields = {"Type": kind, "Record_ID": name, **fields}
    header_lines = "".join(
        f"WARC-{key.replace('_', '-')}: {value}\r\n" for key, value in fields.items()
    )
    header = f"WARC/1.0\r\n{header_lines}Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def make_segmented_records(name, total=len(CHUNKED_RESPONSE)):
    continuation_fields = {"Segment_Origin_ID": name}
    return [
        make_warc_record("response", name, CHUNKED_RESPONSE[:20], Segment_Number=1),
        make_warc_record(
            "continuation",
            f"{name}2",
            CHUNKED_RESPONSE[20:55],
            Segment_Number=2,
            **continuation_fields,
        ),
        make_warc_record(
            "continuation",
            f"{name}3",
            CHUNKED_RESPONSE[55:],
            Segment_Number=3,
            Segment_Total_Length=total,
            **continuation_fields,
        ),
    ]


def write_test_archives(spark, tmp_path, pages, **options):
    pages_df = with_conflicting_columns(
        frame(spark, "page_id bigint, url string, html string", pages), "page", "count"
    )
    return write_archives(pages_df, str(tmp_path), **options)


@given(st.binary(max_size=60), st.integers(1, 20))
def test_chunk_framing_round_trip(payload, chunk_bytes):
    assert extract_http_payload(build_http_response(payload, chunk_bytes)) == payload


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nhel", b"2\r\nhello\r\n0\r\n\r\n", b"x\r\n", b"5\r\nhello\r\n"]
)
def test_malformed_chunks_raise_framing_error(body):
    with pytest.raises(FramingError):
        extract_http_payload(CHUNKED_HEADERS + body)


def test_segmented_records_round_trip_across_multiple_files(spark, tmp_path):
    long_page = generate_text(Random(1), 4000, "abcé😀")
    embedded_warc = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\0"
    pages = [
        (5, "a", long_page),
        (-3, "b", long_page),
        (None, None, long_page),
        (7, "c d\r\n", embedded_warc),
    ]
    pages += [(1, "e", None), (2, "f", ""), (8, "g", "twice"), (8, "g", "twice")]
    archive_dir = write_test_archives(
        spark,
        tmp_path,
        pages,
        layout=ArchiveLayout(segment_bytes=100, chunk_bytes=7, records_per_file=60),
    )
    rows = read_archives(spark, archive_dir).collect()
    assert Counter(
        (row.page_id, row.url, row.record_type, row.refers_to, row.payload.decode())
        for row in rows
    ) == {
        (-3, "b", "response", None, long_page): 1,
        (5, "a", "revisit", -3, long_page): 1,
        (None, "about:blank", "revisit", -3, long_page): 1,
        (7, "c%20d%0D%0A", "response", None, embedded_warc): 1,
        (1, "e", "response", None, ""): 1,
        (2, "f", "revisit", 1, ""): 1,
        (8, "g", "response", None, "twice"): 1,
        (8, "g", "revisit", 8, "twice"): 1,
    }
    assert all(
        row[-3:] == (len(row.payload), digest(row.payload), None) for row in rows
    )
    assert (
        len({row.record_id for row in rows}) == len(rows)
        and len(list(local_path(archive_dir).glob("*.warc.gz"))) > 5
    )


def test_each_record_is_a_gzip_member_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    archive_dir = write_test_archives(
        spark,
        tmp_path,
        [(n, "u", "ab" if n < 2 else "abc") for n in range(4)],
        min_revisit_bytes=3,
    )
    data = b"".join(
        file.read_bytes() for file in local_path(archive_dir).glob("*.warc.gz")
    )
    record_types = []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        record = decompressor.decompress(data)
        data = decompressor.unused_data
        assert (
            decompressor.eof
            and record.startswith(b"WARC/1.1\r\nWARC-Type: ")
            and record.endswith(b"\r\n\r\n")
        )
        record_types.append(record.split()[2])
    assert Counter(record_types) == {b"response": 3, b"revisit": 1}


def test_corruption_is_reported_per_record(spark, tmp_path):
    # These archives are synthetic and intentionally corrupted.
    valid_segments = make_segmented_records("whole")
    truncated_member = gzip.compress(
        make_warc_record("response", "lost", CHUNKED_RESPONSE)
    )[:-20]
    files = {
        "a.warc": [
            valid_segments[2],
            valid_segments[1],
            make_warc_record("warcinfo", "info", b""),
            *make_segmented_records("gap")[::2],
            *make_segmented_records("open")[:2],
        ],
        "b.warc": [
            valid_segments[1],
            valid_segments[0],
            *make_segmented_records("short", total=99),
            *make_segmented_records("headless")[1:],
        ],
        "c.warc": [
            make_warc_record(
                "response",
                "forged",
                CHUNKED_RESPONSE,
                Payload_Digest=f"sha1:{digest(b'other')}",
            ),
            make_warc_record("response", "unframed", CHUNKED_HEADERS + b"hello"),
            make_warc_record("revisit", "again", b"", Refers_To="whole"),
            make_warc_record("revisit", "orphan", b"", Refers_To="gap"),
        ],
        "d.warc.gz": [
            gzip.compress(
                make_warc_record("response", "plain", b"HTTP/1.0 200 OK\r\n\r\n5\r\n")
            ),
            truncated_member,
        ],
    }
    for filename, records in files.items():
        (tmp_path / filename).write_bytes(b"".join(records))
    rows = (
        read_archives(spark, str(tmp_path))
        .select("record_id", "payload", "problem")
        .collect()
    )
    assert Counter(map(tuple, rows)) == Counter(
        [
            ("whole", b"hello", None),
            ("again", b"hello", None),
            ("plain", b"5\r\n", None),
            *(
                (record_id, None, "missing segment")
                for record_id in ("gap", "open", "headless2")
            ),
            ("short", None, "wrong total length"),
            ("forged", None, "wrong digest"),
            ("unframed", None, "bad chunk framing"),
            ("orphan", None, "missing original"),
            (None, None, "damaged archive"),
        ]
    )


def test_empty_input(spark, tmp_path):
    assert (
        read_archives(spark, write_test_archives(spark, tmp_path, [])).collect() == []
    )


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    first_id_by_payload, expected = {}, []
    for page_id, html in sorted(read_column(sample_dir, "pages", "html").items()):
        payload = (html or "").encode()
        type_and_reference = (
            ("response", None)
            if first_id_by_payload.setdefault(payload, page_id) == page_id
            else ("revisit", first_id_by_payload[payload])
        )
        expected.append((page_id, len(payload), digest(payload), *type_and_reference))
    assert (
        sorted(map(tuple, jobs.archived_pages(spark, str(sample_dir)).collect()))
        == expected
    )

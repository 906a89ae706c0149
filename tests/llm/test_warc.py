import base64
import hashlib
import random
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from hiretally.llm import plans
from hiretally.llm.warc import DICTIONARY_FRAME_MAGIC, read_archives, write_archives
from tests.compare import assert_rows_equal
from tests.llm.corpora import generate_text

# Synthetic payload that mimics the boundary between two WARC records.
INJECTED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
PAGES = [
    (5, "http://example.com/a", "<p>same</p>"),
    (3, "http://example.com/é b\r\nX-Forged: 1", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (None, "http://example.com/anonymous", "<p>same</p>"),
    (1, "", None),
    (2, "http://example.com/empty", ""),
    (4, "http://example.com/forged", INJECTED_WARC_HEADER),
    (2**40, "http://example.com/long", generate_text(1, 300_000)),
]


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return df.selectExpr("*", "1 AS digest", "2 AS payload", "3 AS original")


def payload_digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize(
    "min_bytes, revisits", [(0, {5: 3, 9: 3, 2: 1}), (11, {5: 3, 9: 3}), (12, {})]
)
def test_round_trip(spark, tmp_path, min_bytes, revisits):
    output_dir = str(tmp_path / "with space")
    write_archives(pages(spark, PAGES), output_dir, min_revisit_bytes=min_bytes)
    expected = [
        (
            page_id,
            "revisit" if page_id in revisits else "response",
            revisits.get(page_id),
            len((html or "").encode()),
            payload_digest(html),
        )
        + (None if page_id in revisits else (html or "").encode(),)
        for page_id, _, html in PAGES
    ]
    records_df = read_archives(spark, output_dir)
    assert_rows_equal(records_df.drop("url"), expected)
    urls = dict(records_df.select("page_id", "url").collect())
    assert (urls[3], urls[9]) == (
        "http://example.com/%C3%A9%20b%0D%0AX-Forged:%201",
        "about:blank",
    )


def test_revisit_records_match_reference(spark, tmp_path):
    rng = random.Random(0)
    page_ids = rng.sample(range(-999, 999), 300)
    rows = [
        (page_id, None, "".join(rng.choices("aé", k=rng.randrange(7))))
        for page_id in page_ids
    ]
    write_archives(pages(spark, rows), str(tmp_path), min_revisit_bytes=4)
    min_id_by_html = {
        html: page_id
        for page_id, _, html in sorted(rows, reverse=True)
        if len(html.encode()) >= 4
    }
    expected = [
        (
            (page_id, "response", None)
            if min_id_by_html.get(html, page_id) == page_id
            else (page_id, "revisit", min_id_by_html[html])
        )
        for page_id, _, html in rows
    ]
    assert_rows_equal(
        read_archives(spark, str(tmp_path)).select(
            "page_id", "record_type", "refers_to"
        ),
        expected,
    )


def test_archive_starts_with_dictionary_and_has_one_frame_per_record(spark, tmp_path):
    rows = [
        (
            n,
            f"http://example.com/{n}",
            f"<html><body><p>{generate_text(n % 150, 20)}</p></body></html>",
        )
        for n in range(200)
    ]
    index = {
        row.page_id: row
        for row in write_archives(pages(spark, rows), str(tmp_path)).collect()
    }

    def read_headers(page_id):
        entry = index[page_id]
        content = (tmp_path / entry.file).read_bytes()
        magic, dict_size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
        frame = content[entry.offset :][: entry.size]
        assert (
            magic == DICTIONARY_FRAME_MAGIC
            and zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id()
        )
        decompressed = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(
            frame
        )
        assert len(frame) < 0.7 * len(zstandard.compress(decompressed))
        return dict(
            line.split(": ", 1)
            for line in decompressed.decode().partition("\r\n\r\n")[0].split("\r\n")[1:]
        )

    assert (
        read_headers(157)["WARC-Refers-To"]
        == read_headers(7)["WARC-Record-ID"]
        != read_headers(157)["WARC-Record-ID"]
    )


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path)).count() == 0
    assert read_archives(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, PAGES), str(tmp_path))


def test_truncated_record_raises_error(spark, tmp_path):
    # Deliberately corrupt: the content block is shorter than its Content-Length header.
    (tmp_path / "cut.warc.zst").write_bytes(
        zstandard.compress(b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort")
    )
    with pytest.raises(PythonException, match="malformed or cut"):
        read_archives(spark, str(tmp_path)).collect()


def test_plan_returns_correct_payload_sizes_and_digests_on_sample(spark, sample_dir):
    rows = plans.read_table(spark, sample_dir, "pages").collect()
    archived_df = plans.archived_pages(spark, sample_dir).select(
        "page_id", "payload_bytes", "payload_digest"
    )
    assert_rows_equal(
        archived_df,
        [
            (row.page_id, len(row.html.encode()), payload_digest(row.html))
            for row in rows
        ],
    )

import gzip
from collections import Counter
from hashlib import sha1
from io import BytesIO
from random import Random

import pytest
from pyspark.sql import datasource
from pyspark.sql.functions import octet_length

from dockscore.llm.page_archive import read_archive_inventory, archive_pages
from dockscore.llm.warc_records import (
    RecordReader,
    WarcError,
    encode_record,
    split_http,
)
from dockscore.llm.warc_source import WarcReader, read_warc, write_warc
from tests.compare import get_final_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic content blocks, including one that resembles a WARC record and one that is incompressible.
BLOCKS = [
    b"",
    b"WARC/1.1\r\nContent-Length: 1\r\n\r\n",
    Random(5).randbytes(200_000),
    b"\r\n\r\n",
    b"z" * 3_000_000,
]
GZIP_MEMBERS = [
    encode_record({"WARC-Type": f"type{n}"}, block) for n, block in enumerate(BLOCKS)
]
UNCOMPRESSED_RECORDS = [gzip.decompress(member) for member in GZIP_MEMBERS]
LAYOUTS = {
    "members with lengths": b"".join(GZIP_MEMBERS),
    "members without lengths": b"".join(map(gzip.compress, UNCOMPRESSED_RECORDS)),
    "one member": gzip.compress(b"".join(UNCOMPRESSED_RECORDS)),
    "plain": b"".join(UNCOMPRESSED_RECORDS),
}


def read_all(reader: WarcReader) -> list[dict]:
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [(), (0, 2, 4), (1, 3), (0, 1, 2, 3, 4)])
def test_any_block_can_be_read_or_skipped(layout, wanted):
    reader = RecordReader(BytesIO(LAYOUTS[layout]))
    actual = [
        (headers["warc-type"], n in wanted and reader.block())
        for n, headers in enumerate(reader)
    ]
    assert actual == [
        (f"type{n}", n in wanted and block) for n, block in enumerate(BLOCKS)
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_truncated_file_raises_unless_skip_damaged_is_set(tmp_path, layout):
    (tmp_path / "cut.warc").write_bytes(LAYOUTS[layout][:100_000])
    with pytest.raises(WarcError, match="cut.warc"):
        read_all(WarcReader(str(tmp_path), ["record_type"]))
    assert len(read_all(WarcReader(str(tmp_path), ["payload"], skip_damaged=True))) == 2


def test_filtered_out_payloads_are_not_decoded(tmp_path):
    # The end of the third record is corrupted on purpose.
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(
            [*GZIP_MEMBERS[:2], GZIP_MEMBERS[2][:-100] + bytes(100), *GZIP_MEMBERS[3:]]
        )
    )
    reader = WarcReader(str(tmp_path), ["payload"])
    with pytest.raises(WarcError):
        read_all(reader)
    payload_filter = datasource.IsNotNull(("payload",))
    assert reader.pushFilters(
        [datasource.EqualTo(("record_type",), "type3"), payload_filter]
    ) == [payload_filter]
    assert read_all(reader) == [{"payload": BLOCKS[3]}]


def test_files_are_balanced_across_partitions_by_size(tmp_path):
    for i, size in enumerate([900, 500, 400, 300, 300, 300]):
        (tmp_path / f"{i}.warc").write_bytes(bytes(size))
    (tmp_path / "lost-attempt.warc.gz.draft").write_bytes(bytes(50))
    partitions = WarcReader(
        str(tmp_path), ["record_type"], partition_bytes=1000
    ).partitions()
    assert sorted(len(partition.value) for partition in partitions) == [1, 2, 3]


def test_decodes_chunked_transfer_encoding():
    headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert (
        split_http(headers + b"3\r\na\r\n\r\nA;x=y\r\n0123456789\r\n0\r\n\r\n")[1]
        == b"a\r\n0123456789"
    )
    assert split_http(headers + b"<p>joined already")[1] == b"<p>joined already"


def test_predicate_pushdown_matches_spark_filtering(spark, tmp_path):
    uris = [None, "http://a.example/", "https://b.example/ü"]
    rows = [
        (record_type, uri, bytes(size))
        for record_type in ("response", "request", None)
        for uri in uris
        for size in (0, 9)
    ]
    records_df = table(
        spark,
        "record_type string, target_uri string, payload binary",
        rows,
        partitions=1,
    )
    write_warc(records_df, str(tmp_path), file_bytes=300)
    assert len(list(tmp_path.glob("*.warc.gz"))) > 3
    expected = records_df.withColumn("content_length", octet_length("payload"))
    for condition in (
        "record_type != 'request' AND target_uri LIKE 'https%' AND content_length > 0",
        "record_type IN ('response', 'other') AND NOT target_uri <=> 'http://a.example/' AND length(payload) = 9",
    ):
        actual = read_warc(spark, str(tmp_path), expected.columns, where=condition)
        residual_filters = "".join(
            line for line in get_final_plan(actual).splitlines() if " Filter " in line
        )
        assert "record_type" not in residual_filters and (
            "payload" in residual_filters
        ) == ("payload" in condition)
        assert (
            Counter(actual.collect())
            == Counter(expected.filter(condition).collect())
            != Counter()
        )


def test_pushed_filters_do_not_leak_between_queries(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(b"".join(GZIP_MEMBERS))
    records_df = read_warc(
        spark, str(tmp_path), ["record_type"], where="record_type > 'type0'"
    )
    assert (records_df.filter("record_type = 'type1'").count(), records_df.count()) == (
        1,
        4,
    )


def test_archive_round_trip_deduplicates_large_payloads(spark, tmp_path, many_tasks):
    htmls = [*EDGE_CASE_TEXTS, *["é" * 500] * 30, *["e" * 999] * 2]
    rows = [
        (n, f"http://a.example/{n}\r\nWARC-Type: x" if n % 2 else None, html)
        for n, html in enumerate(htmls)
    ]
    rows += [rows[7], rows[36], (None, "http://a.example/", "é" * 500)]
    archive_pages(
        with_conflicting_columns(table(spark, PAGE_SCHEMA, rows)), str(tmp_path)
    )

    def build_expected_row(page_id: int | None, payload: bytes) -> tuple:
        type_and_reference = (
            ("revisit", 36)
            if len(payload) == 1000 and page_id != 36
            else ("response", None)
        )
        return page_id, len(payload), sha1(payload).hexdigest(), *type_and_reference

    actual = read_archive_inventory(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(page, (html or "").encode()) for page, _, html in rows
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert archive_bytes.count("é".encode() * 500) == 2


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(table(spark, PAGE_SCHEMA, []), str(tmp_path / "new"))
    assert read_archive_inventory(spark, str(tmp_path / "new")).collect() == []

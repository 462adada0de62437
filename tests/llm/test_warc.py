"""Test WARC round trips and validate the archives with an independent Zstandard reader."""

from __future__ import annotations

import io
import re
import struct
from datetime import datetime
from hashlib import sha1

import pytest
import zstandard

from cupel.llm import queries, warc_format
from cupel.llm.corpus import SCHEMAS
from cupel.llm.warc import read_warc, write_warc
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, create_dataframe, read_table

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9)


def test_duplicate_payloads_become_revisit_records_referring_to_max_page_id(
    spark, corpus
):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in corpus.pages]
    expected = []
    for page_id, payload in payloads:
        max_page_id = max(
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        )
        type_and_reference = (
            ("revisit", max_page_id)
            if len(payload) >= 1000 and page_id != max_page_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *type_and_reference)
        )
    assert sum(row[3] == "revisit" for row in expected) == 3
    assert to_multiset(queries.warc_listing(spark, corpus.folder)) == to_multiset(
        expected
    )


def test_archives_start_with_dictionary_and_have_one_frame_per_record(
    spark, data_root, tmp_path, like_a_cluster
):
    pages = read_table(data_root / "sf0.01", "pages")
    pages += [(-i, f"http://copy.example/{i}", pages[0][2]) for i in range(1, 150)]
    path = str(tmp_path / "archives")
    write_warc(
        with_conflicting_columns(create_dataframe(spark, SCHEMAS["pages"], pages)),
        path,
        CAPTURED_AT,
        1,
        20_000,
        40_000,
    )
    records = read_warc(spark, path).collect()
    payloads = {
        record.page_id: record.payload
        for record in records
        if record.record_type == "response"
    }
    restored = [
        (row.page_id, row.url, (row.payload or payloads[row.refers_to]).decode())
        for row in records
    ]
    assert to_multiset(restored) == to_multiset(pages)

    files, decompressed, frame_bytes = (
        list((tmp_path / "archives").glob("*.warc.zst")),
        b"",
        0,
    )
    for file in files:
        data = file.read_bytes()
        magic, dict_size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + dict_size])
        assert magic == 0x184D2A5D and dictionary.dict_id()
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        for record in (
            record for record in records if record.archive.endswith(file.name)
        ):
            assert (
                zstandard.get_frame_parameters(data[record.offset :]).dict_id
                == dictionary.dict_id()
            )
            raw_record = decompressor.decompressobj().decompress(data[record.offset :])
            assert re.findall(rb"\r\nPage-ID: (\S+)", raw_record) == [
                str(record.page_id).encode()
            ]
        decompressed += decompressor.stream_reader(
            io.BytesIO(data), read_across_frames=True
        ).read()
        frame_bytes += len(data) - dict_size
    assert len(files) > 8 and decompressed.count(
        b"WARC-Date: 2024-05-06T07:08:09Z"
    ) == len(pages)
    assert set(re.findall(rb"WARC-Refers-To: (\S+)", decompressed)) < set(
        re.findall(rb"WARC-Record-ID: (\S+)", decompressed)
    )
    assert frame_bytes < 0.9 * sum(
        len(zstandard.compress(record))
        for record in decompressed.split(b"WARC/1.1\r\n")
    )


def test_corrupted_archive_raises():
    """The archive is deliberately corrupted."""
    record = warc_format.format_record({"WARC-Type": "resource"}, b"")
    (archive,) = warc_format.pack_archives([record], 1000, 1000, 3)
    assert [
        unpacked for _, unpacked in warc_format.unpack_archive(memoryview(archive))
    ] == [record]
    for corrupted in (
        archive[:-1],
        archive[:20],
        archive[:-1] + bytes([archive[-1] ^ 1]),
    ):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(warc_format.unpack_archive(memoryview(corrupted)))

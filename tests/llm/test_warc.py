"""Test WARC archive round trips and the bytes written to disk. All pages are synthetic."""

import gzip
import hashlib
import random

import pytest

from cohortree.llm.warc import read_archives, write_archives
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_colliding_columns
from tests.support import make_df, records

FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def make_pages_df(spark, rows):
    return with_colliding_columns(
        make_df(spark, rows, "page_id long, url string, html string")
    )


def make_crawl_rows():
    rng = random.Random(0)
    bodies = [
        *EDGE_CASE_TEXTS,
        FAKE_RECORD_HEADER,
        *(generate_text(rng, rng.randint(5, 400)) for _ in range(60)),
        *["same"] * 50,
    ]
    bodies.append(generate_text(rng, 9000))
    ids = rng.sample(range(-500, 500), len(bodies))
    return [
        (page_id, f"http://site.test/{page_id}", body)
        for page_id, body in zip(ids, bodies)
    ]


def archive_bytes(folder):
    return {
        path.name: path.read_bytes()
        for path in sorted(folder.iterdir())
        if path.is_file()
    }


def test_round_trip_with_file_rollover(cramped, tmp_path):
    rows = make_crawl_rows()
    folder = tmp_path / "a crawl"
    manifest_df = write_archives(
        make_pages_df(cramped, rows), str(folder), file_bytes=6000, shard_bytes=40_000
    )
    records_by_page_id = {
        row.page_id: row for row in read_archives(cramped, str(folder)).collect()
    }
    assert len(records_by_page_id) == len(rows)
    first_id_by_payload = {}
    for page_id, url, html in sorted(rows):
        record = records_by_page_id[page_id]
        original = records_by_page_id[
            first_id_by_payload.setdefault(html or "", page_id)
        ]
        assert record.url == url and original.payload == (html or "").encode()
        assert record.payload_digest == original.payload_digest
        assert record.refers_to_record == (
            None if record is original else original.record_id
        )

    files = archive_bytes(folder)
    manifest_rows = sorted(records(manifest_df))
    assert [entry[:3] for entry in manifest_rows] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert all(size <= 6000 or count == 1 for _, size, _, count, _, _ in manifest_rows)
    assert (
        len({name.split("-")[1] for name in files}) > 2
        and len({name.split("-")[2] for name in files}) > 2
    )
    page_id_bounds = [page_id for entry in manifest_rows for page_id in entry[4:]]
    assert page_id_bounds == sorted(page_id_bounds)
    assert all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for data in files.values()
    )


def test_output_is_independent_of_partitioning_and_interrupted_runs(spark, tmp_path):
    pages_df = make_pages_df(spark, make_crawl_rows())
    (tmp_path / "second").mkdir()
    (tmp_path / "second" / "pages-000000-00000.warc.gz").write_bytes(b"left over")
    write_archives(pages_df.coalesce(1), f"{tmp_path}/first", 6000, 40_000)
    write_archives(pages_df.repartition(7), f"{tmp_path}/second", 6000, 40_000)
    assert archive_bytes(tmp_path / "first") == archive_bytes(tmp_path / "second")
    with pytest.raises(FileExistsError):
        write_archives(pages_df, f"{tmp_path}/first")


def test_handles_edge_case_rows_and_minimum_revisit_size(spark, tmp_path):
    rows = [
        (1, None, "ab"),
        (1, None, "ab"),
        (1, None, "a"),
        (None, "", "x"),
        (2, "é \r\nA: b", "ab"),
    ]
    write_archives(
        make_pages_df(spark, [*rows, (3, "u", "abc"), (4, "v", "abc")]),
        str(tmp_path),
        revisit_from_bytes=3,
    )
    assert sorted(
        records(
            read_archives(spark, str(tmp_path)).select(
                "page_id", "url", "record_type", "payload"
            )
        )
    ) == [
        (1, "about:blank", "response", b"ab"),
        (2, "%C3%A9%20%0D%0AA:%20b", "response", b"ab"),
        (3, "u", "response", b"abc"),
        (4, "v", "revisit", None),
    ]


def test_detects_corrupted_record(spark, tmp_path):
    write_archives(make_pages_df(spark, [(1, "u", "original")]), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    # Deliberately corrupt the payload.
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()).replace(b"original", b"tampered")
        )
    )
    with pytest.raises(Exception, match="is damaged"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert read_archives(spark, str(tmp_path)).isEmpty()

"""Write pages to sharded, byte-for-byte reproducible WARC archives and read them back.

Pages are range-partitioned by id using exact cumulative sizes rather than sampling. Each task streams
its shards in id order and rolls over to a new file whenever the compressed size would exceed the limit.
Files are renamed into place only when complete, and task retries are idempotent: they write the same
bytes under the same name. The manifest is committed last and is the only source of truth for readers.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortree.files import Location, ManagedFolder
from cohortree.llm import warc_format
from cohortree.llm.frames import limit_arrow_batch_size, deduplicate_by_key
from cohortree.operators.joins import join_lookup
from cohortree.operators.ordering import preceding_sum, with_running
from cohortree.scratch import stage
from cohortree.session import get_max_tasks

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "records": pa.int64(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        **dict.fromkeys(
            [
                "url",
                "record_type",
                "record_id",
                "refers_to_record",
                "payload_digest",
                "file",
            ],
            pa.string(),
        ),
        "payload": pa.binary(),
    }
)
_HEADER_BYTES = 512
_MAX_SHARDS = 1 << 18
"""Cap on the shard count, as shard boundaries are sent to every task. Past it, shards grow and span more files."""
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    location: str,
    file_bytes: int = 16 << 20,
    shard_bytes: int = 64 << 20,
    revisit_from_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per page, with its UTF-8 encoded `html` as the payload, and return the manifest.

    Payloads of at least `revisit_from_bytes` are deduplicated: the lowest `page_id` gets a response record
    and the rest get revisit records. Each shard holds about `shard_bytes` before compression. Files are at
    most `file_bytes`, unless a single record is larger. `location` must be accessible to Spark and PyArrow
    on all executors and must not contain a completed archive; an interrupted run is safe to retry.

    Null html becomes an empty payload and a null URL becomes `about:blank`. URL characters outside visible
    ASCII are percent-encoded. Rows with a null `page_id` are dropped and the rest are deduplicated by id,
    keeping the maximum html. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    folder = Location(spark, location)
    if (folder / "manifest").exists():
        raise FileExistsError(f"{location} holds a finished archive")
    unique_pages = deduplicate_by_key(
        pages.select(F.col("page_id").cast("long"), "url", "html"), "page_id", "html"
    )
    records = unique_pages.selectExpr(
        "page_id", "url", "binary(nvl(html, '')) AS payload"
    )
    metadata_columns = {
        "size": F.length("payload"),
        "content": F.unhex(F.sha2("payload", 256)),
    }
    page_metadata = stage(records.withColumns(metadata_columns).drop("payload"))
    starts = _shard_starts(page_metadata, shard_bytes)

    @F.arrow_udf("int")
    def assign_shard(page_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(starts, page_ids.to_numpy(), side="right") - 1, pa.int32()
        )

    # Sort each revisit marker immediately before its page to avoid joining the payloads.
    revisit_markers = _find_revisits(
        page_metadata.where(F.col("size") >= revisit_from_bytes)
    )
    combined = records.unionByName(
        revisit_markers, allowMissingColumns=True
    ).withColumn("shard", assign_shard("page_id"))
    sorted_rows = combined.repartitionById(
        max(len(starts), 1), "shard"
    ).sortWithinPartitions("page_id", F.isnull("original"))
    write_partition = partial(
        _write_shards, folder=folder.absolute(), file_bytes=file_bytes, date=date
    )
    pending_manifest = ManagedFolder(spark, location, "_manifest")
    limit_arrow_batch_size(sorted_rows).mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.json(pending_manifest.uri)
    pending_manifest.rename(folder / "manifest")
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per file of a completed archive: its name, size, checksum, record count and page id range."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{location}/manifest"
    )


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read the response and revisit records from the manifest's files, verifying digests and record counts.

    A revisit has a null `payload`, and its `refers_to_record` is the `record_id` of the original response.
    """
    read_partition = partial(_read_files, folder=Location(spark, location).absolute())
    return (
        read_manifest(spark, location)
        .repartition(get_max_tasks(spark))
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def _shard_starts(page_metadata: DataFrame, shard_bytes: int) -> np.ndarray:
    sizes = page_metadata.select(
        "page_id", (F.col("size").cast("long") + _HEADER_BYTES).alias("size")
    )
    shard_bytes = max(
        shard_bytes, sizes.agg(F.zeroifnull(F.sum("size"))).first()[0] // _MAX_SHARDS
    )
    with_offsets = with_running(sizes, ["page_id"], before=preceding_sum(F.col("size")))
    starts = with_offsets.groupBy(F.expr(f"before DIV {shard_bytes}")).agg(
        F.min("page_id").alias("start")
    )
    return np.sort(starts.toArrow()["start"].to_numpy())


def _find_revisits(page_metadata: DataFrame) -> DataFrame:
    groups = page_metadata.groupBy("content").agg(
        F.expr("min(struct(page_id, url)) AS original"), F.count("*").alias("n")
    )
    duplicates = join_lookup(
        page_metadata.select("page_id", "content"), groups.where("n > 1"), ["content"]
    )
    return duplicates.where("page_id != original.page_id").select("page_id", "original")


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int, date: str
) -> Iterator[pa.RecordBatch]:
    fs, path = _open_folder(folder)
    for shard, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
    ):
        for name, members in groupby(
            _roll_files(_iter_gzip_members(rows, date), shard, file_bytes, date),
            itemgetter(0),
        ):
            yield pa.RecordBatch.from_pylist(
                [_write_file(fs, path, name, members)], _MANIFEST_SCHEMA
            )


def _iter_gzip_members(
    rows: Iterable[dict[str, Any]], date: str
) -> Iterator[tuple[int, bytes]]:
    for page_id, page_rows in groupby(rows, itemgetter("page_id")):
        *revisit_markers, page = page_rows
        original = revisit_markers[0]["original"] if revisit_markers else None
        yield page_id, warc_format.page_record(
            page_id, page["url"], page["payload"], date, original
        )


def _roll_files(
    members: Iterable[tuple[int, bytes]], shard: int, file_bytes: int, date: str
) -> Iterator[tuple[str, int | None, bytes]]:
    """Tag each gzip member with its output file name, starting each file with a warcinfo record."""
    file_count, remaining_bytes, name = 0, 0, ""
    for page_id, member in members:
        if len(member) > remaining_bytes:
            name = f"pages-{shard:06}-{file_count:05}.warc.gz"
            warcinfo = warc_format.info_record(name, date)
            file_count = file_count + 1
            remaining_bytes = file_bytes - len(warcinfo)
            yield name, None, warcinfo
        remaining_bytes -= len(member)
        yield name, page_id, member


def _write_file(
    fs: FileSystem,
    path: str,
    name: str,
    members: Iterable[tuple[str, int | None, bytes]],
) -> dict:
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}.open"
    checksum = hashlib.sha256()
    size = 0
    page_ids = []
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for _, page_id, member in members:
            size += stream.write(member)
            checksum.update(member)
            page_ids.append(page_id)
    fs.move(temp_path, f"{path}/{name}")
    return dict(
        zip(
            _MANIFEST_SCHEMA.names,
            [
                name,
                size,
                checksum.hexdigest(),
                len(page_ids) - 1,
                page_ids[1],
                page_ids[-1],
            ],
        )
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for row in _read_file(folder, entry):
            rows.append(row)
            size += _HEADER_BYTES + len(row["payload"] or b"")
            if size > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_file(folder: str, entry: dict[str, Any]) -> Iterator[dict[str, Any]]:
    (fs, path), count = _open_folder(folder), 0
    with fs.open_input_stream(f"{path}/{entry['file']}", compression=None) as stream:
        for headers, block in warc_format.read_records(stream):
            if headers["warc-type"] == "warcinfo":
                continue
            payload = (
                block.partition(b"\r\n\r\n")[2]
                if headers["warc-type"] == "response"
                else None
            )
            if (
                payload is not None
                and warc_format.digest(payload) != headers["warc-payload-digest"]
            ):
                raise ValueError(
                    f"the payload of {headers['warc-record-id']} does not match its digest"
                )
            count += 1
            yield {
                "page_id": int(headers["warc-page-id"]),
                "url": headers["warc-target-uri"],
                "record_type": headers["warc-type"],
                "record_id": headers["warc-record-id"],
                "refers_to_record": headers.get("warc-refers-to"),
                "payload_digest": headers["warc-payload-digest"],
                "file": entry["file"],
                "payload": payload,
            }
    if count != entry["records"]:
        raise ValueError(
            f"{entry['file']} has {count} records, but its manifest lists {entry['records']}"
        )


def _open_folder(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder, safe="/:@"))

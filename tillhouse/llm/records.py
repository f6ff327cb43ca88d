"""Store token ids as length-delimited, checksummed records, with an index for random access.

A dataset is a folder of pairs of ``.rec`` and ``.idx`` files, and a Parquet ``manifest`` that lists
them. All numbers are little-endian::

    record       length u64 | checksum(length) u32 | payload | checksum(payload) u32
    payload      doc_id i64 | has_id u8 | bytes per id u8 (2 or 4) | ids
    index entry  offset of the record u64 | size of the record u64

Checksums are masked CRC-32s (rotated and offset), so they stay reliable for data that itself
contains checksums. Each task attempt writes uniquely named files, and Spark commits the manifest
rows of only one attempt per task, so orphaned files from a lost executor are never read.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    lit,
    spark_partition_id,
    substring,
    xxhash64,
)

from tillhouse.llm.batches import slice_by_size
from tillhouse.llm.corpus import select_texts
from tillhouse.llm.tokenizer import ID_TYPE, Vocabulary, make_batch_encoder
from tillhouse.operators.relational import get_shuffle_partitions
from tillhouse.sources.files import qualify_path

_LENGTH = "<Q"
_CHECKSUM = "<I"
_PAYLOAD_HEAD = "<q?B"
_CHECKSUM_BYTES = struct.calcsize(_CHECKSUM)
_HEADER_BYTES = struct.calcsize(_LENGTH) + _CHECKSUM_BYTES
_INDEX_ENTRY_DTYPE = np.dtype([("offset", "<i8"), ("size", "<i8")])
_CRC_MASK_DELTA = 0xA282EAD8
_BUFFER_BYTES = 4 * 2**20
_BOUND_CHARS = 128

_Document = tuple[int | None, bytes]


class CorruptRecordError(ValueError):
    """Raised when a record or index is truncated or fails checksum validation."""


def _masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack(
        _CHECKSUM, ((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF
    )


def _encode_record(doc_id: int | None, ids: bytes) -> bytes:
    token_ids = np.frombuffer(ids, ID_TYPE)
    bytes_per_id = 2 if token_ids.max() < 2**16 else 4
    payload_header = struct.pack(
        _PAYLOAD_HEAD, doc_id or 0, doc_id is not None, bytes_per_id
    )
    payload = payload_header + token_ids.astype(f"<u{bytes_per_id}").tobytes()
    length = struct.pack(_LENGTH, len(payload))
    return b"".join([length, _masked_crc(length), payload, _masked_crc(payload)])


def _decode_record(record: bytes, name: str) -> _Document:
    payload = record[_HEADER_BYTES:-_CHECKSUM_BYTES]
    length = struct.pack(_LENGTH, len(payload))
    if not (
        record.startswith(length + _masked_crc(length))
        and record.endswith(_masked_crc(payload))
    ):
        raise CorruptRecordError(f"{name}.rec holds a damaged record")
    doc_id, has_id, bytes_per_id = struct.unpack_from(_PAYLOAD_HEAD, payload)
    ids = np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_PAYLOAD_HEAD)
    )
    return doc_id if has_id else None, ids.astype(ID_TYPE).tobytes()


def _open_filesystem(location: str) -> FileSystem:
    filesystem, path = FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://"), safe=":/@")
    )
    return SubTreeFileSystem(path, filesystem)


def _write_file(
    folder: FileSystem, name: str, documents: Iterable[_Document], file_bytes: int
) -> dict[str, int | str]:
    """Write documents until the file reaches ``file_bytes``, and return its manifest entry."""
    index, bytes_written, n_tokens = [], 0, 0
    with folder.open_output_stream(f"{name}.rec", buffer_size=_BUFFER_BYTES) as stream:
        for doc_id, ids in documents:
            size = stream.write(_encode_record(doc_id, ids))
            index.append((bytes_written, size))
            bytes_written += size
            n_tokens += len(ids) // ID_TYPE.itemsize
            if bytes_written >= file_bytes:
                break
    with folder.open_output_stream(f"{name}.idx") as stream:
        stream.write(np.array(index, _INDEX_ENTRY_DTYPE).tobytes())
    return {"name": name, "n_records": len(index), "n_tokens": n_tokens}


def write_records(
    docs: DataFrame, path: str, vocabulary: Vocabulary, file_bytes: int = 256 * 2**20
) -> None:
    """Tokenize the documents and write one record per row, in ascending ``doc_id`` order.

    A null or empty text produces a record containing only the end token id. Null ids sort last,
    and duplicate rows each get a record. The writer rolls over to a new file at ``file_bytes``,
    but never splits or truncates a text. An existing dataset is not overwritten.

    Rows with duplicate or null ids are ordered by the first 128 characters of their text, then by
    a hash of the text. They are distributed across tasks even if their texts are identical.
    """
    location = qualify_path(docs.sparkSession, path)
    encode = make_batch_encoder(docs.sparkSession, vocabulary)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        folder = _open_filesystem(location)
        documents = chain.from_iterable(
            zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist())
            for batch in encode(batches)
        )
        for file_number, first_doc in enumerate(documents):
            name = (
                f"part-{task.partitionId():08}-{file_number:06}-{task.taskAttemptId()}"
            )
            manifest_entry = _write_file(
                folder, name, chain([first_doc], documents), file_bytes
            )
            yield pa.RecordBatch.from_pylist([manifest_entry])

    # Full texts as sort keys would bloat the sample used to compute the range partition bounds.
    sort_keys = (
        asc_nulls_last("doc_id"),
        substring("text", 1, _BOUND_CHARS),
        xxhash64("text"),
    )
    sorted_docs = (
        select_texts(docs)
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    manifest = sorted_docs.mapInArrow(
        write_partition, "name string, n_records bigint, n_tokens bigint"
    )
    manifest.write.parquet(f"{location}/manifest")


def _read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read the manifest, one row per file, adding each file's global record and token offsets."""
    preceding_files = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.parquet(f"{location}/manifest").select(
        "name",
        "n_records",
        coalesce(F.sum("n_records").over(preceding_files), lit(0)).alias(
            "first_record"
        ),
        coalesce(F.sum("n_tokens").over(preceding_files), lit(0)).alias("first_token"),
    )
    return manifest.repartition(get_shuffle_partitions(manifest))


def _read_index_file(folder: FileSystem, file_info: dict) -> np.ndarray:
    with folder.open_input_stream(f"{file_info['name']}.idx") as stream:
        content = stream.read()
    if len(content) != file_info["n_records"] * _INDEX_ENTRY_DTYPE.itemsize:
        raise CorruptRecordError(
            f"{file_info['name']}.idx does not list {file_info['n_records']} records"
        )
    return np.frombuffer(content, _INDEX_ENTRY_DTYPE)


def _to_arrow_columns(documents: list[_Document]) -> dict[str, pa.Array]:
    doc_ids, ids = zip(*documents)
    return {"doc_id": pa.array(doc_ids, pa.int64()), "ids": pa.array(ids, pa.binary())}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``doc_id``, ``ids``, ``n_tokens`` and ``start`` (global token offset).

    Both checksums of each record are verified, and a corrupt record fails the read.
    """
    location = qualify_path(spark, path)

    def read_file(folder: FileSystem, file_info: dict) -> Iterator[pa.RecordBatch]:
        name = file_info["name"]
        start = file_info["first_token"]
        sizes = _read_index_file(folder, file_info)["size"]
        with folder.open_input_stream(
            f"{name}.rec", buffer_size=_BUFFER_BYTES
        ) as stream:
            for chunk in slice_by_size(sizes, _BUFFER_BYTES):
                documents = [
                    _decode_record(stream.read(size), name)
                    for size in sizes[chunk].tolist()
                ]
                n_tokens = np.array(
                    [len(ids) // ID_TYPE.itemsize for _, ids in documents]
                )
                positions = {
                    "n_tokens": n_tokens,
                    "start": start + np.cumsum(n_tokens) - n_tokens,
                }
                start += n_tokens.sum()
                yield pa.record_batch(_to_arrow_columns(documents) | positions)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = _open_filesystem(location)
        for file_info in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from read_file(folder, file_info)

    schema = "doc_id bigint, ids binary, n_tokens bigint, start bigint"
    return _read_manifest(spark, location).mapInArrow(read_partition, schema)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the file ``name``, byte ``offset`` and ``size`` for each 0-based ``record`` number."""
    location = qualify_path(spark, path)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = _open_filesystem(location)
        for file_info in chain.from_iterable(batch.to_pylist() for batch in batches):
            index = _read_index_file(folder, file_info)
            yield pa.record_batch(
                {
                    "record": file_info["first_record"] + np.arange(len(index)),
                    "name": pa.repeat(file_info["name"], len(index)),
                    "offset": index["offset"],
                    "size": index["size"],
                }
            )

    schema = "record bigint, name string, offset bigint, size bigint"
    return _read_manifest(spark, location).mapInArrow(read_partition, schema)


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Read each record's ``doc_id`` and ``ids`` in a random order that depends only on the seed.

    Only the index is shuffled. Each record is then fetched from its offset.
    """
    location = qualify_path(spark, path)

    def fetch_records(folder: FileSystem, index_entries: list[dict]) -> pa.RecordBatch:
        docs_by_record = {}
        sorted_entries = sorted(index_entries, key=lambda entry: entry["record"])
        for name, file_entries in groupby(sorted_entries, lambda entry: entry["name"]):
            with folder.open_input_file(f"{name}.rec") as file:
                for entry in file_entries:
                    record = file.read_at(entry["size"], entry["offset"])
                    docs_by_record[entry["record"]] = _decode_record(record, name)
        return pa.record_batch(
            _to_arrow_columns(
                [docs_by_record[entry["record"]] for entry in index_entries]
            )
        )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = _open_filesystem(location)
        for batch in batches:
            for chunk in slice_by_size(batch["size"].to_numpy(), _BUFFER_BYTES):
                yield fetch_records(folder, batch[chunk].to_pylist())

    shuffled_index = read_index(spark, path).orderBy(
        xxhash64("record", lit(seed)), "record"
    )
    return shuffled_index.mapInArrow(read_partition, "doc_id bigint, ids binary")

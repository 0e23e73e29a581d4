"""Store a corpus as a single random-access stream of token ids.

A store is a directory. ``tokens/`` holds the stream as files of directly addressable codes, and the
Parquet table ``manifest/`` records each file's start offset in the stream. Each file begins with an
8-byte magic number and a document count, followed by each document's id and token count.
"""

import contextlib
import functools
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tillwatch.llm import addressable_codes
from tillwatch.llm.addressable_codes import AddressableCodes
from tillwatch.llm.arrays import lengths_to_offsets, slices_by_size
from tillwatch.llm.columns import cast_id, valid_utf8_text
from tillwatch.llm.tasks import Batches, resolve_filesystem, map_batches, open_file
from tillwatch.llm.tokenizing import encode_texts
from tillwatch.operators.skew import get_shuffle_partitions
from tillwatch.storage import Folder, materialize, unique_name

TOKENS_PER_FILE = 4_000_000

_MAGIC = b"TWDAC001"
_HEADER = struct.Struct("<8sQ")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("n_tokens", "<u4"), ("id_is_null", "?")]
)
_TOKENS_PER_READ = 1 << 18

_FILE_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "number": pa.int32(),
        "file": pa.string(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens", "ids_crc32"], pa.int64())
)
_IDS_FIELD = pa.field("ids", pa.list_(pa.int32()))


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the documents in ascending id order.

    A null or empty text produces only ``end_id``. All rows are written, including duplicates. Null
    ids sort first, and ties are broken by text hash. Documents are never split, so a file can
    exceed ``tokens_per_file``. ``path`` must not exist and must be accessible to all executors.

    Each task attempt writes to unique file names. The manifest is written last and lists only files
    from successful attempts, so partial output from a lost executor is never read.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.exists():
        raise FileExistsError(path)
    folder.create("tokens")
    rows = docs.select(
        cast_id(id_col).alias("doc_id"), valid_utf8_text(text_col).alias("text")
    )
    order = ["doc_id", xxhash64("text")]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    write = functools.partial(
        _write_files, folder.uri, tokenizer_path, end_id, tokens_per_file
    )
    files = materialize(map_batches(sorted_rows, write, _FILE_SCHEMA))
    _add_start_offsets(files).write.parquet(f"{folder.uri}/manifest")


def read_token_store(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode a store into ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the document's offset in the stream. The checksum covers its decoded token ids as
    little-endian 32-bit integers, so a store can be verified even when ``with_ids=False``.
    """
    root = Folder(spark, path).uri
    schema = _DOCUMENT_SCHEMA.append(_IDS_FIELD) if with_ids else _DOCUMENT_SCHEMA
    manifest = spark.read.parquet(f"{root}/manifest").repartition(
        get_shuffle_partitions(spark)
    )
    return map_batches(manifest, functools.partial(_read_files, root, schema), schema)


class TokenStream:
    """Random-access token store reader for use without Spark, e.g. in a training data loader."""

    def __init__(self, path: str):
        self._path = path
        fs, manifest_path = resolve_filesystem(f"{path}/manifest")
        manifest = pq.read_table(manifest_path, filesystem=fs).sort_by("start")
        self._names = manifest["file"]
        self._offsets = lengths_to_offsets(manifest["n_tokens"].to_numpy())

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, position: int) -> int:
        with self._open_at(position) as (codes, index):
            return codes[index]

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the tokens in ``[start, stop)``, which may span documents and files."""
        chunks = [np.empty(0, np.uint32)]
        while start < stop:
            with self._open_at(start) as (codes, index):
                chunks.append(
                    codes.between(index, min(len(codes), index + stop - start))
                )
            start += len(chunks[-1])
        return np.concatenate(chunks)

    @contextlib.contextmanager
    def _open_at(self, position: int) -> Iterator[tuple[AddressableCodes, int]]:
        if not 0 <= position < len(self):
            raise IndexError(position)
        file_idx = int(np.searchsorted(self._offsets, position, "right")) - 1
        with open_file(f"{self._path}/tokens/{self._names[file_idx]}") as file:
            yield _open_codes(file), int(position - self._offsets[file_idx])


class _EncodedChunk(NamedTuple):
    documents: np.ndarray
    ids: np.ndarray


def _write_files(
    root: str, tokenizer_path: str, end_id: int, tokens_per_file: int, batches: Batches
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    chunks = _encode_chunks(batches, tokenizer_path, end_id, tokens_per_file)
    for file_idx, (documents, ids) in enumerate(_joined(chunks, tokens_per_file)):
        name = unique_name(f"{partition_id:06d}-{file_idx:04d}") + ".dac"
        fs, path = resolve_filesystem(f"{root}/tokens/{name}")
        with fs.open_output_stream(path) as file:
            file.write(_HEADER.pack(_MAGIC, len(documents)) + documents.tobytes())
            file.write(addressable_codes.encode(ids))
        yield pa.record_batch(
            [[partition_id], [file_idx], [name], [len(ids)]], schema=_FILE_SCHEMA
        )


def _encode_chunks(
    batches: Batches, tokenizer_path: str, end_id: int, chunk_size: int
) -> Iterator[_EncodedChunk]:
    for batch in batches:
        for rows, ids, offsets in encode_texts(tokenizer_path, batch["text"]):
            doc_ids = batch["doc_id"][rows]
            documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
            documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
            documents["id_is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
            documents["n_tokens"] = np.diff(offsets) + 1
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = lengths_to_offsets(documents["n_tokens"])
            for span in slices_by_size(documents["n_tokens"], chunk_size):
                yield _EncodedChunk(
                    documents[span], ids[offsets[span.start] : offsets[span.stop]]
                )


def _joined(
    chunks: Iterator[_EncodedChunk], target_tokens: int
) -> Iterator[_EncodedChunk]:
    """Merge consecutive chunks until each reaches ``target_tokens`` or the input is exhausted."""
    for first_chunk in chunks:
        buffer = [first_chunk]
        num_tokens = len(first_chunk.ids)
        while num_tokens < target_tokens and (chunk := next(chunks, None)):
            buffer.append(chunk)
            num_tokens += len(chunk.ids)
        yield _EncodedChunk(*map(np.concatenate, zip(*buffer, strict=True)))


def _add_start_offsets(files: DataFrame) -> DataFrame:
    """Compute file offsets with a prefix sum over partition totals, then within each partition."""
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("part")) - col("total")
    partition_window = Window.partitionBy("part").orderBy("number")
    start = (
        col("before_part") + F.sum("n_tokens").over(partition_window) - col("n_tokens")
    )
    return files.join(
        totals.select("part", partition_offset.alias("before_part")), "part"
    ).select("file", start.alias("start"), "n_tokens")


def _document_table_bytes(file: pa.NativeFile) -> int:
    magic, num_docs = _HEADER.unpack(file.read_at(_HEADER.size, 0))
    if magic != _MAGIC:
        raise ValueError("not a token file")
    return num_docs * _DOCUMENT_DTYPE.itemsize


def _open_codes(file: pa.NativeFile) -> AddressableCodes:
    codes_start = _HEADER.size + _document_table_bytes(file)
    return AddressableCodes(
        lambda offset, size: file.read_at(size, codes_start + offset)
    )


def _read_files(root: str, schema: pa.Schema, batches: Batches) -> Batches:
    for batch in batches:
        for entry in batch.to_pylist():
            with open_file(f"{root}/tokens/{entry['file']}") as file:
                for columns in _read_documents(file, entry["start"]):
                    yield pa.record_batch(columns[: len(schema)], schema=schema)


def _read_documents(file: pa.NativeFile, file_start: int) -> Iterator[list]:
    documents = np.frombuffer(
        file.read_at(_document_table_bytes(file), _HEADER.size), _DOCUMENT_DTYPE
    )
    lengths = documents["n_tokens"].astype(np.int64)
    codes = _open_codes(file)
    offsets = lengths_to_offsets(lengths)
    for rows in slices_by_size(lengths, _TOKENS_PER_READ):
        ids = codes.between(int(offsets[rows.start]), int(offsets[rows.stop])).astype(
            "<i4"
        )
        bounds = lengths_to_offsets(lengths[rows])
        yield [
            pa.array(
                documents["doc_id"][rows].copy(),
                mask=documents["id_is_null"][rows].copy(),
            ),
            file_start + offsets[rows],
            lengths[rows],
            [zlib.crc32(doc_tokens) for doc_tokens in np.split(ids, bounds[1:-1])],
            pa.ListArray.from_arrays(bounds, ids),
        ]

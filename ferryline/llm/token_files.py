"""Store a tokenized corpus as flat binary files with Elias-Fano encoded document boundaries.

A store is a directory containing ``manifest/``, a Parquet table with one row per file, and token
files with this layout::

    token ids      all documents, each terminated by the end id; little-endian, 2 or 4 bytes per id
    boundaries     Elias-Fano: 0, then the cumulative token count at the end of each document
    document ids   Elias-Fano: offsets from the file's first id; null ids sort first and are omitted
    footer         see FOOTER_FORMAT

Token ids start at byte 0, so a trainer can memory-map them. The index takes about 12 bits per
document, compared with 64 for a plain offset table.

Each task attempt writes to a unique file name, and the manifest lists only the files from attempts
that Spark committed. A lost executor can leave an orphaned file, but cannot corrupt the store.
"""

from __future__ import annotations

import itertools
import struct
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from ferryline.llm.elias_fano import EliasFano
from ferryline.llm.expressions import text_or_empty
from ferryline.llm.tokenizing import BatchEncoder

# Byte sizes of the token id, boundary and document id sections; first document id; bytes per token id; magic bytes.
FOOTER_FORMAT = "<QQQqB7s"
MAGIC_BYTES = b"FLTOK01"

# Approximate batch sizes for encoding text and reading token ids.
TEXT_BYTES_PER_BATCH = 4 * 2**20
TOKENS_PER_BATCH = 2 * 2**20


def write_token_files(
    documents_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write in ascending ``key_col`` order.

    ``path`` must be a new directory that Spark and PyArrow can access from every executor. One file is
    written per shuffle partition. A null or empty text produces only the end id. Null keys sort first,
    and rows with duplicate keys are all written, ordered by a hash of their text. Empty input produces
    a store with no token files. Other columns are ignored.
    """
    tokenizer_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    keyed_df = documents_df.select(
        col(key_col).cast("long").alias("key"), text_or_empty(text_col).alias("text")
    )
    # Salt with the input partition id so identical rows, whose order is irrelevant, can span several files.
    keyed_df = keyed_df.withColumns(
        {"tie": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_df = keyed_df.repartitionByRange(
        "key", "tie", "origin"
    ).sortWithinPartitions("key", "tie")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            manifest_entry = _write_file(
                itertools.chain([first_batch], batches),
                path,
                BatchEncoder(tokenizer_broadcast.value),
                end_id,
            )
            yield pa.RecordBatch.from_pylist([manifest_entry])

    manifest_df = sorted_df.select("key", "text").mapInArrow(
        write_partition, "number long, file string, documents long, tokens long"
    )
    start_offset = F.sum("tokens").over(Window.orderBy("number")) - col("tokens")
    manifest_df.withColumn("start", start_offset).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read a store as one row per document: ``doc_id``, ``start`` (global token offset) and ``token_ids``.

    ``token_ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with TokenFile(f"{path}/{manifest_entry['file']}") as token_file:
                (
                    doc_ids,
                    offsets,
                ) = token_file.document_ids(), token_file.boundaries.values(
                    0, len(token_file) + 1
                ).astype(
                    np.int64
                )
                for start, stop in _steps(np.diff(offsets), TOKENS_PER_BATCH):
                    token_ids = _to_arrow_array(
                        token_file.tokens(offsets[start], offsets[stop]),
                        offsets[start : stop + 1],
                        packed,
                    )
                    global_offsets = manifest_entry["start"] + offsets[start:stop]
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids[start:stop],
                            "start": global_offsets,
                            "token_ids": token_ids,
                        }
                    )

    manifest_df = spark.read.parquet(f"{path}/manifest")
    schema = (
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}"
    )
    return manifest_df.repartition(max(1, manifest_df.count())).mapInArrow(
        read_partition, schema
    )


class TokenFile:
    """Random-access reader for the documents in one token file. Only the index is held in memory."""

    def __init__(self, path: str):
        filesystem, file_path = _locate(path)
        self._source = filesystem.open_input_file(file_path)
        footer_size = struct.calcsize(FOOTER_FORMAT)
        footer = self._source.read_at(
            footer_size, max(0, self._source.size() - footer_size)
        )
        if not footer.endswith(MAGIC_BYTES):
            self._source.close()
            raise ValueError(f"{path} is not a whole token file")
        token_bytes, boundary_bytes, key_bytes, self._first_key, self._width, _ = (
            struct.unpack(FOOTER_FORMAT, footer)
        )
        self.boundaries = EliasFano.from_bytes(
            self._source.read_at(boundary_bytes, token_bytes)
        )
        self._keys = EliasFano.from_bytes(
            self._source.read_at(key_bytes, token_bytes + boundary_bytes)
        )

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens(*self.boundaries.values(index, index + 2))

    def tokens(self, start: int, stop: int) -> np.ndarray:
        data = self._source.read_at(
            int(stop - start) * self._width, int(start) * self._width
        )
        return np.frombuffer(data, f"<u{self._width}")

    def document_ids(self) -> pa.Array:
        non_null_ids = (
            self._keys.values(0, self._keys.count).view(np.int64) + self._first_key
        )
        return pa.concat_arrays(
            [
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )


def _write_file(
    batches: Iterator[pa.RecordBatch], path: str, encoder: BatchEncoder, end_id: int
) -> dict:
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.bin"
    token_width = (
        2 if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 2**16 else 4
    )
    filesystem, directory = _locate(path)
    filesystem.create_dir(directory)
    keys, offsets = [], [np.zeros(1, np.int64)]
    with filesystem.open_output_stream(f"{directory}/{file_name}") as out:
        for batch in batches:
            keys.append(batch["key"].drop_null().to_numpy().copy())
            for start, stop in _steps(
                pc.binary_length(batch["text"]).to_numpy(), TEXT_BYTES_PER_BATCH
            ):
                token_ids, end_offsets = encoder.encode(batch["text"][start:stop])
                out.write(
                    np.insert(
                        token_ids.astype(f"<u{token_width}"), end_offsets, end_id
                    ).tobytes()
                )
                offsets.append(
                    offsets[-1][-1] + end_offsets + np.arange(1, len(end_offsets) + 1)
                )
        keys, offsets = np.concatenate(keys), np.concatenate(offsets)
        first_key = int(keys[0]) if len(keys) else 0
        num_tokens = int(offsets[-1])
        index_sections = [
            EliasFano.encode(values.view(np.uint64)).to_bytes()
            for values in (offsets, keys - first_key)
        ]
        out.write(
            b"".join(index_sections)
            + struct.pack(
                FOOTER_FORMAT,
                num_tokens * token_width,
                *map(len, index_sections),
                first_key,
                token_width,
                MAGIC_BYTES,
            )
        )
    return {
        "number": partition_id,
        "file": file_name,
        "documents": len(offsets) - 1,
        "tokens": num_tokens,
    }


def _steps(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` row ranges whose sizes sum to about ``target_size``. Rows are never split."""
    start_indices = np.unique(
        (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size, return_index=True
    )[1]
    return itertools.pairwise([*start_indices.tolist(), len(sizes)])


def _to_arrow_array(
    token_ids: np.ndarray, boundaries: np.ndarray, packed: bool
) -> pa.Array:
    token_ids = token_ids.astype("<i4")
    offsets = (boundaries - boundaries[0]).astype(np.int32)
    if packed:
        return pa.Array.from_buffers(
            pa.binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(4 * offsets), pa.py_buffer(token_ids)],
        )
    return pa.ListArray.from_arrays(offsets, token_ids)


def _locate(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path if ":/" in path else str(Path(path).absolute()))

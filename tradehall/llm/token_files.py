"""Store token IDs in flat binary files, with Elias-Fano indexes instead of 64-bit offset tables.

A dataset is a directory of shards, range-partitioned by ascending `doc_id`:

- `shard-N.bin` contains the concatenated token IDs of the shard's documents as little-endian
  uint16, or uint32 if the vocabulary requires it. Training jobs can memory-map this file.
- `shard-N.idx` contains a header (`_HEADER`) and two `EliasFano` sequences: the document start
  offsets followed by the total token count, and each `doc_id` relative to the first.
- `manifest` is a Parquet table with one row per shard. It is committed last, so a dataset without
  it is incomplete.

Executors access the files through PyArrow, on a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import json
import math
import struct
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tradehall.llm.corpus import prepare_texts, split_batches
from tradehall.llm.elias_fano import EliasFano
from tradehall.llm.pieces import CHUNK_BYTES, CachedPieceEncoder, cache_per_worker
from tradehall.llm.ragged import Ragged, lengths_to_offsets, chunk_ranges
from tradehall.operators.joins import shuffle_partitions
from tradehall.sources.files import Location

SHARD_DOCUMENTS = 250_000

_MAGIC = b"TOKENEF1"
# Header fields: magic bytes, bytes per token ID, first doc_id.
_HEADER = "<8sqq"
_MANIFEST = "shard bigint, first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint"
_IDS_PER_READ = 1 << 21


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int | None,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize documents with the `tokenizers` library, write the dataset and return its manifest.

    `eos_token_id` is appended to each document unless it is None. `folder` must not exist. `shards`
    defaults to one per `SHARD_DOCUMENTS` documents, which bounds each task's in-memory index, with at
    least one per shuffle partition. A retried task atomically replaces its files with identical ones.

    Null or empty texts produce only the EOS token, and long texts are never truncated. Rows are
    deduplicated, rows without a `doc_id` are dropped, and extra columns are ignored. Empty input
    produces a dataset with no shards.
    """
    spark = docs_df.sparkSession
    root = Location(spark, folder)
    if root.exists():
        raise FileExistsError(f"{root.uri} exists already")
    max_token_id = max(
        eos_token_id or 0, *Tokenizer.from_file(tokenizer_file).get_vocab().values()
    )
    token_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    get_encoder = cache_per_worker(spark, tokenizer_file, _library_encoder)
    uri = root.uri

    def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, Ragged]:
        ids = get_encoder().encode(batch["text"])
        if eos_token_id is not None:
            ids = Ragged(
                np.insert(ids.values, ids.offsets[1:], eos_token_id),
                lengths_to_offsets(ids.lengths + 1),
            )
        return batch["doc_id"].to_numpy().copy(), ids

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = map(encode_batch, split_batches(batches, limit=CHUNK_BYTES))
        if first := next(chunks, None):
            shard = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist(
                [_write_shard(uri, shard, chain([first], chunks), token_dtype)]
            )

    texts_df = prepare_texts(docs_df)
    shards = shards or max(
        math.ceil(texts_df.count() / SHARD_DOCUMENTS), shuffle_partitions(docs_df)
    )
    sharded_df = texts_df.repartitionByRange(shards, "doc_id")
    sharded_df.sortWithinPartitions("doc_id").mapInArrow(
        write_partition, _MANIFEST
    ).write.parquet(f"{uri}/manifest")
    return read_manifest(spark, uri)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the dataset's manifest and add each shard's global token offset as `start`."""
    manifest_df = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    return manifest_df.selectExpr(
        "*", "sum(tokens) over (order by shard) - tokens as start"
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    `token_ids` is an array or, if `packed`, little-endian 32-bit integers as binary. Uses one task per shard.
    """
    uri = Location(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = Shard(uri, entry["shard"])
            offsets = shard.offsets(0, len(shard))
            for first, end in chunk_ranges(np.diff(offsets), _IDS_PER_READ):
                ids = shard.token_ids(first, end)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids(first, end),
                        "start": entry["start"] + offsets[first:end],
                        "n_tokens": ids.lengths,
                        "token_ids": ids.to_binary() if packed else ids.to_lists(),
                    }
                )

    manifest_df = read_manifest(spark, uri)
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, schema
    )


class Shard:
    """Random access to a shard's documents by position. Only the index is held in memory."""

    def __init__(self, folder: str, number: int):
        self._system, self._stem = _locate(folder, number)
        with self._system.open_input_file(f"{self._stem}.idx") as file:
            header = file.read(struct.calcsize(_HEADER))
            magic, self._id_bytes, self._first_doc_id = struct.unpack(_HEADER, header)
            if magic != _MAGIC:
                raise ValueError(f"{self._stem}.idx is not a token index")
            self._offsets = EliasFano.read(file)
            self._doc_ids = EliasFano.read(file)

    def __len__(self) -> int:
        return self._doc_ids.count

    def doc_ids(self, first: int, end: int) -> np.ndarray:
        return (
            self._doc_ids.at(np.arange(first, end)).view(np.int64) + self._first_doc_id
        )

    def offsets(self, first: int, end: int) -> np.ndarray:
        """Return the starting token offsets of documents in `[first, end)`, plus the final end offset."""
        return self._offsets.at(np.arange(first, end + 1)).view(np.int64)

    def token_ids(self, first: int, end: int) -> Ragged:
        offsets = self.offsets(first, end)
        start = int(offsets[0])
        count = int(offsets[-1] - offsets[0])
        with self._system.open_input_file(f"{self._stem}.bin") as file:
            data = file.read_at(count * self._id_bytes, start * self._id_bytes)
        return Ragged(
            np.frombuffer(data, f"<u{self._id_bytes}", count).astype("<u4"),
            offsets - start,
        )


def _library_encoder(content: str) -> CachedPieceEncoder:
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_pieces(pieces: list[str]) -> Ragged:
        ids = [
            tokenizer.encode(piece, add_special_tokens=False).ids for piece in pieces
        ]
        return Ragged(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets(list(map(len, ids))),
        )

    return CachedPieceEncoder(json.loads(content), encode_pieces)


def _locate(folder: str, shard: int) -> tuple[fs.FileSystem, str]:
    """Return a shard's filesystem and its path without the file extension."""
    scheme, colon, rest = folder.partition(":")
    uri = (
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
        if colon
        else folder
    )
    system, path = fs.FileSystem.from_uri(uri)
    return system, f"{path}/shard-{shard:06d}"


@contextmanager
def _open_atomic(system: fs.FileSystem, path: str) -> Iterator[BinaryIO]:
    """Open a temporary file for writing and move it to `path` once the write succeeds."""
    temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
    system.create_dir(path.rpartition("/")[0])
    with system.open_output_stream(temp_path) as file:
        yield file
    system.move(temp_path, path)


def _write_shard(
    folder: str,
    shard: int,
    chunks: Iterable[tuple[np.ndarray, Ragged]],
    token_dtype: np.dtype,
) -> dict[str, int]:
    """Stream token IDs to a shard, write its index and return its manifest row."""
    system, stem = _locate(folder, shard)
    doc_ids, lengths = [], []
    with _open_atomic(system, f"{stem}.bin") as file:
        for chunk_doc_ids, ids in chunks:
            file.write(ids.values.astype(token_dtype).tobytes())
            doc_ids.append(chunk_doc_ids)
            lengths.append(ids.lengths)

    doc_ids = np.concatenate(doc_ids)
    offsets = lengths_to_offsets(np.concatenate(lengths))
    with _open_atomic(system, f"{stem}.idx") as file:
        file.write(struct.pack(_HEADER, _MAGIC, token_dtype.itemsize, doc_ids[0]))
        EliasFano.encode(offsets).write(file)
        EliasFano.encode(doc_ids - doc_ids[0]).write(file)
    return {
        "shard": shard,
        "first_doc_id": int(doc_ids[0]),
        "last_doc_id": int(doc_ids[-1]),
        "documents": len(doc_ids),
        "tokens": int(offsets[-1]),
    }

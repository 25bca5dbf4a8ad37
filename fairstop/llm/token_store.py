"""Compressed binary storage for token ids, with random access to individual documents.

A store is a directory containing:

- `data/*.zst`: one zstandard frame per document, in ascending `doc_id` order within and across the files. A frame
  holds the ids as little-endian unsigned integers.
- `dictionary.zstd`: the compression dictionary shared by all frames, which lets short documents compress well.
- `index/`: a Parquet table of each document's `file`, byte `offset` and `n_bytes`, its `n_tokens`, and `start`,
  its global token offset. Only indexed files belong to the store; a failed task may leave an orphaned file.
- `manifest.json`: the integer dtype and the SHA-256 of the dictionary and tokenizer. It is written last.

Tasks open the files through PyArrow, so the directory must be on a shared file system that PyArrow supports.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairstop.llm import arrays
from fairstop.llm.frames import sample_within_budget, deterministic_uniform
from fairstop.llm.tokenizing import Encoder
from fairstop.operators.joins import lookup_join
from fairstop.sources.files import exists, resolve_hadoop_path
from fairstop.sources.scratch import drop_materialized, materialize

MAX_TOKENIZER_BYTES = 64 << 20
_INDEX_SCHEMA = (
    "doc_id long, file string, offset long, n_bytes long, n_tokens long, start long"
)
_ENCODE_CHUNK_BYTES = 4 << 20
_MIN_FILE_BYTES = 1 << 20
_READ_AHEAD_BYTES = 1 << 20
_DOCUMENT_OVERHEAD_BYTES = 64


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    file_text_bytes: int = 80 << 20,
    dictionary_bytes: int = 112 << 10,
    sample_text_bytes: int = 4 << 20,
) -> None:
    """Tokenize the full text of every row of `docs`, append `end_id`, and write a new store at `path`.

    The compression dictionary is trained on a sample of at most `sample_text_bytes` of text, and is empty if there
    is too little training data. Each data file covers about `file_text_bytes` of text.

    A null or empty text is encoded as just `end_id`. Duplicate rows are preserved; null ids sort first, and ties are
    broken by a hash of the text. Empty input produces an empty store. Raises `FileExistsError` if `path` exists.
    """
    spark = docs.sparkSession
    if exists(spark, path):
        raise FileExistsError(
            f"{path} exists; a token store is written to a new folder."
        )
    if Path(tokenizer_file).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to send to every task.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = spark.sparkContext.broadcast((tokenizer_json, end_id))
    folder = _qualify_path(spark, path)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    doc_bytes = F.octet_length("text") + _DOCUMENT_OVERHEAD_BYTES

    sample_df = sample_within_budget(
        texts, deterministic_uniform("doc_id"), doc_bytes, sample_text_bytes
    )
    training_df = sample_df.agg(F.sort_array(F.collect_list("text")).alias("texts"))
    train_fn = partial(_train_dictionary, tokenizer=tokenizer, size=dictionary_bytes)
    ((dictionary, dtype),) = training_df.mapInArrow(
        train_fn, "dictionary binary, dtype string"
    ).collect()
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(f"{root}/data")
    _write_file(folder, "dictionary.zstd", dictionary)

    total_bytes = texts.agg(F.sum(doc_bytes)).first()[0] or 0
    min_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_FILE_BYTES
    )
    # Duplicate rows are interchangeable, so a unique row id can safely spread them across partitions.
    keyed_df = texts.select(
        "*",
        F.xxhash64("text").alias("tie"),
        F.monotonically_increasing_id().alias("copy"),
    )
    partitioned_df = keyed_df.repartitionByRange(
        max(math.ceil(total_bytes / file_text_bytes), min_partitions, 1),
        "doc_id",
        "tie",
        "copy",
    )
    write_fn = partial(
        _write_frames, folder=folder, tokenizer=tokenizer, dictionary=dictionary
    )
    index_df = materialize(
        partitioned_df.sortWithinPartitions("doc_id", "tie")
        .drop("tie", "copy")
        .mapInArrow(write_fn, _INDEX_SCHEMA)
    )
    _with_global_start(index_df).write.parquet(f"{path}/index")
    drop_materialized(index_df)

    manifest = {
        "dtype": dtype,
        "end_id": end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
    }
    _write_file(folder, "manifest.json", json.dumps(manifest, indent=2).encode())


def read_tokens(
    spark: SparkSession, path: str, where: Column | str = "true"
) -> DataFrame:
    """Read the documents whose index rows match `where`, decompressing only their frames.

    Returns `doc_id`, `start`, `n_tokens` and `ids`, packed as little-endian unsigned 32-bit integers. Raises an error
    if the dictionary's hash does not match the manifest or a frame fails its checksum.
    """
    folder = _qualify_path(spark, path)
    manifest = json.loads(_read_file(folder, "manifest.json"))
    dictionary = _read_file(folder, "dictionary.zstd")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {path} is not the one that its documents were compressed with."
        )
    read_fn = partial(
        _read_frames, folder=folder, dictionary=dictionary, dtype=manifest["dtype"]
    )
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index").filter(where)
    # The index is far smaller than the data it points to, so its input splits would give too little parallelism.
    num_partitions = max(
        len(index_df.inputFiles()), spark.sparkContext.defaultParallelism
    )
    partitioned_df = index_df.repartition(
        num_partitions, "file", F.expr(f"offset DIV {_READ_AHEAD_BYTES}")
    )
    sorted_df = partitioned_df.sortWithinPartitions("file", "offset")
    return sorted_df.mapInArrow(
        read_fn, "doc_id long, start long, n_tokens long, ids binary"
    )


@contextmanager
def _task_encoder(tokenizer: Broadcast) -> Iterator[Encoder]:
    # Each task has one core, so the `tokenizers` thread pool would only waste memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = Encoder(*tokenizer.value)
    yield encoder
    # The Python worker is reused after the task, and Arrow would otherwise retain the word cache's memory.
    encoder.forget()
    pa.default_memory_pool().release_unused()


def _train_dictionary(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, size: int
) -> Iterator[pa.RecordBatch]:
    with _task_encoder(tokenizer) as encoder:
        samples = [
            ids
            for batch in batches
            for ids in encoder.encode(batch["texts"].flatten()).to_pylist()
        ]
    try:
        dictionary = zstandard.train_dictionary(size, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        dictionary = b""
    yield pa.record_batch({"dictionary": [dictionary], "dtype": [encoder.dtype]})


def _with_global_start(index_df: DataFrame) -> DataFrame:
    """Convert per-file `start` values to global token offsets. The unpartitioned window has only one row per file."""
    preceding_tokens = F.sum("ids").over(Window.orderBy("file")) - F.col("ids")
    file_offsets = (
        index_df.groupBy("file")
        .agg(F.sum("n_tokens").alias("ids"))
        .select("file", preceding_tokens.alias("before"))
    )
    return (
        lookup_join(index_df, file_offsets, "file")
        .withColumn("start", F.expr("start + before"))
        .select(*index_df.columns)
    )


def _write_frames(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: Broadcast,
    dictionary: bytes,
) -> Iterator[pa.RecordBatch]:
    """Write one data file and yield its index rows. Each task attempt uses a unique file name, so retries are safe."""
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    fs, root = FileSystem.from_uri(folder)
    filename = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.zst"
    tokens_written = 0
    with _task_encoder(tokenizer) as encoder, fs.open_output_stream(
        f"{root}/data/{filename}", compression=None
    ) as file:
        for docs in arrays.iter_chunks(batches, "text", _ENCODE_CHUNK_BYTES):
            ids = encoder.encode(docs["text"])
            frames = [compressor.compress(packed) for packed in ids.to_pylist()]
            offsets = file.tell() + arrays.sizes_to_offsets(
                [len(frame) for frame in frames]
            )
            starts = tokens_written + arrays.sizes_to_offsets(
                arrays.byte_lengths(ids) // np.dtype(encoder.dtype).itemsize
            )
            file.write(b"".join(frames))
            tokens_written = starts[-1]
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "file": pa.repeat(filename, len(docs)),
                    "offset": offsets[:-1],
                    "n_bytes": np.diff(offsets),
                    "n_tokens": np.diff(starts),
                    "start": starts[:-1],
                }
            )


def _read_frames(
    batches: Iterator[pa.RecordBatch], folder: str, dictionary: bytes, dtype: str
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
    fs, root = FileSystem.from_uri(folder)
    for batch in batches:
        offsets, sizes = batch["offset"].to_numpy(), batch["n_bytes"].to_numpy()
        boundaries = arrays.find_run_boundaries(
            batch["file"].dictionary_encode().indices.to_numpy(),
            offsets // _READ_AHEAD_BYTES,
        )
        for low, high in zip(boundaries[:-1].tolist(), boundaries[1:].tolist()):
            relative_offsets = offsets[low:high] - offsets[low]
            with fs.open_input_file(f"{root}/data/{batch['file'][low]}") as file:
                data = file.read_at(
                    relative_offsets[-1] + sizes[high - 1], offsets[low]
                )
            payloads = [
                decompressor.decompress(data[pos : pos + length])
                for pos, length in zip(relative_offsets, sizes[low:high])
            ]
            ids = [np.frombuffer(payload, dtype).astype("<u4") for payload in payloads]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][low:high],
                    "start": batch["start"][low:high],
                    "n_tokens": [len(token_ids) for token_ids in ids],
                    "ids": [token_ids.tobytes() for token_ids in ids],
                }
            )


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that PyArrow and Spark resolve it to the same location."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _write_file(folder: str, filename: str, content: bytes) -> None:
    fs, root = FileSystem.from_uri(folder)
    with fs.open_output_stream(f"{root}/{filename}", compression=None) as file:
        file.write(content)


def _read_file(folder: str, filename: str) -> bytes:
    fs, root = FileSystem.from_uri(folder)
    with fs.open_input_file(f"{root}/{filename}") as file:
        return file.read()

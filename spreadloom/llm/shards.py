"""Write token ids in training order to binary shards that support sequential reads and resuming at any sequence.

    manifest.json       layout metadata; written last, so it also serves as the success marker
    shard-000000.bin    fixed-length sequences of little-endian token ids, ordered by slot
    index/              Parquet index with one row per slot

A slot is a sequence's position in the training order: slot ``s`` is sequence ``s % sequences_per_shard`` of shard
``s // sequences_per_shard``. The folder can be on any file system supported by both Hadoop and PyArrow.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from spreadloom.files import Folder
from spreadloom.llm.frames import ddl_to_arrow_schema, setting, iter_slices, stored
from spreadloom.llm.tokenizer import Tokenizer
from spreadloom.llm.words import prefix_sums, mix_bits
from spreadloom.session import get_shuffle_partitions

_MANIFEST_FILE = "manifest.json"
_FEISTEL_ROUNDS = 8
# Target text size per packing stream. The stream count is capped because every stream's offset is sent to the tasks.
_STREAM_BYTES = 2 << 20
_MAX_STREAMS = 1 << 18
# Text size per encoding batch. Larger batches benefit more from word deduplication.
_ENCODED_BYTES = 6 << 20
_PACKED_SCHEMA = (
    "stream long, sequence_no long, n_tokens long, doc_ids array<long>, tokens binary"
)
_INDEX_SCHEMA = "slot long, shard long, byte_offset long, n_tokens long, doc_ids array<long>, sha256 string"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Manifest:
    n_sequences: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    seed: int
    tokenizer_sha256: str

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    sequence_length: int = 2048,
    sequences_per_shard: int = 2048,
    seed: int = 0,
    waves: int = 3,
) -> DataFrame:
    """Tokenize, pack, shuffle and write the documents to a new or empty folder, and return the index.

    Each row's tokens are followed by ``end_id``. Duplicate rows are kept; null and empty texts are skipped. A
    document can span multiple sequences. The last sequence of each stream is padded with ``end_id``, and the padding
    is excluded from ``n_tokens``. The output depends on the rows and the seed, not on the input partitioning.

    Slots are computed directly, without a global sort. Shards are written in ``waves`` batches, and each batch's
    shuffle files are cleaned up before the next, so executor disks never hold all tokens at once.
    """
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError(
            "the sequence length, the shard size and the number of waves must be positive"
        )
    spark = docs.sparkSession
    output = Folder(spark, folder)
    if output.names():
        raise FileExistsError(f"{folder} is not empty")
    (output / "index").create()

    dtype = "<u2" if tokenizer.end_id < 1 << 16 else "<u4"
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        packed_df = stored(
            _pack_documents(docs, tokenizer, sequence_length, dtype, seed),
            "packed-sequences",
        )
        sequences_df, n_sequences = _with_slots(packed_df, seed)
        manifest = Manifest(
            n_sequences,
            sequence_length,
            sequences_per_shard,
            dtype,
            tokenizer.end_id,
            seed,
            tokenizer.digest,
        )
        for shards in np.array_split(np.arange(manifest.n_shards), waves):
            if len(shards):
                _write_shard_batch(
                    sequences_df, range(shards[0], shards[-1] + 1), output, manifest
                )
    output.write_text(_MANIFEST_FILE, json.dumps(asdict(manifest), indent=2))
    return spark.read.schema(_INDEX_SCHEMA).parquet((output / "index").path)


def read_manifest(folder: str) -> Manifest:
    """Read the manifest of a completed output folder, given as an absolute path or URI."""
    fs, root = _open(folder)
    with fs.open_input_stream(f"{root}/{_MANIFEST_FILE}") as stream:
        return Manifest(**json.loads(stream.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order without requiring Spark. Resuming at ``first_slot`` takes a single seek."""
    fs, root = _open(folder)
    manifest = read_manifest(folder)
    first_shard, n_skipped = divmod(
        min(first_slot, manifest.n_sequences), manifest.sequences_per_shard
    )
    for shard in range(first_shard, manifest.n_shards):
        with fs.open_input_file(f"{root}/{_shard_name(shard)}") as file:
            file.seek(n_skipped * manifest.stride if shard == first_shard else 0)
            while tokens := file.read(manifest.stride):
                yield np.frombuffer(tokens, manifest.dtype)


def permute(indices: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Apply a seeded permutation of ``range(size)`` to ``indices`` without a lookup table.

    A Feistel network permutes the range rounded up to a power of four. Out-of-range values are permuted again until
    they are in range, which keeps the mapping bijective (cycle walking; Black and Rogaway, 2002).
    """
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(
        hashlib.shake_128(str(seed).encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for key in round_keys:
            left, right = right, left ^ mix_bits(right + key) & mask
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


def _pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, sequence_length: int, dtype: str, seed: int
) -> DataFrame:
    """Hash-partition the documents into streams and pack each stream into numbered token sequences."""
    texts_df = docs.select(col("doc_id").cast("long"), "text").where("text != ''")
    n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    hashed_df = texts_df.withColumn("draw", xxhash64(lit(seed), "doc_id", "text"))
    stream = pmod("draw", lit(min(math.ceil(n_bytes / _STREAM_BYTES), _MAX_STREAMS)))
    streams_df = hashed_df.withColumn("stream", stream).repartition("stream")
    # Sort duplicates after all first occurrences in the stream, so that identical rows rarely share a sequence.
    copy_no = row_number().over(Window.partitionBy("stream", "draw").orderBy("doc_id"))
    sorted_df = streams_df.withColumn("copy_no", copy_no).sortWithinPartitions(
        "stream", "copy_no", "draw"
    )
    schema = ddl_to_arrow_schema(_PACKED_SCHEMA)

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], _ENCODED_BYTES)
        ):
            yield from zip(
                rows["stream"].to_pylist(),
                rows["doc_id"].to_pylist(),
                tokenizer.encode_all(rows["text"]),
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stream_no, stream_rows in groupby(encode_documents(batches), itemgetter(0)):
            encoded_docs = (row[1:] for row in stream_rows)
            sequences = enumerate(
                _split_into_sequences(
                    encoded_docs, np.full(sequence_length, tokenizer.end_id, dtype)
                )
            )
            yield from _iter_batches(
                (
                    (stream_no, sequence_no, *sequence)
                    for sequence_no, sequence in sequences
                ),
                schema,
            )

    return sorted_df.select("stream", "doc_id", "text").mapInArrow(
        pack_partition, _PACKED_SCHEMA
    )


def _split_into_sequences(
    documents: Iterable[tuple[int, np.ndarray]], template: np.ndarray
) -> Iterator[tuple[int, list, bytes]]:
    """Pack documents into fixed-length sequences, yielding ``(n_tokens, doc_ids, tokens)`` for each.

    ``template`` is prefilled with ``end_id``, so skipping one position after a document terminates it.
    """
    sequence = template.copy()
    n_filled = 0
    doc_ids = []
    for doc_id, tokens in documents:
        offset = 0
        while offset <= len(tokens):
            step = min(len(template) - n_filled, len(tokens) + 1 - offset)
            chunk = tokens[offset : offset + step]
            sequence[n_filled : n_filled + len(chunk)] = chunk
            doc_ids.append(doc_id)
            n_filled, offset = n_filled + step, offset + step
            if n_filled == len(template):
                yield n_filled, doc_ids, sequence.tobytes()
                sequence = template.copy()
                n_filled = 0
                doc_ids = []
    if n_filled:
        yield n_filled, doc_ids, sequence.tobytes()


def _with_slots(packed_df: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Assign each sequence a ``slot``, and return the result with the total sequence count."""
    stream_counts = packed_df.groupBy("stream").count().toArrow()
    stream_sizes = np.bincount(
        stream_counts["stream"].to_numpy(), stream_counts["count"].to_numpy()
    ).astype(np.int64)
    stream_offsets = prefix_sums(stream_sizes)
    n_sequences = int(stream_offsets[-1])

    def compute_slots(streams: pa.Array, sequence_nos: pa.Array) -> pa.Array:
        return pa.array(
            permute(
                stream_offsets[streams.to_numpy()] + sequence_nos.to_numpy(),
                n_sequences,
                seed,
            )
        )

    slot = arrow_udf(compute_slots, "long")("stream", "sequence_no")
    return (
        packed_df.select(
            explode(array(slot)).alias("slot"), "n_tokens", "doc_ids", "tokens"
        ),
        n_sequences,
    )


def _write_shard_batch(
    sequences_df: DataFrame, shards: range, output: Folder, manifest: Manifest
) -> None:
    """Write one contiguous shard range per task. Slots are dense, so the ranges are balanced without sampling."""
    spark = sequences_df.sparkSession
    n_tasks = min(len(shards), get_shuffle_partitions(spark))
    sharded_df = sequences_df.withColumn(
        "shard", expr(f"slot DIV {manifest.sequences_per_shard}")
    )
    batch_df = sharded_df.where(col("shard").between(shards[0], shards[-1]))
    partitioned_df = batch_df.repartitionById(
        n_tasks, expr(f"int((shard - {shards[0]}) * {n_tasks} DIV {len(shards)})")
    )
    write = partial(
        _write_files,
        folder=output.uri(),
        manifest=manifest,
        schema=ddl_to_arrow_schema(_INDEX_SCHEMA),
    )
    partitioned_df.sortWithinPartitions("slot").mapInArrow(
        write, _INDEX_SCHEMA
    ).write.parquet((output / "index").path, "append")


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    manifest: Manifest,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's shard files and yield their index rows.

    Each shard is written to a temporary file and renamed once complete. Task retries write identical bytes.
    """
    fs, root = _open(folder)
    for shard, shard_rows in groupby(_iter_rows(batches), itemgetter("shard")):
        temp_path = f"{root}/.{_shard_name(shard)}.{uuid.uuid4().hex}"
        index_rows = []
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            for row in shard_rows:
                offset, digest = (
                    len(index_rows) * manifest.stride,
                    hashlib.sha256(row["tokens"]).hexdigest(),
                )
                index_rows.append(
                    (
                        row["slot"],
                        shard,
                        offset,
                        row["n_tokens"],
                        row["doc_ids"],
                        digest,
                    )
                )
                file.write(row["tokens"])
        fs.move(temp_path, f"{root}/{_shard_name(shard)}")
        yield from _iter_batches(iter(index_rows), schema)


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def _open(folder: str) -> tuple[FileSystem, str]:
    """Resolve the file system and path. PyArrow requires percent-encoded URIs and uses s3 instead of Hadoop's s3a."""
    return FileSystem.from_uri(
        folder
        if folder.startswith("/")
        else quote(folder.replace("s3a://", "s3://"), ":/@")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for start in range(0, len(batch), 256)
        for row in batch[start : start + 256].to_pylist()
    )


def _iter_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, 256)):
        yield pa.record_batch(list(zip(*chunk)), schema)

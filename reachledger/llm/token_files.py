"""Read and write token shards: concatenated token ids with Elias-Fano encoded document boundaries.

A shard file is little-endian and contains, in order:

- the token ids, 16 bits each, or 32 if the vocabulary requires it;
- the n + 1 document boundaries, Elias-Fano encoded, about 12 bits each for documents of 1,000 tokens;
- the n document ids as offsets from the first id, also Elias-Fano encoded;
- a trailer with the section sizes, the first document id, the token id width and a magic number.
"""

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    regexp_extract,
    sequence,
    spark_partition_id,
    xxhash64,
)

from reachledger.llm.elias_fano import EliasFano
from reachledger.llm.files import atomic_output, open_random_access
from reachledger.llm.tasks import (
    Batches,
    repartition_round_robin,
    select_id_and_text,
    map_batches,
    slice_by_size,
    split_text_batches,
)
from reachledger.llm.tokenizing import encoder_for
from reachledger.llm.words import sizes_to_bounds
from reachledger.sources.filesystem import exists, qualify_path

_TRAILER = struct.Struct("<QQQqB8s")
_MAGIC = b"EFTOKEN1"
_MANIFEST_SCHEMA = "file string, n_docs long, n_tokens long, index_bytes long"

_ENCODE_BATCH_BYTES = 8 << 20
_DOCS_PER_READ = 20_000
_TOKENS_PER_BATCH = 1 << 20


class TokenShard:
    """Random-access reader for an open shard. Only the encoded boundaries and document ids are held in memory."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer_offset = file.size() - _TRAILER.size
        if trailer_offset < 0 or not (
            trailer := file.read_at(_TRAILER.size, trailer_offset)
        ).endswith(_MAGIC):
            raise ValueError("Not a complete token shard")
        token_bytes, boundary_bytes, doc_id_bytes, self._first_doc, self._width, _ = (
            _TRAILER.unpack(trailer)
        )
        self.boundaries = EliasFano.from_bytes(
            file.read_at(boundary_bytes, token_bytes)
        )
        self._doc_ids = EliasFano.from_bytes(
            file.read_at(doc_id_bytes, token_bytes + boundary_bytes)
        )

    def __len__(self) -> int:
        return self._doc_ids.count

    def __getitem__(self, position: int) -> np.ndarray:
        return self.ids(*self.boundaries.select([position, position + 1]).tolist())

    def doc_ids(self, positions: np.ndarray) -> np.ndarray:
        return self._doc_ids.select(positions).view(np.int64) + self._first_doc

    def ids(self, start: int, stop: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at((stop - start) * self._width, start * self._width),
            f"<u{self._width}",
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and write shards to a new folder in ascending ``doc_id`` order.

    Returns the manifest: one row per shard with its ``file``, counts and global token offset ``start``. It is
    written last and acts as the commit marker. ``shards`` defaults to one shard per shuffle partition.

    Null texts are treated as empty and produce only ``end_id``. Rows with a null id are dropped. Rows with
    duplicate ids are all written, ordered by text hash.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token shards")
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    # The input partition id is the last sort key so that large groups of identical rows can span several shards.
    sort_keys = ["doc_id", "version", "origin"]
    texts_df = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    texts_df = texts_df.withColumns(
        {"version": xxhash64("text"), "origin": spark_partition_id()}
    )
    sharded_df = (
        texts_df.repartitionByRange(shards, *sort_keys)
        if shards
        else texts_df.repartitionByRange(*sort_keys)
    )
    write_partition = partial(
        _write_shard,
        folder=qualify_path(spark, folder),
        definition=definition,
        end_id=end_id,
    )
    manifest_df = map_batches(
        sharded_df.sortWithinPartitions(*sort_keys), write_partition, _MANIFEST_SCHEMA
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    manifest_df.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def _write_shard(
    batches: Batches, folder: str, definition: Broadcast, end_id: int
) -> Batches:
    slices = split_text_batches(batches, _ENCODE_BATCH_BYTES)
    if (first_slice := next(slices, None)) is None:
        return
    encoder = encoder_for(definition.value)
    id_width = 2 if max(encoder.greatest_id, end_id) < 1 << 16 else 4
    filename = f"shard-{TaskContext.get().partitionId():07d}.tokens"
    doc_ids, token_counts = [], []
    with atomic_output(f"{folder}/{filename}") as output:
        for batch in chain([first_slice], slices):
            ids, bounds = encoder.encode(batch["text"])
            output.write(
                np.insert(ids.astype(f"<u{id_width}"), bounds[1:], end_id).tobytes()
            )
            doc_ids.append(batch["doc_id"].to_numpy().copy())
            token_counts.append(np.diff(bounds) + 1)
        doc_ids, boundaries = np.concatenate(doc_ids), sizes_to_bounds(
            np.concatenate(token_counts)
        )
        encoded = [
            EliasFano.encode(values.view(np.uint64)).to_bytes()
            for values in (boundaries, doc_ids - doc_ids[0])
        ]
        output.write(b"".join(encoded))
        output.write(
            _TRAILER.pack(
                boundaries[-1] * id_width,
                *map(len, encoded),
                doc_ids[0],
                id_width,
                _MAGIC,
            )
        )
    # Python workers are reused, so release the memory Arrow retains from its hash tables for later tasks.
    pa.default_memory_pool().release_unused()
    entry = {
        "file": filename,
        "n_docs": len(doc_ids),
        "n_tokens": boundaries[-1],
        "index_bytes": len(encoded[0]),
    }
    yield pa.RecordBatch.from_pylist([entry])


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shard manifest of a fully written folder."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global offset ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""
    first_doc = explode(sequence(lit(0), col("n_docs") - 1, lit(_DOCS_PER_READ)))
    shard_index = regexp_extract("file", r"\d+", 0).cast("long")
    splits_df = read_manifest(spark, folder).select(
        "file", "start", first_doc.alias("first_doc")
    )
    splits_df = repartition_round_robin(
        splits_df, shard_index + expr(f"first_doc div {_DOCS_PER_READ}")
    )
    read_partition = partial(_read_shards, folder=qualify_path(spark, folder))
    return map_batches(
        splits_df, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_shards(batches: Batches, folder: str) -> Batches:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_random_access(f"{folder}/{split['file']}") as file:
            yield from _iter_document_batches(
                TokenShard(file), split["first_doc"], split["start"]
            )


def _iter_document_batches(
    shard: TokenShard, first_doc: int, shard_start: int
) -> Iterator[pa.RecordBatch]:
    positions = np.arange(first_doc, min(first_doc + _DOCS_PER_READ, len(shard)) + 1)
    boundaries = shard.boundaries.select(positions).view(np.int64)
    for doc_slice in slice_by_size(np.diff(boundaries), _TOKENS_PER_BATCH):
        bounds = boundaries[doc_slice.start : doc_slice.stop + 1]
        ids = shard.ids(int(bounds[0]), int(bounds[-1])).astype("<u4")
        offsets = (4 * (bounds - bounds[0])).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids(positions[doc_slice]),
                "start": shard_start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": pa.Array.from_buffers(
                    pa.binary(),
                    len(bounds) - 1,
                    [None, *map(pa.py_buffer, (offsets, ids))],
                ),
            }
        )

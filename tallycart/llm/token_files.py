"""Store a corpus as binary files of token ids, with random access by token position.

A directory contains the files ``shards/<task>/<name>.dac`` and a Parquet table ``manifest``, which
lists each shard's ``file``, ``n_documents``, ``n_tokens`` and ``start`` (its global token offset).
A shard consists of the 8 magic bytes ``TOKDAC01``, the section count and section sizes (uint64),
and then the sections, each padded to 8 bytes: document ids (int64), null id flags (uint8), document
end offsets (int64), and the token ids as described in ``addressable_codes``. All values are
little-endian.

Each task attempt writes to unique file names, and the manifest lists only files from attempts that
Spark accepted. Executor loss therefore leaves orphaned files at worst, and a directory with a
committed manifest is complete.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, expr, spark_partition_id, xxhash64

from tallycart.llm.addressable_codes import DirectlyAddressableCodes, encode
from tallycart.llm.tables import adaptive_join, sanitize_text
from tallycart.llm.texts import cuts
from tallycart.llm.tokenizing import (
    Vocabulary,
    encode_documents,
    estimate_encoding_tasks,
)
from tallycart.operators.sizes import shuffle_partitions
from tallycart.sources.files import absolute, exists
from tallycart.sources.scratch import materialize

MAGIC = b"TOKDAC01"

_TOKENS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, output_dir: str, shard_tokens: int = 2**23
) -> None:
    """Tokenize each document, append the end id, and write the ids in ascending ``doc_id`` order.

    ``output_dir`` must be on storage that all executors share and PyArrow can open, and must not
    already contain a manifest. A shard ends with the document that brings it to at least
    ``shard_tokens`` tokens.

    Null or empty text produces only the end id. Every row is written: null ids come first, and rows
    with duplicate ids have a deterministic order. Other columns are ignored, and empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    output_dir = absolute(spark, output_dir)
    if exists(spark, f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} already holds token files")

    def write_shards(batches):
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for doc_ids, end_offsets, token_ids in _iter_shards(
            encode_documents(batches, vocabulary), shard_tokens
        ):
            shard_file = f"shards/{partition_id:05d}/{uuid4().hex}.dac"
            is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
            doc_sections = [
                doc_ids.fill_null(0).to_numpy().astype("<i8"),
                is_null,
                end_offsets.astype("<i8"),
            ]
            _write_sections(
                f"{output_dir}/{shard_file}", [*doc_sections, *encode(token_ids)]
            )
            stats = {
                "n_documents": len(end_offsets),
                "n_tokens": len(token_ids),
                "earlier": token_offset,
            }
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "file": shard_file, **stats}]
            )
            token_offset += len(token_ids)

    # Including the source partition id lets a run of duplicate rows be split across tasks.
    sort_keys = ["doc_id", xxhash64("text"), "source"]
    shards = materialize(
        docs.select(
            col("doc_id").cast("long"),
            sanitize_text().alias("text"),
            spark_partition_id().alias("source"),
        )
        .repartitionByRange(estimate_encoding_tasks(docs), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_shards,
            "task long, file string, n_documents long, n_tokens long, earlier long",
        )
    )
    # This unpartitioned window processes only one row per task.
    task_offsets = (
        shards.groupBy("task")
        .agg(F.sum("n_tokens").alias("size"))
        .select(
            "task",
            (F.sum("size").over(Window.orderBy("task")) - col("size")).alias("first"),
        )
    )
    shards.join(task_offsets, "task").select(
        "file",
        "n_documents",
        "n_tokens",
        (col("first") + col("earlier")).alias("start"),
    ).write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""
    input_dir = absolute(spark, input_dir)

    def read_shards(batches):
        for shard in (row for batch in batches for row in batch.to_pylist()):
            doc_ids, doc_offsets, codes = _open_shard(f"{input_dir}/{shard['file']}")
            token_ids = codes.all()
            lengths = np.diff(doc_offsets)
            for start, stop in cuts(lengths, _TOKENS_PER_BATCH):
                byte_offsets = (
                    4 * (doc_offsets[start : stop + 1] - doc_offsets[start])
                ).astype(np.int32)
                buffers = map(
                    pa.py_buffer,
                    (byte_offsets, token_ids[doc_offsets[start] : doc_offsets[stop]]),
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:stop],
                        "start": shard["start"] + doc_offsets[start:stop],
                        "n_tokens": lengths[start:stop],
                        "ids": pa.Array.from_buffers(
                            pa.binary(), stop - start, [None, *buffers]
                        ),
                    }
                )

    return (
        spark.read.parquet(f"{input_dir}/manifest")
        .repartitionByRange(shuffle_partitions(spark), "start")
        .mapInArrow(read_shards, "doc_id long, start long, n_tokens long, ids binary")
    )


def read_tokens_at(positions: DataFrame, input_dir: str) -> DataFrame:
    """Return ``position`` and ``token_id`` for each row whose ``position`` is within the corpus.

    Only the requested tokens are decoded. Rows with a null or out-of-range position are dropped.
    """
    spark = positions.sparkSession
    input_dir = absolute(spark, input_dir)

    def look_up_tokens(batches):
        for batch in batches:
            for shard_file in batch["file"].unique().to_pylist():
                shard_rows = batch.filter(pc.equal(batch["file"], shard_file))
                *_, codes = _open_shard(f"{input_dir}/{shard_file}")
                token_ids = codes.at(
                    pc.subtract(shard_rows["position"], shard_rows["start"]).to_numpy()
                )
                yield pa.record_batch(
                    {
                        "position": shard_rows["position"],
                        "token_id": token_ids.astype(int),
                    }
                )

    # Bin positions by the mean shard size to turn the shard range lookup into an equi-join.
    manifest = spark.read.parquet(f"{input_dir}/manifest")
    bin_size = manifest.agg(ceil(avg("n_tokens"))).first()[0] or 1
    shard_bins = expr(
        f"explode(sequence(start div {bin_size}, (start + n_tokens - 1) div {bin_size}))"
    )
    requested = positions.select(col("position").cast("long"))
    requested = requested.withColumn("stretch", expr(f"position div {bin_size}"))
    return (
        adaptive_join(requested, manifest.withColumn("stretch", shard_bins), "stretch")
        .filter("position >= start AND position < start + n_tokens")
        .select("position", "file", "start")
        .repartitionByRange("position", spark_partition_id())
        .sortWithinPartitions("position")
        .mapInArrow(look_up_tokens, "position long, token_id long")
    )


def _iter_shards(
    documents: Iterable[tuple[int | None, np.ndarray]], shard_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, document end offsets and token ids of each shard."""
    documents = iter(documents)
    while True:
        doc_ids, end_offsets, buffer = [], [], bytearray()
        for doc_id, token_ids in documents:
            buffer += token_ids.data
            doc_ids.append(doc_id)
            end_offsets.append(len(buffer) // 4)
            if end_offsets[-1] >= shard_tokens:
                break
        if not end_offsets:
            return
        yield pa.array(doc_ids, pa.int64()), np.array(end_offsets), np.frombuffer(
            buffer, "<u4"
        )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and path. Local files are memory-mapped."""
    filesystem, fs_path = fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    )
    return (
        fs.LocalFileSystem(use_mmap=True)
        if filesystem.type_name == "local"
        else filesystem
    ), fs_path


def _write_sections(path: str, sections: Sequence[np.ndarray]) -> None:
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    sizes = [section.nbytes for section in sections]
    with filesystem.open_output_stream(fs_path) as stream:
        stream.write(MAGIC + np.array([len(sizes), *sizes], "<u8").tobytes())
        for section in sections:
            stream.write(section.tobytes() + bytes(-section.nbytes % 8))


def _open_shard(path: str) -> tuple[pa.Array, np.ndarray, DirectlyAddressableCodes]:
    """Return a shard's document ids, document offsets (starting at 0) and encoded token ids."""
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as stream:
        buffer = stream.read_buffer()
    if buffer[:8].to_pybytes() != MAGIC:
        raise ValueError(f"{path} is not a token file")
    num_sections = int(np.frombuffer(buffer, "<u8", 1, offset=8)[0])
    sections, offset = [], 16 + 8 * num_sections
    for size in np.frombuffer(buffer, "<u8", num_sections, offset=16).tolist():
        sections.append(buffer.slice(offset, size))
        offset += size + -size % 8
    doc_ids, is_null, end_offsets = map(
        np.frombuffer, sections[:3], ("<i8", bool, "<i8")
    )
    return (
        pa.array(doc_ids, mask=is_null),
        np.insert(end_offsets, 0, 0),
        DirectlyAddressableCodes(sections[3:]),
    )

"""Binary storage for a tokenized corpus, with random access to any token.

A folder holds one ``.dac`` file per range of documents. Each file is a sequence of *segments* of
bounded size, and a Parquet ``manifest`` records their offsets in the file and in the corpus.
Only segments in the manifest are read. Each task attempt writes to a unique file name and the
manifest is written last, so a lost executor can leave orphaned files but never a corrupt corpus.

Segments are little-endian. The header holds ``TOKDAC01``, the number of sections and each
section's size in bytes, all as 8-byte fields. The sections follow, each padded to a multiple of
8 bytes: the document ids (int64), their null mask (uint8), the document offsets into the
segment's tokens (int64), and the sections defined by :mod:`firmpanel.llm.dac`.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmpanel.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    mark_run_starts,
    split_batches,
)
from firmpanel.llm.dac import DirectCodes
from firmpanel.llm.tables import (
    doc_id,
    cache_per_worker,
    text_or_empty,
    with_exclusive_prefix_sum,
)
from firmpanel.llm.tokenizing import BatchEncoder
from firmpanel.session import get_shuffle_partitions
from firmpanel.sources.files import resolve_filesystem
from firmpanel.sources.paths import join_path, exists, qualify_path
from firmpanel.sources.scratch import materialize
from firmpanel.sources.sinks import write_new_table

_MAGIC = b"TOKDAC01"
_MANIFEST_NAME = "manifest"
_TEXT_BYTES_PER_CALL = 3 << 19
# Positions are matched to segments with an equi-join on chunks of this many tokens.
_READ_CHUNK_TOKENS = 1 << 22
_MANIFEST_SCHEMA = "file string, offset long, n_bytes long, first_doc_id long, n_docs long, n_tokens long"

# Document ids, their concatenated token ids, and the token count of each document.
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Segment:
    """A run of whole documents, where document ``i`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: DirectCodes

    @classmethod
    def open(cls, folder_uri: str, entry: dict) -> "Segment":
        """Open a manifest entry's segment without decoding it. Local files are memory-mapped."""
        filesystem, path = resolve_filesystem(join_path(folder_uri, entry["file"]))
        is_local = isinstance(filesystem, LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as stream:
            stream.seek(entry["offset"])
            content = np.frombuffer(stream.read_buffer(entry["n_bytes"]), np.uint8)
        if len(content) < entry["n_bytes"] or content[:8].tobytes() != _MAGIC:
            raise ValueError(f"{path} has no whole segment at byte {entry['offset']}")
        header_end = 16 + 8 * content[8:16].view("<i8")[0]
        sizes = content[16:header_end].view("<i8")
        starts = header_end + lengths_to_offsets(sizes + -sizes % 8)
        ids, is_null, doc_offsets, *code_sections = (
            content[start : start + size] for start, size in zip(starts, sizes)
        )
        doc_ids = pa.array(ids.view("<i8"), mask=is_null.view(bool))
        return cls(
            doc_ids, doc_offsets.view("<i8"), DirectCodes.from_sections(code_sections)
        )

    def to_bytes(self) -> bytes:
        sections = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.bounds.astype("<i8"),
            *self.tokens.sections(),
        ]
        header = np.array(
            [len(sections), *(section.nbytes for section in sections)], "<i8"
        )
        padded = (
            section.tobytes() + bytes(-section.nbytes % 8) for section in sections
        )
        return b"".join([_MAGIC, header.tobytes(), *padded])


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    segment_tokens: int = 2 << 20,
) -> DataFrame:
    """Tokenize every text, append ``eos_id``, and write the ids in ascending ``doc_id`` order.

    A null or empty text is stored as ``eos_id`` alone. Null ids sort last, rows that share an id
    are ordered by a hash of their text, and duplicate rows are preserved. A document is never
    split, so a segment may exceed ``segment_tokens``. Other columns are ignored.

    ``folder`` must not already contain a corpus. Returns the manifest, which is empty for empty
    input: each segment's ``file``, ``offset``, ``n_bytes``, ``first_doc_id``, ``n_docs``,
    ``n_tokens`` and ``start`` position in the corpus.
    """
    spark = docs_df.sparkSession
    root = qualify_path(spark, folder)
    if exists(spark, join_path(root, _MANIFEST_NAME)):
        raise FileExistsError(f"{folder} already holds token files")
    get_encoder = cache_per_worker(
        spark, Path(tokenizer_file).read_text("utf-8"), BatchEncoder
    )

    def encode_batch(batch: pa.RecordBatch) -> _EncodedBatch:
        token_ids, offsets = get_encoder().encode(batch["text"])
        return (
            batch["doc_id"],
            np.insert(token_ids, offsets[1:], eos_id),
            np.diff(offsets) + 1,
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = map(
            encode_batch,
            split_batches(batches, min(_TEXT_BYTES_PER_CALL, segment_tokens)),
        )
        file_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}.dac"
        return _write_segment_file(
            _build_segments(encoded_batches, segment_tokens), root, file_name
        )

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    segments_df = materialize(
        docs_df.select(doc_id(), text_or_empty())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    manifest_df = with_exclusive_prefix_sum(
        segments_df, "start", F.col("n_tokens"), ["file", "offset"]
    )
    return write_new_table(manifest_df, join_path(root, _MANIFEST_NAME))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` position in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, including the EOS id.
    """
    root = qualify_path(spark, folder)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            segment = Segment.open(root, entry)
            yield pa.record_batch(
                {
                    "doc_id": segment.doc_ids,
                    "start": entry["start"] + segment.bounds[:-1],
                    "n_tokens": np.diff(segment.bounds),
                    "ids": to_binary_array(segment.tokens.decode(), segment.bounds),
                }
            )

    manifest_df = spark.read.parquet(join_path(root, _MANIFEST_NAME))
    return manifest_df.repartitionByRange(
        get_shuffle_partitions(spark), "start"
    ).mapInArrow(read_segments, "doc_id long, start long, n_tokens long, ids binary")


def lookup_tokens(positions_df: DataFrame, folder: str) -> DataFrame:
    """Return the ``token_id`` at each corpus ``position``, decoding only the requested tokens.

    Null and out-of-range positions are dropped.
    """
    root = qualify_path(positions_df.sparkSession, folder)

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_starts = np.flatnonzero(mark_run_starts(batch["start"].to_numpy()))
            for run_start, run_end in zip(run_starts, [*run_starts[1:], len(batch)]):
                entry = batch.slice(run_start, 1).to_pylist()[0]
                positions = batch["position"][run_start:run_end]
                token_ids = Segment.open(root, entry).tokens[
                    positions.to_numpy() - entry["start"]
                ]
                yield pa.record_batch(
                    {"position": positions, "token_id": token_ids.astype(np.int64)}
                )

    chunk_ids = F.sequence(
        F.floor(F.col("start") / _READ_CHUNK_TOKENS),
        F.floor((F.col("start") + F.col("n_tokens") - 1) / _READ_CHUNK_TOKENS),
    )
    manifest_df = positions_df.sparkSession.read.parquet(
        join_path(root, _MANIFEST_NAME)
    )
    position = F.col("position").cast("long")
    return (
        positions_df.select(
            position, F.floor(position / _READ_CHUNK_TOKENS).alias("stretch")
        )
        .join(manifest_df.withColumn("stretch", F.explode(chunk_ids)), "stretch")
        .filter((position - F.col("start")).between(0, F.col("n_tokens") - 1))
        .select("position", "start", "file", "offset", "n_bytes")
        .hint("rebalance", "start")
        .sortWithinPartitions("start")
        .mapInArrow(lookup_partition, "position long, token_id long")
    )


def _build_segments(
    encoded_batches: Iterable[_EncodedBatch], target_tokens: int
) -> Iterator[Segment]:
    buffer: list[_EncodedBatch] = []

    def flush_buffer() -> Segment:
        doc_ids, token_ids, lengths = zip(*buffer)
        buffer.clear()
        codes = DirectCodes.encode(np.concatenate(token_ids))
        return Segment(
            pa.concat_arrays(doc_ids),
            lengths_to_offsets(np.concatenate(lengths)),
            codes,
        )

    for batch in encoded_batches:
        buffer.append(batch)
        if sum(len(token_ids) for _, token_ids, _ in buffer) >= target_tokens:
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def _write_segment_file(
    segments: Iterator[Segment], root: str, file_name: str
) -> Iterator[pa.RecordBatch]:
    """Write the segments, if any, to one file and yield a manifest row for each."""
    if (first_segment := next(segments, None)) is None:
        return
    filesystem, folder = resolve_filesystem(root)
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(join_path(folder, file_name)) as stream:
        for segment in chain([first_segment], segments):
            offset = stream.tell()
            n_bytes = stream.write(segment.to_bytes())
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "offset": [offset],
                    "n_bytes": [n_bytes],
                    "first_doc_id": segment.doc_ids[:1],
                    "n_docs": [len(segment.doc_ids)],
                    "n_tokens": [len(segment.tokens)],
                }
            )

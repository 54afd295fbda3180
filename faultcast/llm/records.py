"""Store token ids as length-delimited record files, with offset indexes for shuffled reads.

All numbers are little-endian. A shard is a pair of files::

    part-N.records   per document:  u64 length | u32 masked CRC-32 of the length
                                    | payload | u32 masked CRC-32 of the payload
                     payload:       i64 doc_id | u8 has_id flag | u8 bytes per token id | token ids
    part-N.index     per document:  u64 record byte offset | u64 token offset within the shard

Shards and their records are in ascending ``doc_id`` order. The Parquet table ``manifest`` lists the
shards. Executors open the files through PyArrow, so the folder must be on a file system that both
Spark and PyArrow can access.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from faultcast.functions.draws import random_int64
from faultcast.llm.arrays import (
    from_byte_buffers,
    iter_bounded_slices,
    lengths_to_offsets,
    to_byte_buffers,
)
from faultcast.llm.columns import valid_text
from faultcast.llm.word_cache import (
    TOKEN_IDS_TYPE,
    WordCache,
    is_safe_split,
    cache_per_worker,
    read_vocabulary,
)
from faultcast.operators.blocks import array_column, map_batches
from faultcast.operators.ordered import SortedGroups
from faultcast.runtime import materialize, get_shuffle_partitions
from faultcast.sources.storage import Folder

TOKENIZER_FILE = "byte_bpe_50k.json"

_LENGTH_FORMAT = "<Q"
_CHECKSUM_FORMAT = "<I"
_DOCUMENT_HEADER_FORMAT = "<q?B"
_INDEX_ENTRY_FORMAT = "<QQ"
_MASK_DELTA = 0xA282EAD8
_RECORDS_PER_BATCH = 256
_WORDS_PER_RUN = 128

# Token ids take about as many bytes as their text; framing and the index entry add this overhead.
_RECORD_OVERHEAD_BYTES = 48
_ENCODE_BATCH_BYTES = 2**22
_SEQUENCE_SCHEMA = "doc_id long, start long, token_ids array<int>, ids_crc32 long"


class CorruptRecordError(ValueError):
    """Raised when a record or index is truncated, or a record fails checksum verification."""


@dataclass(frozen=True)
class RecordFiles:
    """A folder of record shards: one per task, or more if they would exceed ``shard_bytes``."""

    folder: Folder
    shard_bytes: int = 2**27

    def write(
        self, docs: DataFrame, end_id: int, tokenizer_file: str = TOKENIZER_FILE
    ) -> DataFrame:
        """Tokenize each text, append ``end_id``, write one record per row and return the manifest.

        ``tokenizer_file`` is a Hugging Face ``tokenizers`` file; no special tokens are added. A
        null or empty text encodes to just ``end_id``. Null ids sort first, and ties are broken by
        text. Each task attempt writes uniquely named files and the manifest lists only those of
        successful attempts, so retries are safe. The folder is published atomically.
        """
        spark = docs.sparkSession
        get_encoder = cache_per_worker(
            spark, read_vocabulary(tokenizer_file), _build_hf_encoder
        )
        texts = docs.select("doc_id", valid_text().alias("text"))
        n_bytes = (
            texts.agg(F.sum(F.octet_length("text") + _RECORD_OVERHEAD_BYTES)).first()[0]
            or 0
        )
        n_shards = max(get_shuffle_partitions(spark), -(-n_bytes // self.shard_bytes))
        partitioned = texts.repartitionByRange(n_shards, "doc_id")
        sorted_texts = partitioned.sortWithinPartitions("doc_id", "text")
        with self.folder.publishing() as staging_dir:
            uri = staging_dir.uri()
            shards = map_batches(
                sorted_texts.withColumn("shard", F.spark_partition_id()),
                lambda batches: _write_shard(batches, uri, get_encoder, end_id),
                "shard int, name string, n_records long, n_tokens long, n_bytes long",
            )
            sorted_shards = SortedGroups.of(materialize(shards), [], "shard")
            cumulative = sorted_shards.with_running_sums(end=F.col("n_tokens")).rows
            manifest = cumulative.selectExpr(*shards.columns, "end - n_tokens as start")
            (staging_dir / "manifest").write(manifest)
        return self.manifest()

    def manifest(self) -> DataFrame:
        """Return one row per shard: its number, name, sizes and global token offset (``start``)."""
        return (self.folder / "manifest").read()

    def index(self) -> DataFrame:
        """Return each record's shard ``name``, byte ``offset`` and token offset (``start``)."""
        uri = self.folder.uri()

        def read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, folder = _resolve_filesystem(uri)
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                with fs.open_input_stream(f"{folder}/{shard['name']}.index") as stream:
                    offset, token_offset = (
                        np.frombuffer(stream.read(), "<i8").reshape(-1, 2).T
                    )
                if len(offset) != shard["n_records"]:
                    raise CorruptRecordError(
                        f"The index of {shard['name']} is cut short"
                    )
                name = pa.repeat(shard["name"], len(offset))
                start = token_offset + shard["start"]
                yield pa.record_batch({"name": name, "offset": offset, "start": start})

        shards = self.manifest().repartitionById(
            get_shuffle_partitions(self.folder.spark), "shard"
        )
        return map_batches(shards, read_indexes, "name string, offset long, start long")

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the records for the given :meth:`index` rows, in order, or all records by default.

        Returns ``doc_id``, ``start`` (the global token offset), ``token_ids`` and ``ids_crc32``
        (the CRC-32 of the ids as 32-bit integers). A corrupt record fails the job.
        """
        uri = self.folder.uri()

        def read_sequences(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records = _read_records(
                uri, chain.from_iterable(b.to_pylist() for b in batches)
            )
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk)

        return map_batches(
            self.index() if entries is None else entries,
            read_sequences,
            _SEQUENCE_SCHEMA,
        )

    def read_shuffled(self, seed: int) -> DataFrame:
        """Read all records in a random order determined by ``seed``. Only the index is shuffled."""
        return self.read(self.index().orderBy(random_int64(seed, "epoch", "start")))


def frame_record(payload: bytes) -> bytes:
    """Frame ``payload`` with a length prefix and checksums."""
    length = struct.pack(_LENGTH_FORMAT, len(payload))
    return b"".join(
        (length, _masked_checksum(length), payload, _masked_checksum(payload))
    )


def read_payload(file: pa.NativeFile, offset: int) -> bytes:
    """Read the payload of the record at ``offset``, verifying the length before using it."""

    def read_verified(n_bytes: int, position: int) -> bytes:
        data = file.read_at(n_bytes + struct.calcsize(_CHECKSUM_FORMAT), position)
        if data[n_bytes:] != _masked_checksum(data[:n_bytes]):
            raise CorruptRecordError(f"The record at offset {offset} is damaged")
        return data[:n_bytes]

    (length,) = struct.unpack(
        _LENGTH_FORMAT, read_verified(struct.calcsize(_LENGTH_FORMAT), offset)
    )
    return read_verified(
        length,
        offset + struct.calcsize(_LENGTH_FORMAT) + struct.calcsize(_CHECKSUM_FORMAT),
    )


def _masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32 rotated and offset, since a CRC over embedded raw CRCs is a weak check."""
    checksum = zlib.crc32(data)
    return struct.pack(
        _CHECKSUM_FORMAT, ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF
    )


def _serialize_document(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max() < 2**16 else 4
    header = struct.pack(
        _DOCUMENT_HEADER_FORMAT, doc_id or 0, doc_id is not None, width
    )
    return header + ids.astype(f"<u{width}").tobytes()


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    get_encoder: Callable[[], Callable],
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    chunks = (
        b[rows]
        for b in batches
        for rows in iter_bounded_slices(b["text"], _ENCODE_BATCH_BYTES)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, folder = _resolve_filesystem(uri)
    fs.create_dir(folder)
    shard = first_chunk["shard"][0].as_py()
    name = f"part-{shard:06d}-{uuid.uuid4().hex}"
    n_records = n_tokens = n_bytes = 0
    with (
        fs.open_output_stream(
            f"{folder}/{name}.records", buffer_size=2**20
        ) as records_file,
        fs.open_output_stream(
            f"{folder}/{name}.index", buffer_size=2**16
        ) as index_file,
    ):
        for chunk in chain([first_chunk], chunks):
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), get_encoder()(chunk["text"])
            ):
                index_file.write(struct.pack(_INDEX_ENTRY_FORMAT, n_bytes, n_tokens))
                sequence = np.append(ids.values.to_numpy(), end_id)
                n_bytes += records_file.write(
                    frame_record(_serialize_document(doc_id, sequence))
                )
                n_tokens += len(sequence)
                n_records += 1
    stats = {"n_records": n_records, "n_tokens": n_tokens, "n_bytes": n_bytes}
    yield pa.RecordBatch.from_pylist([{"shard": shard, "name": name} | stats])


def _read_records(uri: str, entries: Iterable[dict]) -> Iterator[dict]:
    fs, folder = _resolve_filesystem(uri)
    for name, shard_entries in groupby(entries, lambda entry: entry["name"]):
        with fs.open_input_file(f"{folder}/{name}.records") as file:
            for entry in shard_entries:
                payload = read_payload(file, entry["offset"])
                doc_id, has_id, width = struct.unpack_from(
                    _DOCUMENT_HEADER_FORMAT, payload
                )
                ids = np.frombuffer(
                    payload[struct.calcsize(_DOCUMENT_HEADER_FORMAT) :], f"<u{width}"
                )
                ids = ids.astype("<i4")
                yield {
                    "doc_id": doc_id if has_id else None,
                    "start": entry["start"],
                    "token_ids": ids,
                    "ids_crc32": zlib.crc32(ids),
                }


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def _build_hf_encoder(tokenizer_file: bytes) -> Callable[[pa.Array], pa.ListArray]:
    """Build a Hugging Face text encoder, using a word cache when that yields the same token ids."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if not _supports_safe_splits(json.loads(tokenizer_file)):
        return lambda texts: pa.array(encode(texts.to_pylist()), TOKEN_IDS_TYPE)

    # A byte-level vocabulary represents each byte as one character.
    token_lengths = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int32)
    for token, token_id in tokenizer.get_vocab().items():
        token_lengths[token_id] = len(token)

    def encode_words(words: pa.Array) -> pa.ListArray:
        """Encode words in runs, which halves tokenizer time, then split the ids by byte length."""
        data, offsets = to_byte_buffers(words)
        is_run_boundary = ~is_safe_split(data)[offsets]
        is_run_boundary[::_WORDS_PER_RUN] = True
        run_ids = encode(
            from_byte_buffers(data, offsets[is_run_boundary])
            .cast(pa.string())
            .to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(run_ids), np.int32)
        return array_column(
            ids,
            np.diff(np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)),
        )

    return WordCache(encode_words).encode_texts


def _supports_safe_splits(config: dict) -> bool:
    """Return whether the tokenizer preserves every byte and no token crosses a safe split point."""
    byte_level_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    crosses_split = (
        is_safe_split(np.frombuffer(f" {token['content']}a".encode(), np.uint8)).any()
        or not token["content"].isascii()
        or any(token[flag] for flag in ("lstrip", "rstrip", "single_word"))
        for token in config["added_tokens"]
    )
    is_byte_level = byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
    model = config["model"]
    affixes = model.get("continuing_subword_prefix"), model.get("end_of_word_suffix")
    covers_all_bytes = model["type"] == "BPE" and model["vocab"].keys() >= set(
        ByteLevel.alphabet()
    )
    return (
        is_byte_level
        and covers_all_bytes
        and not any([config["normalizer"], *affixes, *crosses_split])
    )

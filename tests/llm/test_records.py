"""Test the binary layout, read/write round trip and checksums of record files."""

import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from faultcast.llm import queries
from faultcast.llm.records import (
    TOKENIZER_FILE,
    CorruptRecordError,
    RecordFiles,
    frame_record,
    read_payload,
)
from faultcast.llm.word_cache import read_vocabulary
from faultcast.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collected,
    documents,
    generate_text,
    with_conflicting_columns,
)


def expected_records(rows, tokenizer_file=TOKENIZER_FILE, end_id=2):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(tokenizer_file))
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False) for _, text in rows
    )
    sequences = [[*encoding.ids, end_id] for encoding in encoded]
    return [
        (doc_id, start, ids, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, _), ids, start in zip(
            rows, sequences, accumulate(map(len, sequences), initial=0)
        )
    ]


def test_framed_record_has_documented_layout():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    length = b"\x03" + bytes(7)
    assert frame_record(b"abc") == length + masked_crc(length) + b"abc" + masked_crc(
        b"abc"
    )


def test_detects_corruption_or_truncation_at_every_offset():
    record = frame_record(b"payload")
    assert read_payload(pa.BufferReader(b"..." + record), 3) == b"payload"
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 4]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                read_payload(pa.BufferReader(corrupted), 0)


@pytest.mark.parametrize(
    "tokenizer_file, end_id", [(TOKENIZER_FILE, 2), ("word_bpe_49k.json", 70_000)]
)
def test_edge_case_rows_round_trip_in_order_or_shuffled(
    spark, output, tokenizer_file, end_id
):
    texts = [*EDGE_CASE_TEXTS, "a  <|endoftext|> b", generate_text(1, 20_000)]
    rows = [
        (None, "nameless"),
        (-(2**63), "a"),
        (-5, "a"),
        (-5, "a"),
        (-5, "b"),
        *enumerate(texts),
    ]
    ids, texts = zip(*reversed(rows))
    files = RecordFiles(output / "with space")
    manifest = files.write(
        with_conflicting_columns(documents(spark, texts, ids)), end_id, tokenizer_file
    )
    Path(files.folder.path, "part-000000-lost-attempt.records").write_bytes(b"cut sho")

    expected = expected_records(rows, tokenizer_file, end_id)
    assert manifest.count() > 1
    assert sorted(files.read().collect(), key=lambda row: row.start) == expected
    shuffled = files.read_shuffled(seed=1).collect()
    assert shuffled != sorted(shuffled, key=lambda row: row.start) == expected
    with pytest.raises(FileExistsError):
        files.write(documents(spark, ["other"]), end_id)


def test_shard_count_scales_with_data_size(spark, output):
    files = RecordFiles(output, shard_bytes=10_000)
    manifest = files.write(
        documents(spark, [generate_text(n, 100) for n in range(300)]), 2
    ).collect()
    assert len(manifest) > 15 and max(shard.n_bytes for shard in manifest) < 20_000
    assert sorted(row.doc_id for row in files.read().collect()) == list(range(300))


def test_empty_input(spark, output):
    RecordFiles(output).write(documents(spark, []), end_id=2)
    assert RecordFiles(output).read().collect() == []


def test_job_returns_metadata_of_written_records(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = collected(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    expected = [
        (doc_id, start, len(ids), crc)
        for doc_id, start, ids, crc in expected_records(rows)
    ]
    assert collected(queries.token_records(spark, data_dir)) == expected

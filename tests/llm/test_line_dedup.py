"""Test content-defined line chunking and compare chunk deduplication with a sequential reference."""

import pytest
from xxhash import xxh3_64_intdigest

from faultcast.llm import line_dedup
from faultcast.llm.line_dedup import LineChunker, remove_duplicate_chunks
from faultcast.llm.spans import find_spans
from faultcast.runtime import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collected,
    documents,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(0, 360)


def split_into_chunks(text):
    data = text.encode()
    return [
        data[start : start + length] for start, length, _ in LineChunker().chunks(data)
    ]


def reference_chunks(lines):
    """Return each chunk's line range, hashing every pair of consecutive non-blank lines from scratch."""
    nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
    hashes = [0, *(xxh3_64_intdigest(lines[i]) for i in nonblank_indices)]
    chunks, start, n_nonblank = [], 0, 0
    for i, prev_hash, line_hash in zip(nonblank_indices, hashes, hashes[1:]):
        n_nonblank += 1
        is_even = (prev_hash * 0x9E3779B97F4A7C15 + line_hash) % (2**61 - 1) % 2 == 0
        if (
            n_nonblank == 16
            or n_nonblank > 1
            and (is_even or i == nonblank_indices[-1])
        ):
            chunks.append(range(start, i + 1))
            start, n_nonblank = i + 1, 0
    return chunks + [
        range(last[0], nonblank_indices[-1] + 1) for last in chunks[-1:] if n_nonblank
    ]


def reference_line_dedup(texts):
    seen = set()
    for text in texts:
        lines, dropped = (text or "").encode().split(b"\n"), set()
        for chunk in reference_chunks(lines):
            content = tuple(lines[i] for i in chunk)
            dropped.update(chunk if content in seen else [])
            seen.add(content)
        lines_with_endings = [line + b"\n" for line in lines[:-1]] + lines[-1:]
        retained_lines = (
            line for i, line in enumerate(lines_with_endings) if i not in dropped
        )
        yield text and b"".join(retained_lines).decode()


def test_chunks_cover_text_and_span_multiple_lines():
    chunks = split_into_chunks(PASSAGE)
    assert list(
        dict.fromkeys(b"\n".join(chunks).decode().split("\n"))
    ) == PASSAGE.split("\n")
    assert all(b"\n" in chunk for chunk in chunks)
    assert split_into_chunks("a single line\n\n \n") == []


def test_chunk_boundaries_are_shift_resistant():
    for n_lines in range(1, 9):
        shifted = set(
            split_into_chunks(generate_text(n_lines, 9 * n_lines) + "\n" + PASSAGE)
        )
        assert len(set(split_into_chunks(PASSAGE)) - shifted) <= 3


@pytest.mark.parametrize("colliding", [False, True])
def test_keeps_only_first_occurrence_of_each_chunk(spark, monkeypatch, colliding):
    if colliding:

        def find_spans_with_collisions(*args):
            chunks = find_spans(*args)
            return chunks.withColumn("fingerprint", chunks.fingerprint % 2)

        monkeypatch.setattr(line_dedup, "find_spans", find_spans_with_collisions)
    texts = [
        f"{generate_text(n, 9 * n)}\né{PASSAGE}\n{generate_text(n + 50, 20)}"
        for n in range(1, 9)
    ]
    texts += [
        texts[2],
        "again\n\n" * 90,
        generate_text(77, 100_000),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = collected(
        remove_duplicate_chunks(with_conflicting_columns(documents(spark, texts)))
    )
    assert [row.text for row in rows] == list(reference_line_dedup(texts))
    assert (rows[0].text, rows[8].text, rows[10].n_removed) == (texts[0], "", 0)
    assert all(row.n_removed > len(PASSAGE) / 2 for row in rows[1:8])
    assert rows[8].n_removed == len(texts[8].encode())


def test_removes_all_duplicates_of_short_texts(spark):
    texts = [
        generate_text(100 * n + seed, 9 * n) for n in range(2, 8) for seed in range(100)
    ]
    rows = collected(remove_duplicate_chunks(documents(spark, texts * 2)))
    assert [row.text for row in rows] == texts + [""] * len(texts)
    assert [row.n_removed for row in rows] == [0] * len(texts) + list(map(len, texts))


def test_removes_duplicate_chunk_regardless_of_following_lines(spark):
    # The divisor is so large that the hash never triggers a boundary; only forced splits remain.
    four_line_chunker = LineChunker(divisor=2**61, max_lines=4)
    head = generate_text(1, 36)
    other_head = generate_text(2, 36)
    tail = generate_text(3, 18)
    other_tail = generate_text(4, 27)
    parts = [
        (head, tail),
        (head, other_tail),
        (other_head, tail),
        (head, generate_text(5, 9)),
    ]
    texts = ["\n".join(pair) for pair in parts]
    rows = collected(
        remove_duplicate_chunks(documents(spark, texts), four_line_chunker)
    )
    assert [row.text for row in rows] == [
        texts[0],
        other_tail,
        f"{other_head}\n",
        generate_text(5, 9),
    ]


def test_handles_duplicate_rows_and_duplicate_or_null_ids(spark):
    other_text = generate_text(5, 90)
    docs = documents(
        spark, [PASSAGE, PASSAGE, other_text, other_text], ids=[1, 1, 1, None]
    )
    actual = [
        (row.doc_id, row.text) for row in collected(remove_duplicate_chunks(docs))
    ]
    assert actual[0] == (None, other_text)
    assert sorted(actual[1:]) == [(1, ""), (1, PASSAGE), (1, PASSAGE)]


def test_most_duplicate_content_is_not_materialized(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    rows = collected(remove_duplicate_chunks(documents(spark, [PASSAGE] * 300)))
    assert [row.text for row in rows] == [PASSAGE] + [""] * 299
    assert materialized_dfs[-1].selectExpr("sum(length(content))").first()[
        0
    ] < 15 * len(PASSAGE)


def test_empty_input(spark):
    assert remove_duplicate_chunks(documents(spark, [])).collect() == []

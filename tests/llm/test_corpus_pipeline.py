"""End-to-end tests of the corpus pipeline stages, including edge-case rows and empty input."""

from collections import Counter
from pathlib import Path

import corpus_pipeline
from faultcast.sources.storage import Folder
from tests.llm.corpus import (
    collected,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame


def run_stages(spark, data_dir, docs, labels):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    frame(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_dfs = [
        Folder(spark, f"{data_dir}/out/{name}").read()
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    return list(map(collected, stage_dfs))


def test_each_stage_removes_expected_documents(spark, tmp_path):
    texts = {i: generate_text(i, 200) for i in range(60)}
    # Synthetic spam documents.
    texts |= {i: generate_text(i, 80).replace(" ", "### ") for i in range(60, 90)}
    single_line = generate_text(100, 300, per_line=300)
    texts |= {
        90: texts[0],
        91: f"{generate_text(91, 90)}\n{texts[1]}",
        92: single_line,
        93: f"{single_line} ka",
    }
    rows = [
        *texts.items(),
        (2, texts[2]),
        (None, generate_text(94, 90)),
        (95, None),
        (96, ""),
    ]
    ids, bodies = zip(*rows)
    docs = documents(
        spark, bodies, ids, [("a", "b", None)[i % 3] for i in range(len(rows))]
    )
    passthrough_exprs = [
        f"'mine' as {name}" for name in ("score", "n_removed", "decoded")
    ]
    docs = with_conflicting_columns(docs).selectExpr("*", *passthrough_exprs)
    labels = [(i, int(i < 60)) for i in range(10, 85)]

    stages = run_stages(spark, tmp_path, docs, labels)
    filtered, line_deduped, doc_deduped, mixed, encoded = (
        Counter(row.doc_id for row in stage if row.doc_id not in (95, 96))
        for stage in stages
    )
    assert set(filtered) == {*range(60), *range(90, 94), None}
    assert filtered - line_deduped == {90: 1}
    assert line_deduped - doc_deduped == {2: 1, 93: 1}
    assert set(mixed) < set(doc_deduped) and max(mixed.values()) == 2
    assert encoded == mixed and all(row.is_lossless for row in stages[-1])
    assert {(row.score, row.n_removed, row.decoded) for row in stages[-1]} == {
        ("mine",) * 3
    }
    (trimmed_doc,) = (row for row in stages[1] if row.doc_id == 91)
    assert trimmed_doc.n_chars == len(trimmed_doc.text) < 0.7 * len(texts[91])

    paths_before_rerun = sorted(Path(tmp_path).rglob("*"))
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == len(
        stages[-1]
    )
    assert sorted(Path(tmp_path).rglob("*")) == paths_before_rerun


def test_empty_input(spark, tmp_path):
    assert run_stages(spark, tmp_path, documents(spark, []), []) == [[]] * 5

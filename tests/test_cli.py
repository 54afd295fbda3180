"""End-to-end CLI tests on synthetic input files."""

import pandas as pd
import pytest

from faultcast.cli import main

ROWS = [f"{n},{n % 10},{n % 10 > 6}" for n in range(40)]


@pytest.fixture
def run(spark, capsys):
    def invoke(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return invoke


def test_convert_then_load_then_train_then_score(run, tmp_path):
    header = [
        "@attribute id integer",
        "@attribute loc real",
        "@attribute class x",
        "@data",
    ]
    (tmp_path / "a.arff").write_text("\n".join(header + ROWS))
    assert "converted" in run("convert", tmp_path / "a.arff", tmp_path / "csv")
    assert "skipped" in run("convert", tmp_path / "a.arff", tmp_path / "csv")

    run("load", tmp_path / "csv", tmp_path / "loaded")
    assert len(pd.read_parquet(tmp_path / "loaded" / "labelled")) == len(ROWS)
    assert "No .csv file" in run(
        "load", tmp_path / "loaded", tmp_path / "nothing", status=1
    )

    (input_path,) = tmp_path.glob("csv/batch=0/file_id=*")
    model_path = tmp_path / "model"
    scores_path = tmp_path / "scores"
    run("train", input_path, model_path, "--learner", "decision_tree", "--ids", "id")
    run("score", input_path, scores_path, "--model", model_path, "--id", "id")
    actual = pd.read_parquet(scores_path).sort_values("id")
    assert list(actual.prediction) == [int(n % 10 > 6) for n in range(40)]
    assert "already exists" in run(
        "score", input_path, scores_path, "--model", model_path, "--id", "id", status=1
    )


def test_tune_then_score(run, tmp_path):
    input_path = tmp_path / "a.csv"
    scores_path = tmp_path / "scores"
    input_path.write_text("\n".join(["id,loc,defects", *ROWS]))
    search_args = [
        "--classifier",
        "pyspark.ml.classification.DecisionTreeClassifier",
        "--folds",
        2,
    ]
    grid_args = ["--grid", '{"maxDepth": [0, 2]}']
    assert "maxDepth" in run(
        "tune", input_path, tmp_path / "search", "--ids", "id", *search_args, *grid_args
    )
    run(
        "score",
        input_path,
        scores_path,
        "--model",
        tmp_path / "search" / "best_model",
        "--id",
        "id",
    )
    actual = pd.read_parquet(scores_path).sort_values("id")
    assert list(actual.prediction) == [int(n % 10 > 6) for n in range(40)]


def test_load_and_explore(run, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join(["id,loc,defects", *ROWS]))
    assert "[id, loc]" in run("load", tmp_path / "a.csv", tmp_path / "loaded")
    assert "***" in run(
        "explore", tmp_path / "a.csv", tmp_path / "reports", "--ids", "id"
    )


def test_missing_input_is_reported_without_a_traceback(run, tmp_path):
    cli_output = run("experiment", tmp_path / "absent.csv", tmp_path / "out", status=1)
    assert cli_output == f"faultcast: Input not found: {tmp_path}/absent.csv\n"

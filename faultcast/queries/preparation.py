"""Split, impute and scale data without leaking held-out rows into the fitted statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultcast.operators.preparation import Preparation
from faultcast.operators.splits import with_folds, with_split
from faultcast.plans.holdout import Holdout, union_with_key
from faultcast.queries.warehouse import read_labelled_modules, read_scan_examples
from faultcast.sources.storage import Folder


def fit_preparation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save each metric's imputation value and scale, then read them back."""
    table = read_labelled_modules(spark, data_dir)
    preparation_path = Folder.for_job(spark, output, table.frame) / "preparation"
    preparation = Preparation(
        preparation_path.table(lambda: Preparation.fit(table.examples()).table)
    )
    return preparation.statistics(table.features).selectExpr(
        "feature", "slot + 1 as position", "n_filled", "fill as mean", "scale"
    )


def apply_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and scale each scan's metrics using statistics fitted on the labelled modules."""
    preparation = Preparation.fit(read_labelled_modules(spark, data_dir).examples())
    prepared_df = preparation.imputed_and_scaled(read_scan_examples(spark, data_dir))
    return prepared_df.selectExpr("row_id as scan_id", "imputed", "scaled")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled module to an 80/20 train/test split, stratified by class."""
    split_df = with_split(read_labelled_modules(spark, data_dir).examples())
    return split_df.selectExpr("row_id as module_id", "label", "split")


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled module to one of ten shuffled folds, stratified by class."""
    folds_df = with_folds(read_labelled_modules(spark, data_dir).examples())
    return folds_df.selectExpr("row_id as module_id", "label", "fold")


def prepare_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split labelled modules 80/20, prepare both sets with training statistics, and write them."""
    table = read_labelled_modules(spark, data_dir)
    output_dir = Folder.for_job(spark, output, table.frame)
    holdout = Holdout.split(table.examples(), output_dir / "holdout")
    (output_dir / "statistics").table(
        lambda: holdout.preparation.statistics(table.features)
    )
    combined_df = union_with_key(
        "split", {"train": holdout.train, "test": holdout.test}
    )
    return combined_df.selectExpr("row_id as module_id", "label", "split", "features")

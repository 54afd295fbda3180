"""Incrementally refit a naive Bayes model to match a batch fit on all labelled scans so far."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from faultcast.models.predictor import Predictor
from faultcast.operators.labelled import LabelledTable
from faultcast.operators.moments import class_moments
from faultcast.operators.scans import deduplicate_scans
from faultcast.runtime import materialize
from faultcast.schema import METRICS, TARGET
from faultcast.sources.storage import BatchDirectories, Folder
from faultcast.streaming.sinks import for_each_batch


def refit_naive_bayes(
    scans: DataFrame, output: Folder, interval: str | None = None
) -> StreamingQuery:
    """Refit the predictor and save it under ``models`` after every micro-batch.

    The streaming state holds per-class moments of the raw values, two rows per metric. Imputation,
    scaling and the model are all derived from these, so earlier missing values are imputed with the
    latest mean without being reprocessed.
    """
    labelled_scans = deduplicate_scans(scans.where(f"{TARGET} is not null"))
    moments = class_moments(
        LabelledTable(labelled_scans, TARGET, ["scan_id"], METRICS).examples()
    )

    def save_model(batch_df: DataFrame, batch_id: int) -> None:
        current_moments = materialize(batch_df)
        if not _get_model_batches(output)[batch_id].is_finished():
            Predictor.naive_bayes(METRICS, current_moments).save(
                _get_model_batches(output)[batch_id]
            )

    return for_each_batch(moments, "complete", save_model, output, interval)


def load_latest_model(output: Folder) -> Predictor:
    """Load the latest predictor saved by :func:`refit_naive_bayes`."""
    model_dirs = _get_model_batches(output)
    return Predictor.load(model_dirs[model_dirs.next_number() - 1])


def _get_model_batches(output: Folder) -> BatchDirectories:
    return BatchDirectories(output / "models")

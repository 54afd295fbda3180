"""Save fitted classifiers to directories and load them back."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from faultcast.models.base import Model
from faultcast.models.knn import NeighboursModel
from faultcast.models.logistic import LogisticModel
from faultcast.models.mllib import MllibModel
from faultcast.models.naive_bayes import NaiveBayesModel
from faultcast.models.trees.forest import ForestModel
from faultcast.sources.storage import Folder

# Each of these exposes its state through `tables()`, keyed by constructor argument name.
_PARQUET_MODEL_TYPES = {
    cls.__name__: cls
    for cls in (ForestModel, LogisticModel, NaiveBayesModel, NeighboursModel)
}
_METADATA_FILE = "classifier.json"


def write_model(model: Model, directory: Folder) -> None:
    """Write a model to a directory as Parquet tables, or in the native format for MLlib models."""
    class_name = type(model).__name__
    if isinstance(model, MllibModel):
        parts = model.models
        for fit_id, fitted_model in parts.items():
            PipelineModel([fitted_model]).save((directory / f"fit_{fit_id}").path)
    elif class_name in _PARQUET_MODEL_TYPES:
        parts = model.tables()
        directory.write_tables(**parts)
    else:
        raise TypeError(f"A {class_name} cannot be saved")
    (directory / _METADATA_FILE).write_json({"kind": class_name, "parts": list(parts)})


def read_model(directory: Folder) -> Model:
    """Load a model written by :func:`write_model`."""
    metadata = (directory / _METADATA_FILE).read_json()
    class_name = metadata["kind"]
    parts = metadata["parts"]
    if class_name in _PARQUET_MODEL_TYPES:
        return _PARQUET_MODEL_TYPES[class_name](
            **{key: (directory / key).read() for key in parts}
        )
    return MllibModel(
        {key: PipelineModel.load((directory / f"fit_{key}").path) for key in parts}
    )

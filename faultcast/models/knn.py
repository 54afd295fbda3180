"""k-nearest neighbours (k-NN) classification."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.operators.joins import Lookup
from faultcast.operators.neighbours import EXACT, NeighbourSearch
from faultcast.schema import DataError


@dataclass(frozen=True)
class NearestNeighbours:
    """k-NN learner. The score is the unweighted fraction of ``k`` neighbours that are defective."""

    k: int = 5
    reach: float = EXACT

    def fit(self, examples: DataFrame) -> NeighboursModel:
        """Store the preprocessed examples as the reference set for the neighbour search."""
        counts_df = examples.groupBy("fit_id").count()
        settings = counts_df.withColumns(
            {"k": F.lit(self.k), "reach": F.lit(self.reach)}
        )
        return NeighboursModel(
            examples.select("fit_id", "row_id", "label", "features"), settings
        )


def require_enough_neighbours(k: int, n_rows: int) -> None:
    """Raise ``DataError`` if the training set has fewer than ``k`` rows."""
    if n_rows < k:
        raise DataError(f"A vote of {k} neighbours needs as many training rows")


def score_by_vote(pairs: DataFrame) -> DataFrame:
    """Aggregate neighbour pairs by query row, with the mean neighbour label as ``score``."""
    group_columns = pairs.drop(
        "neighbour_id", "neighbour_label", "distance", "rank"
    ).columns
    return pairs.groupBy(*group_columns).agg(F.avg("neighbour_label").alias("score"))


class NeighboursModel:
    """Fitted k-NN model: the training examples, plus each dataset's size and search settings."""

    def __init__(self, voters: DataFrame, settings: DataFrame):
        self._voters = voters
        self._settings = Lookup(
            settings,
            ["fit_id"],
            fewest=F.min("count"),
            k=F.max("k"),
            reach=F.max("reach"),
        )
        stats = self._settings.facts
        if self._settings.is_empty:
            self._search = NeighbourSearch()
        else:
            require_enough_neighbours(stats["k"], stats["fewest"])
            self._search = NeighbourSearch(stats["k"], stats["reach"])

    def score(self, df: DataFrame) -> DataFrame:
        """Score a batch DataFrame."""
        return score_by_vote(self._search.join(df, self._voters))

    def tables(self) -> dict[str, DataFrame]:
        """Return the fitted state as named DataFrames."""
        return {"voters": self._voters, "settings": self._settings.table}

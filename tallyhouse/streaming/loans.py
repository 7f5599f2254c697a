"""Streaming job that scores incoming loans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.features.loans import join_borrower_features
from tallyhouse.mining.linear import LinearClassifier
from tallyhouse.mining.scoring import SCORES_SCHEMA, score_loans
from tallyhouse.sinks.batches import AppendOnlyTable
from tallyhouse.sources.schemas import LOAN
from tallyhouse.streaming.job import StreamJob
from tallyhouse.warehouse.star import DerivedStar


class LoanScoringJob(StreamJob):
    """Appends the predicted status of each incoming loan. The saved model is loaded once, at initialization."""

    input_schema = LOAN

    def __init__(self, star: DerivedStar, model_path: str, output: str):
        super().__init__(star.spark, output)
        self._model = LinearClassifier.load(star.spark, model_path)
        self._borrowers = star.accounts.described(
            lambda holders: join_borrower_features(star, holders)
        )
        self._scores = AppendOnlyTable(
            star.spark, f"{output}/scores", StructType.fromDDL(SCORES_SCHEMA)
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self._scores.append(
            batch_id, score_loans(self._model, self._borrowers.join(rows))
        )

    def read(self) -> DataFrame:
        return self._scores.read()

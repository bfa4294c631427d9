"""Test-then-train online learning on a stream of labelled payments in daily batches."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.literals import with_sql_columns, to_named_columns
from paysieve.models.online import OnlineModel
from paysieve.operators.splits import filter_usable_rows
from paysieve.runtime import run_concurrently
from paysieve.sources import files
from paysieve.sources.outputs import VersionedOutput, VersionedTable
from paysieve.streaming.runner import MicroBatch

DAY_NO = "floor(time_s / 86400D)"

_SCORES_SCHEMA = "row_id bigint, day_no bigint, is_fraud int, probability double"


class OnlineLearner:
    """Scores each batch with the model trained on earlier batches, then trains on it.

    Scores and models are saved under the batch's label, scores first. A replayed batch is
    therefore never trained on twice, nor scored by a model that has seen it.
    """

    def __init__(self, spark: SparkSession, output_dir: str, memory: float = 1.0):
        self._spark = spark
        self._memory = memory
        self._scores = VersionedTable(spark, f"{output_dir}/scores", _SCORES_SCHEMA)
        self._models = VersionedOutput(spark, f"{output_dir}/models")
        self.model = OnlineModel()
        if self._models.current_folders:
            model_record = files.read_json(
                spark, f"{self._models.latest_folder()}/model.json"
            )
            self.model = OnlineModel.from_record(model_record)

    def __call__(self, batch: MicroBatch) -> None:
        """Score and train on one batch of payments, unless it was already processed."""
        if self._models.has(batch.label):
            return
        payments = filter_usable_rows(batch.rows)
        scored = payments.select(
            "row_id",
            *to_named_columns(
                day_no=DAY_NO, is_fraud="is_fraud", probability=self.model.probability()
            ),
        )
        _, updated_model = run_concurrently(
            lambda: self._scores.append(scored, batch.label),
            lambda: self.model.updated(payments, self._memory),
        )
        with self._models.writing(batch.label) as folder:
            files.write_json(
                self._spark, f"{folder}/model.json", updated_model.to_record()
            )
        self.model = updated_model

    def scores(self) -> DataFrame:
        """Return all scores written so far."""
        return self._scores.read()


def replay_history_by_day(
    history: DataFrame, fingerprint: str, work_dir: str, inbox: str
) -> Iterator[int]:
    """Deliver the history's usable rows to ``inbox`` one full day at a time, yielding each day number.

    Daily partitions are staged in ``work_dir`` once per ``fingerprint`` of the history, so a later run
    delivers only the rows that are still pending or have been added since.
    """
    spark = history.sparkSession
    staging = VersionedOutput(spark, work_dir)
    rows = filter_usable_rows(history)
    if not staging.has(fingerprint):
        if files.exists(spark, inbox):
            rows = rows.join(
                spark.read.schema("row_id bigint").parquet(f"{inbox}/*"),
                "row_id",
                "anti",
            )
        with staging.writing(fingerprint) as folder:
            with_sql_columns(rows, day_no=DAY_NO).write.parquet(
                folder, partitionBy="day_no"
            )
    folder = staging.latest_folder()
    prefix = "day_no="
    names = files.list_names(spark, folder)
    for day_no in sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    ):
        files.move(
            spark, f"{folder}/{prefix}{day_no}", f"{inbox}/day{day_no}-{fingerprint}"
        )
        yield day_no

"""Resumable pipeline of training, evaluation and comparison stages that pass data through files.

A stage is marked as started, writes its output, and only then is marked as finished. Each status
record holds the stage's settings, the input fingerprint and the generation ID of the synthetic
data, so partial or stale output is never treated as complete.
"""

import logging
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletwin.jobs.evaluate import evaluate, read_assessment
from tabletwin.jobs.train import SYNTHETIC_ROWS, train_and_generate
from tabletwin.jobs.visualize import read_plotted_columns, visualize
from tabletwin.layout import SEED
from tabletwin.models.adversarial import Training
from tabletwin.models.classifier import Boosting
from tabletwin.sources.folders import fingerprint_files, is_complete
from tabletwin.sources.labelled import ColumnRoles
from tabletwin.sources.tables import create_literal_table

logger = logging.getLogger(__name__)

TRAIN = "train"
EVALUATE = "evaluate"
VISUALIZE = "visualize"
STAGES = (TRAIN, EVALUATE, VISUALIZE)

# A stage is treated as unfinished if any of these folders is missing.
_MAIN_OUTPUTS = {
    TRAIN: ("generator", "synthetic"),
    EVALUATE: ("evaluation/assessment",),
    VISUALIZE: (
        "comparison/curves",
        "comparison/plotted_columns",
        "comparison/summary_statistics",
    ),
}

_STAGE_STATUS_SCHEMA = "request string, generation string, is_finished boolean"


@dataclass(frozen=True)
class EndToEndPipeline:
    """Pipeline that runs all stages for one real table and writes their output under one folder."""

    spark: SparkSession
    input_path: str
    folder: str
    n_rows: int = SYNTHETIC_ROWS
    seed: int = SEED
    adversarial: Training | None = None
    settings: Boosting = Boosting()
    roles: ColumnRoles = ColumnRoles()

    def run(self) -> DataFrame:
        """Run any unfinished stages and return a single-row summary."""
        for stage in STAGES:
            if self.is_finished(stage):
                logger.info("Keeping the finished %s stage.", stage)
            else:
                self.run_stage(stage)
        plotted = ",".join(
            read_plotted_columns(self.spark, f"{self.folder}/comparison")
        )
        return read_assessment(self.spark, f"{self.folder}/evaluation").select(
            *(
                "n_real",
                "n_synthetic",
                "n_test",
                F.lit(plotted).alias("plotted_columns"),
            ),
            *("quality_score", "synthetic_f1", "real_f1", "f1_retention", "status"),
        )

    def run_stage(self, stage: str) -> None:
        """Run a stage even if it has already finished. Retraining invalidates downstream stages."""
        if stage not in STAGES:
            raise ValueError(
                f"Unknown stage {stage!r}; the stages are {', '.join(STAGES)}."
            )
        spark = self.spark
        real_path = self.input_path
        folder = self.folder
        roles = self.roles
        generation_id = (
            uuid.uuid4().hex if stage == TRAIN else self._finished_generation(TRAIN)
        )
        if generation_id is None:
            raise FileNotFoundError(
                f"There is no finished synthetic table at {self._synthetic}; train first."
            )

        self._record(stage, generation_id, is_finished=False)
        if stage == TRAIN:
            output_paths = f"{folder}/generator", self._synthetic, f"{folder}/training"
            settings = self.n_rows, self.seed, self.adversarial
            train_and_generate(spark, real_path, *output_paths, *settings, roles)
        elif stage == EVALUATE:
            evaluate(
                spark,
                real_path,
                self._synthetic,
                f"{folder}/evaluation",
                self.settings,
                roles,
            )
        else:
            visualize(spark, real_path, self._synthetic, f"{folder}/comparison", roles)
        self._record(stage, generation_id, is_finished=True)

    def is_finished(self, stage: str) -> bool:
        """Return whether the stage's output is complete and matches the current synthetic data."""
        generation_id = self._finished_generation(stage)
        return generation_id is not None and generation_id == self._finished_generation(
            TRAIN
        )

    def twin_columns(self) -> list[str]:
        """Return the column names of the synthetic CSV."""
        return self.spark.read.csv(self._synthetic, header=True, escape='"').columns

    def _request(self, stage: str) -> str:
        """Build a cache key from all of a stage's dependencies except the synthetic data."""
        settings = {
            TRAIN: (self.n_rows, self.seed, self.adversarial),
            EVALUATE: self.settings,
        }
        return repr((self._input_fingerprint, self.roles, settings.get(stage)))

    @cached_property
    def _input_fingerprint(self) -> int | None:
        return fingerprint_files(self.spark, self.input_path)

    @property
    def _synthetic(self) -> str:
        return f"{self.folder}/synthetic"

    def _finished_generation(self, stage: str) -> str | None:
        status_path = f"{self.folder}/stages/{stage}"
        output_paths = [f"{self.folder}/{name}" for name in _MAIN_OUTPUTS[stage]]
        if not all(
            is_complete(self.spark, folder) for folder in (status_path, *output_paths)
        ):
            return None
        record = self.spark.read.json(status_path, _STAGE_STATUS_SCHEMA).first()
        is_valid = record.is_finished and record.request == self._request(stage)
        return record.generation if is_valid else None

    def _record(self, stage: str, generation_id: str, is_finished: bool) -> None:
        values = self._request(stage), generation_id, is_finished
        status_df = create_literal_table(self.spark, [values], _STAGE_STATUS_SCHEMA)
        status_df.write.json(f"{self.folder}/stages/{stage}", mode="overwrite")

"""Inputs shared by the named jobs: valid ratings and the labelled three-way split.

Every job reads its tables from ``data_dir`` (``<data_dir>/<table>.parquet``).
The split is computed once per job and materialized, so a job that fits
several models reads the labelled rows from the checkpoint instead of
re-running the cleaning and both draws.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.functions.ratings import IDENTITY
from starfit.operators.clean import valid_ratings
from starfit.operators.split import three_way_split
from starfit.sources import tables

#: Seeds and shares of the two holdout draws.
SEEDS = (1, 2)
P_VALIDATION = 0.1
P_TEST = 0.2


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid ratings of the ``ratings`` table."""
    return valid_ratings(tables.ratings(spark, data_dir, IDENTITY + ["ingested_at"]))


@dataclass
class Splits:
    """The labelled split and its parts."""

    labelled: DataFrame

    def part(self, *labels: str) -> DataFrame:
        return self.labelled.where(F.col("split").isin(*labels)).select(*IDENTITY)

    @property
    def train(self) -> DataFrame:
        return self.part("train")

    @property
    def test(self) -> DataFrame:
        return self.part("test")

    @property
    def validation(self) -> DataFrame:
        return self.part("validation")

    @property
    def dev(self) -> DataFrame:
        return self.part("train", "test", "dropped")


def splits_of(valid_df: DataFrame) -> Splits:
    return Splits(three_way_split(valid_df, P_VALIDATION, P_TEST, SEEDS))


def splits(spark: SparkSession, data_dir: str) -> Splits:
    """The three-way split of the valid ratings in ``data_dir``."""
    return splits_of(valid(spark, data_dir))

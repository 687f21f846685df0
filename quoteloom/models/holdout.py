"""Time-based train/test split, so that models are evaluated only on unseen dates."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_DAYS = 180


@dataclass(frozen=True)
class Holdout:
    """A split into training examples (outcome known by ``cutoff``) and test examples (dated later).

    Examples in between are excluded from both, because their labels would leak test-period data.
    """

    cutoff: dt.date | None

    @classmethod
    def last_days(cls, features: DataFrame, days: int = HOLDOUT_DAYS) -> Holdout:
        return cls(features.agg(F.date_sub(F.max("reference_date"), days)).first()[0])

    @property
    def is_training(self) -> Column:
        return F.col("forward_date") <= self.cutoff

    @property
    def is_test(self) -> Column:
        return F.col("reference_date") > self.cutoff

"""Predict the probability that a scored asset drops by at least 10% within its next 30 bars."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.models.holdout import Holdout
from quoteloom.operators.rolling import TrailingStats
from quoteloom.operators.scoring import IS_SCORED
from quoteloom.reports.periods import DROP_THRESHOLD
from quoteloom.research.backtests import FORWARD_BARS, with_forward_return
from quoteloom.sources.lake import Lake, replace
from quoteloom.sources.scratch import materialize
from quoteloom.tables import BIGINT, DATE, DOUBLE, Table

# The predictors measure volatility over the trailing quarter and month. Absolute daily returns
# are clipped so that a single unadjusted split is not mistaken for persistent risk. An
# incomplete window falls back to the next shorter one.
_CLIPPED_ABS_RETURN = "least(abs(daily_return), 0.1D)"
_PREDICTORS = {
    "quarter_movement": "ln(coalesce(move_90, move_20, move) + 0.0005D)",
    "month_movement": "ln(coalesce(move_20, move) + 0.0005D)",
}

DROP_RISK_MODEL = Table(
    "drop_risk_model",
    {
        "cutoff": DATE,
        "train_rows": BIGINT,
        **dict.fromkeys(["drop_rate", "intercept", *_PREDICTORS], DOUBLE),
    },
)


def build_drop_examples(features: DataFrame) -> DataFrame:
    """Compute the trailing predictors and forward-looking ``dropped`` label for each row."""
    trailing = TrailingStats(["asset"], "reference_date")
    aggregates = {
        "move_90": trailing.mean("move", 90),
        "move_20": trailing.mean("move", 20),
        "low": trailing.lowest("adj_close", FORWARD_BARS),
    }
    asset_window = Window.partitionBy("asset").orderBy("reference_date")
    min_forward_return = (
        F.lead("low", FORWARD_BARS).over(asset_window) / F.col("adj_close") - 1
    )
    rows = trailing.attach(
        features.withColumn("move", F.expr(_CLIPPED_ABS_RETURN)), aggregates
    )
    return with_forward_return(rows).select(
        "asset",
        "reference_date",
        "feature_status",
        "forward_date",
        (min_forward_return <= -DROP_THRESHOLD).alias("dropped"),
        *(F.expr(sql).alias(name) for name, sql in _PREDICTORS.items()),
    )


def train(lake: Lake, examples: DataFrame, holdout: Holdout) -> None:
    """Fit a logistic regression to the scored training examples, and store its coefficients."""
    training = examples.filter(IS_SCORED).filter(holdout.is_training)
    num_rows, num_drops = training.agg(F.count("*"), F.count_if("dropped")).first()
    if 0 < num_drops < num_rows:
        assembler = VectorAssembler(inputCols=list(_PREDICTORS), outputCol="features")
        labelled = assembler.transform(
            training.withColumn("label", F.col("dropped").cast("double"))
        )
        lr_model = LogisticRegression(regParam=1e-3).fit(labelled)
        intercept, coefs = (
            F.lit(lr_model.intercept),
            lr_model.coefficients.toArray().tolist(),
        )
    else:
        # A classifier needs both classes, so fall back to the smoothed base rate.
        intercept, coefs = F.ln(F.lit((num_drops + 1) / (num_rows - num_drops + 1))), [
            0.0
        ] * len(_PREDICTORS)
    model = lake.spark.range(1).withColumns(
        {
            "cutoff": F.lit(holdout.cutoff),
            "train_rows": F.lit(num_rows),
            "drop_rate": F.lit(num_drops / num_rows if num_rows else None),
            "intercept": intercept,
            **{name: F.lit(coef) for name, coef in zip(_PREDICTORS, coefs)},
        }
    )
    lake.publish(replace(DROP_RISK_MODEL, model))


def predict(lake: Lake, examples: DataFrame) -> DataFrame:
    """Predict the ``probability`` of a drop for each scored example using the stored model."""
    model = lake.read(DROP_RISK_MODEL).first()
    log_odds = sum(
        (F.col(name) * model[name] for name in _PREDICTORS), F.lit(model.intercept)
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
    return examples.filter(IS_SCORED).select(
        "asset", "reference_date", "dropped", probability
    )


def forecast_drops(lake: Lake, features: DataFrame) -> DataFrame:
    """Train with the last six months held out, then predict every scored row in that period."""
    examples = materialize(build_drop_examples(features))
    holdout = Holdout.last_days(examples)
    train(lake, examples, holdout)
    return predict(lake, examples.filter(holdout.is_test))

"""Next-day forecasts per city: PM2.5 level and each pollutant's guideline exceedance probability.

Pollution shows day-to-day persistence, mean reversion to the city's baseline, and lower levels at
weekends. Both models fit these three effects on data pooled across all cities, on a log scale
relative to the guideline, so they work equally well for cities with a short history.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_sub,
    exp,
    expm1,
    greatest,
    lit,
    log1p,
    percentile_approx,
    unix_date,
    weekday,
)

from hazeline.functions import air
from hazeline.models.linear import WEIGHTS, LinearModel
from hazeline.plans.warehouse import Warehouse
from hazeline.session import checkpoint
from hazeline.sources.table import Table

log = logging.getLogger(__name__)

USUAL_LEVEL_DAYS = 28

# Untrained models default to a persistence forecast: tomorrow is the same as today.
_OTHER_FEATURES = {"usual": 0.0, "weekend": 0.0, "previous_weekend": 0.0}
_DEFAULT_LEVEL_MODEL = LinearModel({"previous": 1.0, **_OTHER_FEATURES})
_DEFAULT_EXCEEDANCE_MODEL = LinearModel({"previous": 3.0, **_OTHER_FEATURES})


def build_examples(facts: DataFrame) -> DataFrame:
    """Build one example per pollutant and city-day that has data for the previous day.

    Features only use measurements from earlier days.
    """
    date = col("measurement_date")
    date_window = Window.partitionBy("city", "parameter").orderBy(unix_date(date))

    def lag_one_day(value: Column | str) -> Column:
        return F.max(value).over(date_window.rangeBetween(-1, -1))

    def is_weekend(day: Column) -> Column:
        return (weekday(day) >= 5).cast("double")

    pollutants = facts.filter(air.has_guideline(col("parameter")))
    examples = pollutants.withColumn(
        "level", log1p("city_avg_value") - _log_guideline()
    ).select(
        "city",
        date,
        "parameter",
        "level",
        col("city_avg_value").alias("actual_value"),
        col("exceeds_who_guideline").alias("exceeded"),
        lag_one_day("city_avg_value").alias("previous_value"),
        lag_one_day("exceeds_who_guideline").alias("previous_exceeded"),
        lag_one_day("level").alias("previous"),
        avg("level")
        .over(date_window.rangeBetween(-USUAL_LEVEL_DAYS, -1))
        .alias("usual"),
        is_weekend(date).alias("weekend"),
        is_weekend(date_sub(date, 1)).alias("previous_weekend"),
    )
    return examples.filter(col("previous").isNotNull())


def forecast_pm25(warehouse: Warehouse, facts: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on the days before ``cutoff``, save the model, and forecast the remaining days."""
    table = warehouse.table("models/pm25_forecast", WEIGHTS)
    facts = checkpoint(facts.filter(col("parameter") == air.PM25))
    examples = build_examples(facts)
    is_training = col("measurement_date") < cutoff
    _DEFAULT_LEVEL_MODEL.refit(examples.filter(is_training), col("level")).save(table)

    forecasts = forecast_levels(examples.filter(~is_training), table)
    log.info(
        "mean absolute log errors: %s",
        level_errors(forecasts, facts.filter(is_training)),
    )
    return forecasts


def forecast_levels(examples: DataFrame, model_table: Table) -> DataFrame:
    """Compute ``predicted_value`` for rows from :func:`build_examples` using the saved model."""
    level = expm1(LinearModel.load(model_table).score() + _log_guideline())
    predicted = greatest(level, lit(0.0)).alias("predicted_value")
    return examples.select(
        "city", "measurement_date", "actual_value", "previous_value", predicted
    )


def level_errors(
    forecasts: DataFrame, training_facts: DataFrame
) -> dict[str, float | None]:
    """Return mean absolute log errors for the model, persistence and the training median."""
    median = training_facts.agg(percentile_approx("city_avg_value", 0.5)).scalar()
    prediction_columns = {
        "model": "predicted_value",
        "day_before": "previous_value",
        "median": "median",
    }
    errors = (
        avg(F.abs(log1p(column) - log1p("actual_value"))).alias(name)
        for name, column in prediction_columns.items()
    )
    return forecasts.withColumn("median", median).agg(*errors).first().asDict()


def predict_exceedance(
    warehouse: Warehouse, facts: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Train on the days before ``cutoff``, save the model, and score the remaining days."""
    table = warehouse.table("models/exceedance", WEIGHTS)
    facts = checkpoint(facts.filter(air.has_guideline(col("parameter"))))
    examples = build_examples(facts)
    is_training = col("measurement_date") < cutoff
    _DEFAULT_EXCEEDANCE_MODEL.refit(
        examples.filter(is_training), col("exceeded"), "binomial"
    ).save(table)

    predictions = exceedance_probabilities(examples.filter(~is_training), table)
    log.info("Brier scores: %s", brier_scores(predictions, facts.filter(is_training)))
    return predictions


def exceedance_probabilities(examples: DataFrame, model_table: Table) -> DataFrame:
    """Compute the saved model's exceedance ``probability`` for rows from :func:`build_examples`."""
    probability = (1 / (1 + exp(-LinearModel.load(model_table).score()))).alias(
        "probability"
    )
    outcomes = "exceeded", "previous_exceeded"
    return examples.select(
        "city", "measurement_date", "parameter", *outcomes, probability
    )


def brier_scores(
    predictions: DataFrame, training_facts: DataFrame
) -> dict[str, float | None]:
    """Return Brier scores for the model, persistence and the training base rate."""
    base_rate = training_facts.agg(
        avg(col("exceeds_who_guideline").cast("int"))
    ).scalar()
    prediction_columns = {
        "model": "probability",
        "day_before": "previous_exceeded",
        "share": "share",
    }
    errors = (
        avg((col(column).cast("double") - col("exceeded").cast("int")) ** 2).alias(name)
        for name, column in prediction_columns.items()
    )
    return predictions.withColumn("share", base_rate).agg(*errors).first().asDict()


def _log_guideline() -> Column:
    return log1p(air.guideline(col("parameter")))

"""Arrival delay of a flight, predicted from what is known when it departs."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORIES = ["carrier", "month"]
SPLIT_DATE = date(2016, 1, 1)


def _features(flights: DataFrame) -> DataFrame:
    """The feed with the model's inputs: no NULL or NaN, categories as non-empty text."""
    return flights.withColumns({
        "_depdelay": F.coalesce(F.nanvl("depdelay", F.lit(0.0)), F.lit(0.0)),
        "_distance": F.coalesce("distance", F.lit(0)).cast("double"),
        **{f"_{c}": F.concat(F.lit("="), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in CATEGORIES}})


def _with_both_delays(flights: DataFrame) -> DataFrame:
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("depdelay", "arrdelay")]
    return flights.where(known[0] & known[1])


def learn(flights: DataFrame) -> PipelineModel:
    """Ridge regression of ``arrdelay`` on departure delay, distance, carrier and month.

    Carriers and months that were not seen while learning get their own,
    neutral category.  Fails when no flight has both delays.
    """
    known = _features(_with_both_delays(flights))
    if known.isEmpty():
        raise ValueError("no flight with both delays to learn from")
    index = StringIndexer(inputCols=[f"_{c}" for c in CATEGORIES], outputCols=[f"_{c}_index" for c in CATEGORIES],
                          handleInvalid="keep")
    encode = OneHotEncoder(inputCols=index.getOutputCols(), outputCols=[f"_{c}_vector" for c in CATEGORIES])
    assemble = VectorAssembler(inputCols=["_depdelay", "_distance", *encode.getOutputCols()], outputCol="_features")
    regression = LinearRegression(featuresCol="_features", labelCol="arrdelay", predictionCol="predicted_arrdelay",
                                  regParam=1e-3)
    return Pipeline(stages=[index, encode, assemble, regression]).fit(known)


def predict(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Predicted arrival delay of every flight that has departed, repeated rows included."""
    departed = _features(flights.where(F.col("depdelay").isNotNull()))
    return model.transform(departed).select("flight_id", "fl_date", "depdelay", "arrdelay", "predicted_arrdelay")


def errors(past: DataFrame, predicted: DataFrame) -> DataFrame:
    """Root mean squared error of the predictions, and of adding the past mean gain to the departure delay."""
    gain = _with_both_delays(past).agg(F.avg(F.col("arrdelay") - F.col("depdelay"))).scalar()
    rmse = lambda guess: F.sqrt(F.avg(F.pow(guess - F.col("arrdelay"), F.lit(2))))
    return _with_both_delays(predicted).withColumn("plain_guess", F.col("depdelay") + gain).agg(
        F.count(F.lit(1)).alias("n_flights"), rmse(F.col("predicted_arrdelay")).alias("model_rmse"),
        rmse(F.col("plain_guess")).alias("plain_rmse"))

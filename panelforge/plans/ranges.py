"""Forecasts with a low and a high bound, from how far earlier forecasts of the same height were off."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.moments import grouped_gram
from panelforge.plans.careers import CARRIED, STATS, change_model
from panelforge.session import stored

#: Errors are kept to this many decimals, so that exact quantiles need only a bounded table of distinct values.
DECIMALS = 2
LEVELS = 10


def forecast_ranges(lines: DataFrame, years: Sequence[int], outside: float = 0.1) -> DataFrame:
    """For each line of ``years`` and statistic: low, forecast and high for the person's next line, and actual.

    A year's model learns from pairs of lines up to that year. The real value should lie below low, and above
    high, in a share ``outside`` of all cases: the bounds are quantiles of the errors that the model makes on those pairs,
    taken apart for ``LEVELS`` classes of the forecast's height, as high forecasts miss by more. Lines without all
    nine statistics take no part. Without any earlier pair the last value is repeated, without a margin.
    """
    spark = lines.sparkSession
    career = Window.partitionBy("person_id").orderBy("Year")
    pairs = lines.dropna(subset=STATS).select(
        "person_id", "Year", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in CARRIED],
        F.lead("Year").over(career).alias("season"), *[F.lead(c).over(career).cast("double").alias(f"next_{c}") for c in STATS],
    )
    known = stored(pairs, "lines-with-next")
    changes = [(F.col(f"next_{c}") - F.col(c)).alias(f"change_{c}") for c in STATS]
    grams = grouped_gram(known.filter("season IS NOT NULL").select("season", F.lit(1.0).alias("one"), *CARRIED, *changes), "season")
    models = []
    for year in years:
        total = sum(gram for season, gram in grams.items() if season <= year)
        weights = change_model(total, len(CARRIED)) if np.any(total) else [[0.0] * (len(CARRIED) + 1)] * len(STATS)
        models.append((year, weights))
    fitted = F.broadcast(spark.createDataFrame(models, "model_year long, weights array<array<double>>"))  # a row a year

    def forecast(k: int, stat: str):
        products = F.zip_with(F.col("weights")[k], F.array(F.lit(1.0), *CARRIED), lambda w, x: w * x)
        return F.greatest(F.lit(0.0), F.col(stat) + F.aggregate(products, F.lit(0.0), lambda a, b: a + b))

    entries = [F.struct(F.lit(c).alias("target"), forecast(k, c).alias("forecast"), F.col(f"next_{c}").alias("actual")) for k, c in enumerate(STATS)]

    def long(condition) -> DataFrame:
        return known.join(fitted, condition).select("model_year", "person_id", "Year", F.inline(F.array(*entries)))

    past = stored(long(F.col("season") <= F.col("model_year")), "past-forecasts")
    group = ["model_year", "target"]
    steps = [k / LEVELS for k in range(1, LEVELS)]
    borders = F.broadcast(past.groupBy(*group).agg(F.percentile(F.round("forecast", DECIMALS), steps).alias("borders")))
    level = F.size(F.filter(F.coalesce("borders", F.array().cast("array<double>")), lambda b: b < F.col("forecast")))
    error = F.round(F.col("actual") - F.col("forecast"), DECIMALS)
    margins = past.join(borders, group).groupBy(*group, level.alias("level")).agg(F.percentile(error, [outside, 1 - outside]).alias("margin"))
    asked = long(F.col("Year") == F.col("model_year")).join(borders, group, "left").withColumn("level", level)
    bounded = asked.join(F.broadcast(margins), [*group, "level"], "left")
    margin = [F.coalesce(F.col("margin")[k], F.lit(0.0)) for k in (0, 1)]
    return bounded.select(
        "person_id", "Year", "target",
        F.greatest(F.lit(0.0), F.least(F.col("forecast"), F.col("forecast") + margin[0])).alias("low"),
        "forecast", F.greatest(F.col("forecast"), F.col("forecast") + margin[1]).alias("high"), "actual",
    )

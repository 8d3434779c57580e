"""Bootstrap of means over clustered rows in one pass.

Entities (players, say) are redrawn with replacement and bring all their rows along. Instead of drawing, every
task gives each entity a Poisson weight of mean 1 for each redraw, taken from a seeded hash of the entity. Sums
per redraw are all that leaves a task, and the same entity gets the same weight wherever it is.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.operators.trees import row_weights

BATCH = 4096


def redrawn_means(rows: DataFrame, entity: str, values: Mapping[str, Column], draws: int = 2000, seed: int = 42) -> DataFrame:
    """One row for each redraw: draw, and the mean of each value over the redrawn entities' rows.

    Null values count as 0. A redraw without any row gives nulls; an empty table gives no redraws.
    """
    names = list(values)
    per_entity = rows.groupBy(F.xxhash64(entity).alias("entity")).agg(
        F.count(F.lit(1)).cast("double").alias("__n"), *[F.coalesce(F.sum(values[c]), F.lit(0.0)).cast("double").alias(c) for c in names]
    )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((draws, len(names) + 1))
        seen = False
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch, seen = whole.slice(at, BATCH), True
                entities = np.asarray(batch.column("entity"))
                sums = np.stack([np.asarray(batch.column(c)) for c in ("__n", *names)], axis=1)
                for draw in range(draws):
                    total[draw] += row_weights(entities, seed, draw) @ sums
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(draws)), *map(pa.array, total.T)], names=["draw", "__n", *names])

    fields = ", ".join(["draw long", "__n double", *(f"`{c}` double" for c in names)])
    sums = per_entity.mapInArrow(weigh, fields).groupBy("draw").agg(*[F.sum(c).alias(c) for c in ("__n", *names)])
    return sums.select("draw", *[F.try_divide(F.col(c), F.col("__n")).alias(c) for c in names])

"""Cross-product moments of numeric columns, computed per task and merged by a grouped sum.

Correlations and least-squares fits need only the Gram matrix ``sum(v v^T)`` of a row vector ``v``.
Each task folds its rows into a partial matrix with NumPy and emits it as (i, j, value) entries; a
grouped sum merges the partials. Work is one scan plus a shuffle of d^2 numbers per task, whatever
the row count, and only the merged d x d matrix is ever brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gram_entries(df: DataFrame, cols: Sequence[str], with_presence: bool = False) -> DataFrame:
    """Entries (i, j, g) of the Gram matrix of the listed columns.

    Without ``with_presence`` rows with a missing value are skipped and v is the columns as they
    are. With it, v is ``[present_c..., x_c..., x_c^2...]`` with a missing x read as 0, so pairwise
    complete moments can be read off the one matrix.
    """
    d = len(cols)
    values = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)])
    width = 3 * d if with_presence else d

    def partial(batches):
        import numpy as np
        import pandas as pd

        gram = np.zeros((width, width))
        for batch in batches:
            x = batch.to_numpy(dtype="float64", na_value=np.nan)
            present = ~np.isnan(x)
            if with_presence:
                x0 = np.where(present, x, 0.0)
                v = np.hstack([present.astype("float64"), x0, x0 * x0])
            else:
                v = x[present.all(axis=1)]
            gram += v.T @ v
        ii, jj = np.meshgrid(np.arange(width), np.arange(width), indexing="ij")
        yield pd.DataFrame({"i": ii.ravel(), "j": jj.ravel(), "g": gram.ravel()})

    parts = values.mapInPandas(partial, "i long, j long, g double")
    return parts.groupBy("i", "j").agg(F.sum("g").alias("g"))


def gram_matrix(df: DataFrame, cols: Sequence[str], with_presence: bool = False):
    """The merged Gram matrix as a NumPy array (its size depends only on the column count)."""
    import numpy as np

    width = 3 * len(cols) if with_presence else len(cols)
    out = np.zeros((width, width))
    for row in gram_entries(df, cols, with_presence).collect():
        out[row["i"], row["j"]] = row["g"]
    return out


def grouped_gram(df: DataFrame, group: str):
    """The Gram matrix of all other columns for each value of ``group``, a whole-number column with few
    values such as a season; rows must be complete."""
    import numpy as np

    cols = [c for c in df.columns if c != group]
    rows = df.select(F.col(group).cast("long").alias("k"), *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)])

    def partial(batches):
        import pandas as pd

        grams = {}
        for batch in batches:
            keys, values = batch["k"].to_numpy(), batch.drop(columns="k").to_numpy()
            for k in np.unique(keys):
                x = values[keys == k]
                grams[k] = grams.get(k, 0) + x.T @ x
        for k, gram in grams.items():
            yield pd.DataFrame({"k": k, "i": np.arange(gram.size), "g": gram.ravel()})

    found = {}
    for row in rows.mapInPandas(partial, "k long, i long, g double").groupBy("k", "i").agg(F.sum("g").alias("g")).collect():
        found.setdefault(row["k"], np.zeros(len(cols) ** 2))[row["i"]] = row["g"]
    return {k: g.reshape(len(cols), len(cols)) for k, g in found.items()}

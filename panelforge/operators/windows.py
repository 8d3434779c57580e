"""Per-entity positional steps: next-row targets, fixed-length history windows, the latest row
and the value in a given period.

Numbers, next rows and histories come from windows over one entity, so rows that are dealt by the entity
once serve all of them. Where an entity has too many rows for one task, they ride on the distributed row index of
:mod:`ordering` instead: rows are numbered in (entity, order) order across the whole table, and "the next
row of the same entity" becomes an equi-join on ``row_no + 1``. Join keys are then unique row numbers, so an
entity holding a third of all rows is spread evenly. Latest-row and period lookups are aggregations with
map-side partial results, which are skew-safe by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.ordering import with_row_index


def _entity_order(entity: str, order_by: Sequence[str]):
    return [F.col(entity).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order_by]


# A key group above this many rows is numbered by the distributed row index instead of one window
# task, whatever the size of the table.
HOT_GROUP_ROWS = 1_000_000


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    out_col: str = "seq",
    hot_rows: int = HOT_GROUP_ROWS,
    dealt_by: str | None = None,
) -> DataFrame:
    """Number the rows of each key group 0, 1, ... in the given order (which must break ties).

    Ordinary groups are numbered by a window partitioned on the keys. Groups too large for one
    task are found by a partial count per key; their rows are numbered across the whole table in
    (keys, order) order with the distributed row index, and each group's first number (a partial
    aggregation) is subtracted, so a group holding a third of the rows is sorted by many tasks.

    Rows are dealt to tasks by ``dealt_by``, one of the keys, unless one of its values has too many rows. Later
    windows over that key then need no further shuffle.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    of = sizes.groupBy(dealt_by or keys[0]).agg(F.max("__n").alias("__n"), F.sum("__n").alias("__all"))
    largest, together = (x or 0 for x in of.agg(F.max("__n"), F.max("__all")).first())
    window = Window.partitionBy(*keys).orderBy(*order)
    if largest <= hot_rows:
        df = df.repartition(dealt_by) if dealt_by and together <= hot_rows else df
        return df.withColumn(out_col, (F.row_number().over(window) - 1).cast("bigint"))
    hot = sizes.filter(F.col("__n") > hot_rows).select(*keys)
    hot = hot.checkpoint(eager=True)
    cold = df.join(hot, list(keys), "left_anti").withColumn(out_col, (F.row_number().over(window) - 1).cast("bigint"))
    big = df.join(hot, list(keys), "left_semi")
    full = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    indexed = with_row_index(big, full, index_col="__row", start=0)
    starts = indexed.groupBy(*keys).agg(F.min("__row").alias("__start"))
    numbered = indexed.join(starts, list(keys), "inner")
    numbered = numbered.withColumn(out_col, (F.col("__row") - F.col("__start")).cast("bigint")).drop("__row", "__start")
    return cold.unionByName(numbered.select(*cold.columns))


def fits_tasks(df: DataFrame, entity: str, hot_rows: int = HOT_GROUP_ROWS) -> bool:
    """Whether one task can take the rows of any entity."""
    return (df.groupBy(entity).count().agg(F.max("count")).first()[0] or 0) <= hot_rows


def next_row_values(
    df: DataFrame, entity: str, order_by: Sequence[str], cols: Sequence[str], prefix: str = "target_", hot_rows: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Add ``<prefix><c>`` holding column ``c`` of the entity's next row; null on its last row.

    The next row follows in ``order_by`` order and may be any distance away (gaps allowed).
    ``(entity, *order_by)`` must identify a row.
    """
    if fits_tasks(df, entity, hot_rows):
        rows = Window.partitionBy(entity).orderBy(*_entity_order(entity, order_by)[1:])
        return df.withColumns({f"{prefix}{c}": F.lead(c).over(rows) for c in cols})
    indexed = with_row_index(df, _entity_order(entity, order_by), index_col="__row")
    following = indexed.select(
        (F.col("__row") - F.lit(1)).alias("__row"),
        F.col(entity).alias("__next_entity"),
        *[F.col(c).alias(f"{prefix}{c}") for c in cols],
    )
    joined = indexed.join(following, "__row", "left")
    same = F.col("__next_entity").eqNullSafe(F.col(entity))
    joined = joined.withColumns({f"{prefix}{c}": F.when(same, F.col(f"{prefix}{c}")) for c in cols})
    return joined.drop("__row", "__next_entity")


def history_windows(
    df: DataFrame,
    entity: str,
    order_by: Sequence[str],
    features: Sequence[str],
    label: str,
    length: int = 5,
    horizon: int = 1,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Every run of ``length`` consecutive rows of one entity, labelled ``horizon`` rows after its end.

    Output: the entity, the ``order_by`` values of the window's last row prefixed ``end_``, the
    window as an array of per-row feature arrays (oldest first, features as DOUBLE) and the label.
    Rows without an entity take no part.

    With an entity too large for one task, each row is copied into the ``length`` windows it belongs to and the
    one it labels, and the copies are grouped by the window's last row number, a uniformly spread key with at
    most ``length`` + 1 rows per group. A window counts when all of them are of one entity.
    """
    vec = F.array(*[F.col(c).cast("double") for c in features])
    if fits_tasks(df, entity, hot_rows):
        rows = Window.partitionBy(entity).orderBy(*_entity_order(entity, order_by)[1:])
        held = df.filter(F.col(entity).isNotNull()).select(
            entity, *[F.col(c).alias(f"end_{c}") for c in order_by],
            F.collect_list(vec).over(rows.rowsBetween(1 - length, 0)).alias("window"),
            F.lead(F.struct(F.col(label).cast("double").alias("v")), horizon).over(rows).alias("__next"),
        )
        full = held.filter((F.size("window") == length) & F.col("__next").isNotNull())
        return full.select(entity, *[f"end_{c}" for c in order_by], "window", F.col("__next.v").alias("label"))
    indexed = with_row_index(df, _entity_order(entity, order_by), index_col="__row")
    offset = F.explode(F.array(F.lit(-horizon), *[F.lit(k) for k in range(length)])).alias("__k")
    k = F.col("__k")
    copies = indexed.select("*", offset).select(
        (F.col("__row") + k).alias("__end"),
        F.col(entity).alias("__entity"),
        F.when(k >= 0, F.struct((-k).alias("at"), vec.alias("vec"))).alias("__item"),
        F.when(k == 0, F.struct(*order_by)).alias("__last"),
        F.when(k < 0, F.col(label).cast("double")).alias("__label"),
    )
    grouped = copies.groupBy("__end").agg(
        F.count("__entity").alias("__n"),
        F.min("__entity").alias("__entity"),
        F.max("__entity").alias("__other"),
        F.sort_array(F.collect_list("__item")).alias("__items"),
        F.first("__last", ignorenulls=True).alias("__last"),
        F.first("__label", ignorenulls=True).alias("__label"),
    )
    full = grouped.filter((F.col("__n") == length + 1) & (F.col("__entity") == F.col("__other")))
    return full.select(
        F.col("__entity").alias(entity),
        *[F.col(f"__last.{c}").alias(f"end_{c}") for c in order_by],
        F.transform("__items", lambda x: x["vec"]).alias("window"),
        F.col("__label").alias("label"),
    )


def latest_per_entity(
    df: DataFrame, entity: str, newest_first: Sequence[tuple[str, bool]], cols: Sequence[str]
) -> DataFrame:
    """Each entity's newest row, reduced to ``cols``.

    ``newest_first`` lists (column, descending) pairs; the row that is largest in that order wins.
    The pick is a ``max`` of a struct, a partial aggregation, so a hot entity costs no more than
    any other.
    """
    key_fields = []
    for i, (c, desc) in enumerate(newest_first):
        key = F.col(c) if desc else -F.col(c)
        key_fields.append(key.alias(f"k{i}"))
    best = F.max(F.struct(*key_fields, *[F.col(c).alias(f"v_{c}") for c in cols]))
    picked = df.groupBy(entity).agg(best.alias("__best"))
    return picked.select(entity, *[F.col(f"__best.v_{c}").alias(c) for c in cols])


def value_at_period(
    df: DataFrame, entity: str, period_col: str, period, col: str, order_by: str, default=0
) -> DataFrame:
    """Per entity, ``col`` of its first row (lowest ``order_by``) in a given period, or a default.

    Output: entity, ``col`` and ``has_row``; one aggregation over all rows, no join.
    """
    hit = F.when(F.col(period_col) == F.lit(period), F.struct(F.col(order_by).alias("o"), F.col(col).alias("v")))
    picked = df.groupBy(entity).agg(F.min(hit).alias("__hit"))
    return picked.select(
        entity,
        F.when(F.col("__hit").isNull(), F.lit(default).cast(df.schema[col].dataType))
        .otherwise(F.col("__hit.v"))
        .alias(col),
        F.col("__hit").isNotNull().alias("has_row"),
    )

"""Cumulative aggregates and as-of joins over histories of any length."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.times import DAY, period_number
from cinetally.operators.joins import lookup_join
from cinetally.operators.skew import HotKeys
from cinetally.workspace import checkpoint

# Column name -> aggregate that can also merge its partial results, such as F.sum, F.min or F.max.
Aggregations = Mapping[str, Callable[[str], Column]]

_MIN_TIME = -(2**63)


def cumulative_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    stretch: Column,
    folds: Aggregations,
    inclusive: bool,
) -> DataFrame:
    """Replace each column in `folds` with its aggregate over the key's preceding rows.

    `df` must have one row per key and non-null `order_col` value. `stretch` is a coarser bucket
    expression that increases with `order_col`. Each bucket is scanned independently, seeded with a
    row holding the aggregate of all preceding buckets, so no task processes all rows of a key.
    """
    df = df.withColumn("_stretch", stretch)
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        df.groupBy(*keys, "_stretch")
        .agg(*(fn(name).alias(name) for name, fn in folds.items()))
        .withColumns(
            {name: fn(name).over(preceding_buckets) for name, fn in folds.items()}
        )
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy(F.asc_nulls_first(order_col))
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        df.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumns(
            {name: fn(name).over(preceding_rows) for name, fn in folds.items()}
        )
        .filter(F.isnotnull(order_col))
        .drop("_stretch")
    )


def cumulative_aggregate_by_time(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    folds: Aggregations,
    inclusive: bool,
) -> DataFrame:
    """Replace each column in `folds` with its aggregate over the key's rows with earlier times.

    With `inclusive`, rows in the same second are included. Keys and times must not be null.
    Regular keys use a single window. Hot keys are pre-aggregated to one row per second,
    accumulated in parallel daily buckets, and joined back to their rows.
    """
    # Subtracting 1 from the minimum time would overflow. Null also sorts first and avoids that.
    sort_time = F.nullif(time_col, F.lit(_MIN_TIME))
    window = (
        Window.partitionBy(*keys)
        .orderBy(sort_time)
        .rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    has_frame = F.isnotnull(sort_time) | F.lit(inclusive)
    window_exprs = {
        name: F.when(has_frame, fn(name).over(window)) for name, fn in folds.items()
    }
    hot_keys = HotKeys.find(df, keys)
    if not hot_keys:
        return df.withColumns(window_exprs)

    hot_df = df.filter(hot_keys.is_hot())
    per_second = hot_df.groupBy(*keys, time_col).agg(
        *(fn(name).alias(name) for name, fn in folds.items())
    )
    day = period_number(F.col(time_col), DAY)
    cumulative = cumulative_aggregate(per_second, keys, time_col, day, folds, inclusive)
    return (
        df.filter(~hot_keys.is_hot())
        .withColumns(window_exprs)
        .unionByName(lookup_join(hot_df.drop(*folds), cumulative, [*keys, time_col]))
    )


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    event_time: str,
    history_time: str,
) -> DataFrame:
    """Join each event to the latest `history` row for its key at or before the event time.

    Ties within a second resolve to the row with the greatest values. Events with no match, or with
    a null key or time, get nulls. The inputs are unioned and scanned in time order, which avoids a
    range join.
    """
    value_cols = [
        history_time,
        *(c for c in history.columns if c not in (*keys, history_time)),
    ]
    is_matchable = F.least(*(F.isnotnull(name) for name in (*keys, event_time)))
    relevant_history = lookup_join(
        history.dropna(subset=[*keys, history_time]),
        events.select(*keys).distinct(),
        keys,
        "left_semi",
    )
    timeline = relevant_history.select(
        *keys, F.col(history_time).alias("_at"), F.struct(*value_cols).alias("_latest")
    ).unionByName(
        events.filter(is_matchable).select(
            *keys,
            F.col(event_time).alias("_at"),
            F.struct(*events.columns).alias("_event")
        ),
        allowMissingColumns=True,
    )
    aggs = {"_latest": F.max}
    matched = cumulative_aggregate_by_time(
        checkpoint(timeline), keys, "_at", aggs, inclusive=True
    )
    return (
        matched.filter(F.isnotnull("_event"))
        .select("_event.*", "_latest.*")
        .unionByName(events.filter(~is_matchable), allowMissingColumns=True)
    )

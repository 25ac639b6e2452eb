"""As-of joins and validity intervals for values that change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import zero_if_null
from tillwise.operators.joins import lookup_join, salted_join, union_by_name
from tillwise.operators.ordering import (
    BAND,
    forward_fill,
    assign_range_bands,
    top_per_group,
)
from tillwise.storage import materialize

# Keys with at most this many changes have their full history collected into one array.
SHORT_TIMELINE_THRESHOLD = 64


def as_of_join(
    facts: DataFrame,
    changes: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    hot_key_threshold: int = SHORT_TIMELINE_THRESHOLD,
) -> DataFrame:
    """Add ``value_col`` to each fact from its key's latest change at or before ``time_col``.

    Both tables have the columns ``key`` and ``time_col``; ``changes`` must be unique on that pair.
    Most keys change rarely, so their facts use a lookup in a short array. For hot keys, distinct
    fact timestamps are sorted together with the changes across many tasks and forward-filled, so
    no fact has to scan a long timeline.
    """
    changes = changes.select(key, F.struct(time_col, value_col).alias("change"))
    # Collecting one change beyond the threshold is enough to detect a hot key.
    timelines = materialize(
        top_per_group(changes, [key], ["change"], hot_key_threshold + 1)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("change")).alias("timeline"))
    )
    is_hot_key = zero_if_null(F.array_size("timeline")) > hot_key_threshold
    prior_changes = F.filter(
        "timeline", lambda change: change[time_col] <= F.col(time_col)
    )
    joined = salted_join(facts, timelines, [key], "left", salt_by=[time_col]).filter(
        ~is_hot_key
    )
    joined = joined.withColumn("change", F.try_element_at(prior_changes, F.lit(-1)))

    hot_keys = timelines.filter(is_hot_key).select(key)
    if not hot_keys.isEmpty():
        hot_facts, hot_changes = (
            df.join(hot_keys, key, "left_semi") for df in (facts, changes)
        )
        joined = union_by_name(
            joined, _as_of_join_by_sort(hot_facts, hot_changes, key, time_col)
        )
    return joined.select(*facts.columns, f"change.{value_col}")


def _as_of_join_by_sort(
    facts: DataFrame, changes: DataFrame, key: str, time_col: str
) -> DataFrame:
    events = union_by_name(
        facts.select(key, time_col),
        changes.withColumn(time_col, F.col("change")[time_col]),
    )
    # Group by a struct to force a shuffle; plain columns would reuse a prior join's key partitioning.
    timestamps = events.groupBy(F.struct(key, time_col).alias("at")).agg(
        F.max("change").alias("change")
    )
    effective_changes = forward_fill(
        timestamps.select("at.*", "change"), [key], [time_col], "change"
    )
    return lookup_join(facts, effective_changes, [key, time_col])


def merge_equal_runs(
    changes: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Merge each key's consecutive rows with the same ``value_col``, using null-safe equality.

    Each run has a ``row_count`` and is valid from ``valid_from`` until ``valid_to``, the start of
    the next run. Runs are first computed within range bands. Only a band's first and last run can
    continue into an adjacent band, so only those two are then merged per key.
    """
    band_window = Window.partitionBy(key, BAND).orderBy("valid_from")
    value_changed = (
        ~F.lag(F.struct(value_col)).over(band_window).eqNullSafe(F.struct(value_col))
    )
    band_runs = (
        assign_range_bands(changes, [key], [time_col])
        .withColumnRenamed(time_col, "valid_from")
        .withColumn("run", F.count_if(value_changed).over(band_window))
        .groupBy(key, BAND, "run", value_col)
        .agg(F.min("valid_from").alias("valid_from"), F.count("*").alias("row_count"))
        .withColumn("valid_to", F.lead("valid_from").over(band_window))
    )
    is_last_in_band = F.col("valid_to").isNull()
    is_boundary_run = (F.col("run") == 1) | is_last_in_band

    key_window = Window.partitionBy(key).orderBy("valid_from")
    continues_run = F.lag(is_last_in_band).over(key_window) & F.lag(value_col).over(
        key_window
    ).eqNullSafe(F.col(value_col))
    merged_boundary_runs = (
        band_runs.filter(is_boundary_run)
        .withColumn("run", F.count_if(~continues_run.eqNullSafe(True)).over(key_window))
        .withColumn(
            "valid_to", F.coalesce("valid_to", F.lead("valid_from").over(key_window))
        )
        .groupBy(key, "run", value_col)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("row_count").alias("row_count"),
        )
    )
    runs = union_by_name(band_runs.filter(~is_boundary_run), merged_boundary_runs)
    return runs.select(key, "valid_from", "valid_to", value_col, "row_count")

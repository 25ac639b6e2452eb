"""Revenue forecasts and target-miss risk per listed store for the 28 days after the report date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import (
    as_double,
    money,
    zero_if_null,
    safe_divide,
    total,
)
from tillwise.operators.joins import union_by_name
from tillwise.operators.kpis import STORE_DAY, daily_revenue
from tillwise.operators.periods import filter_days
from tillwise.session import bounded_tasks, get_max_parallelism
from tillwise.settings import DEFAULT_REPORT_DATE, DEFAULT_TARGETS, Targets
from tillwise.sources.tables import Tables
from tillwise.storage import materialize, tidy

HORIZON_DAYS = 28

# Exactly 52 weeks, so that year-over-year comparisons fall on the same weekday.
_YEAR_DAYS = 364
_HALF_LIFE_DAYS = 28
_DECAY = 0.5 ** (1 / _HALF_LIFE_DAYS)

_LOOKBACK_DAYS = (7, 28, 84)
_DAYS_PER_TASK = 400_000


def forecast_revenue(
    lines: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    report_date: date,
    freak_factor: float | None = None,
    max_season: float | None = None,
) -> DataFrame:
    """Compute a ``forecast`` per store and future day as the store's level times a seasonal factor.

    The level is an exponentially weighted moving average (EWMA) of daily revenue. Per-store data
    is too noisy, so weekly and annual seasonality are estimated across the whole chain.
    """
    days = daily_revenue(
        filter_days(lines, date.min, report_date), products
    ).withColumns(
        {
            "revenue": as_double("revenue"),
            "age": F.datediff(F.lit(report_date), "sale_day"),
        }
    )
    days = materialize(_clip_outliers(days, freak_factor) if freak_factor else days)
    age = F.col("age")
    levels = days.groupBy("store_id").agg(
        _revenue_ewma(age).alias("level"), F.max(age).alias("store_age")
    )
    factors = _compute_seasonal_factors(days, max_season).select(
        F.collect_list(F.struct("*"))
    )
    # Bias-correct the EWMA so that days before a store opened do not count as zero sales. Floor the
    # store's age at the half-life (or the chain's age, if lower) so one opening day cannot dominate.
    effective_age = F.greatest(
        "store_age", F.least("chain_age", F.lit(_HALF_LIFE_DAYS))
    )
    level = zero_if_null("level") / (1 - F.pow(F.lit(_DECAY), effective_age + 1))
    return (
        stores.join(levels, "store_id", "left")
        .withColumn("factors", factors.scalar())
        .select("store_id", "level", "store_age", F.inline("factors"))
        .select(
            "store_id",
            F.date_add(F.lit(report_date), F.col("ahead")).alias("forecast_day"),
            F.round(F.greatest(level * F.col("factor"), F.lit(0.0)), 2).alias(
                "forecast"
            ),
        )
    )


def _clip_outliers(days: DataFrame, freak_factor: float) -> DataFrame:
    """Clip daily revenue outliers so a mistyped quantity cannot skew the level or seasonality."""
    revenue = F.col("revenue")
    limit = freak_factor * F.percentile(F.abs(revenue), 0.99).over(
        Window.partitionBy("store_id")
    )
    return days.withColumn("revenue", F.greatest(-limit, F.least(revenue, limit)))


def _revenue_ewma(age: Column) -> Column:
    """Return an aggregate expression for the EWMA of daily revenue as of ``age`` 0."""
    return (1 - _DECAY) * total(
        F.pow(F.lit(_DECAY), age) * F.col("revenue"), where=age >= 0
    )


def _compute_seasonal_factors(days: DataFrame, max_season: float | None) -> DataFrame:
    """Compute the chain's expected revenue per day ``ahead`` as a ``factor`` of its current level.

    The annual factor is the mean daily revenue in the week around that day last year, divided by
    the level a year before the report date. Factors default to 1 without enough history.
    """
    age, days_ahead = F.col("age"), F.col("ahead")
    report_day = days.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("age")
    )
    chain_revenue = (
        union_by_name(days, report_day)
        .groupBy("age")
        .agg(F.sum("revenue").alias("revenue"))
    )

    weekday_revenue = total("revenue", where=(age + days_ahead) % 7 == 0)
    weekday_factor = F.when(
        F.max(age) >= 4 * 7, safe_divide(7 * weekday_revenue, total("revenue"))
    )
    prior_year_week_revenue = total(
        "revenue", where=F.abs(age + days_ahead - _YEAR_DAYS) <= 3
    )
    # The prior-year level is only reliable if the chain had sales on most days in its window.
    prior_year_day_count = F.count_if(
        age.between(_YEAR_DAYS, _YEAR_DAYS + 4 * _HALF_LIFE_DAYS)
    )
    has_prior_year = prior_year_day_count > 3 * _HALF_LIFE_DAYS
    annual_factor = F.when(
        has_prior_year,
        safe_divide(prior_year_week_revenue, 7 * _revenue_ewma(age - _YEAR_DAYS)),
    )
    annual_factor = F.greatest(F.coalesce(annual_factor, F.lit(1.0)), F.lit(0.0))
    if max_season:
        annual_factor = F.least(
            F.greatest(annual_factor, F.lit(1 / max_season)), F.lit(max_season)
        )
    weekday_factor = F.greatest(F.coalesce(weekday_factor, F.lit(1.0)), F.lit(0.0))
    return (
        chain_revenue.withColumn(
            "ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS)))
        )
        .groupBy("ahead")
        .agg(
            (weekday_factor * annual_factor).alias("factor"),
            F.max(age).alias("chain_age"),
        )
    )


def predict_target_misses(
    lines: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    report_date: date,
    target: float,
) -> DataFrame:
    """Return the ``risk`` of revenue below ``target``, and the outcome, per store and future day.

    Trains a logistic regression on every day from each store's first sale through the report
    date. To avoid data leakage, features use only the weekday and earlier days, which is what
    would be known at the start of each day.
    """
    horizon_end = report_date + timedelta(days=HORIZON_DAYS)
    spark = lines.sparkSession
    with bounded_tasks(spark, lines.count()):
        revenue = materialize(
            daily_revenue(filter_days(lines, date.min, horizon_end), products)
        )
        opening_dates = revenue.groupBy("store_id").agg(
            F.min("sale_day").alias("opened")
        )
        date_spine = F.explode(
            F.sequence(F.least("opened", F.lit(report_date)), F.lit(horizon_end))
        )
        days = materialize(
            stores.join(opening_dates, "store_id", "left")
            .repartition(get_max_parallelism(spark), F.xxhash64("store_id"))
            .select("store_id", date_spine.alias("sale_day"))
            .join(revenue, list(STORE_DAY), "left")
            .withColumn("missed", zero_if_null("revenue") < money(target))
            .select(*STORE_DAY, "missed", _history_features().alias("features"))
        )
    days = days.withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.col("missed").cast("double"),
        }
    )
    if days.isEmpty():
        return days.select(*STORE_DAY, "missed", F.col("label").alias("risk"))

    is_training = F.col("sale_day") <= report_date
    estimator = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=25, tol=1e-4
    )
    predictions = estimator.fit(
        _repartition_for_training(days.filter(is_training))
    ).transform(days.filter(~is_training))
    risk = F.round(vector_to_array(F.col("probability"))[1], 4)
    return predictions.select(*STORE_DAY, "missed", risk.alias("risk"))


def _repartition_for_training(days: DataFrame) -> DataFrame:
    """Repartition based on row count, because features are much larger in memory than on disk."""
    parallelism = days.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, 1 + days.count() // _DAYS_PER_TASK)
    return days.repartition(num_partitions, *STORE_DAY).sortWithinPartitions(*STORE_DAY)


def _history_features() -> Column:
    """Build features: one-hot weekday and trailing log-odds of meeting target and having sales."""
    features = [
        (F.weekday("sale_day") == weekday).cast("double") for weekday in range(6)
    ]
    for lookback in _LOOKBACK_DAYS:
        window = (
            Window.partitionBy("store_id")
            .orderBy("sale_day")
            .rowsBetween(-lookback, -1)
        )
        for count in (
            F.count_if(~F.col("missed")).over(window),
            F.count("revenue").over(window),
        ):
            features.append(F.log((count + 0.5) / (lookback - count + 0.5)))
    return F.array(*features)


@tidy
def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    freak_factor: float | None = None,
    max_season: float | None = None,
) -> DataFrame:
    """Forecast each listed store's daily revenue for the next 28 days.

    By default, all history through the report date is used unadjusted. Stores with no sales are
    forecast at 0. To guard against mistyped quantities, ``freak_factor`` clips daily revenue to
    that multiple of the store's 99th percentile; ``max_season`` bounds the annual seasonal factor.
    """
    tables = Tables(spark, data_dir)
    inputs = tables.lines, tables.products, tables.stores
    return forecast_revenue(*inputs, report_date, freak_factor, max_season)


@tidy
def target_miss_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    targets: Targets = DEFAULT_TARGETS,
) -> DataFrame:
    """Predict each store's probability of missing the daily revenue target.

    For each of the 28 days after the report date, ``risk`` uses only data known at the start of
    that day. ``missed`` is the outcome according to the available sales lines, for model evaluation.
    """
    tables = Tables(spark, data_dir)
    target = targets.daily.revenue
    return predict_target_misses(
        tables.lines, tables.products, tables.stores, report_date, target
    )

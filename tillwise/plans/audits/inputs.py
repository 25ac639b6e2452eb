"""Data quality checks for input problems that the report would silently ignore."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import sale_day
from tillwise.functions.numbers import zero_if_null, total
from tillwise.functions.text import normalize_for_matching
from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.operators.pricing import with_revenue
from tillwise.session import bounded_tasks
from tillwise.sources.schemas import LINE_COLUMNS
from tillwise.sources.tables import Tables
from tillwise.storage import materialize, tidy

_REPORT_TABLES = ("till_lines", "products", "stores", "recipients")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact counts per column, scanning and aggregating each separately."""

    def profile_column(name: str, data_type: str) -> DataFrame:
        value, frequency = F.col("value"), F.col("count")
        is_padded = (
            (value == "") | (F.trim(value) != value) if data_type == "string" else False
        )
        value_counts = df.groupBy(df[name].alias("value")).count()
        return value_counts.select(
            F.lit(name).alias("column_name"),
            total(frequency).alias("row_count"),
            total(frequency, where=value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_count"),
            zero_if_null(F.max(F.when(value.isNotNull(), frequency))).alias(
                "top_count"
            ),
            total(frequency, where=F.lit(is_padded)).alias("padded_count"),
        )

    return union_by_name(
        *(profile_column(name, data_type) for name, data_type in df.dtypes)
    )


def find_unmatched_ids(
    lines: DataFrame, lookup_df: DataFrame, column: str
) -> DataFrame:
    """Return the ids in ``lines`` that are missing from ``lookup_df``, with suggested matches."""
    id_stats = (
        filter_not_null(lines, column)
        .groupBy(column)
        .agg(
            F.count("*").alias("line_count"),
            total("quantity").alias("units"),
            F.min("sale_date").alias("first_seen"),
            F.max("sale_date").alias("last_seen"),
        )
    )
    known_ids = lookup_df.select(column, F.lit(True).alias("is_listed")).distinct()
    unmatched = id_stats.join(known_ids, column, "left").filter(
        F.col("is_listed").isNull()
    )
    normalized_id = normalize_for_matching(F.col(column))
    suggestions = lookup_df.groupBy(normalized_id.alias("loose")).agg(
        F.min(column).alias("suggestion")
    )
    with_suggestions = lookup_join(
        unmatched.withColumn("loose", normalized_id), suggestions, ["loose"]
    )
    return with_suggestions.drop("loose", "is_listed").withColumnRenamed(
        column, "id_value"
    )


def find_duplicate_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each duplicated line that has a sale code, with the revenue of its extra copies."""
    # Duplicates are rare. A first pass shuffles only a hash per line to find candidates, and the
    # exact comparison runs only on those.
    hashed_lines = filter_not_null(lines, "sales_code").withColumn(
        "digest", F.xxhash64(*LINE_COLUMNS)
    )
    candidates = materialize(
        hashed_lines.groupBy("digest").count().filter(F.col("count") > 1)
    )
    duplicates = (
        hashed_lines.join(candidates, "digest", "left_semi")
        .groupBy(*LINE_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("received_at").alias("arrivals"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("copies") > 1)
    )
    excess_revenue = zero_if_null((F.col("copies") - 1) * F.col("revenue")).cast(
        "double"
    )
    return with_revenue(duplicates, products).select(
        *duplicates.columns, excess_revenue.alias("excess_revenue")
    )


@tidy
def conflicting_codes(lines: DataFrame) -> DataFrame:
    """Return the sale codes that occur in more than one store or on more than one day."""
    occurrences = filter_not_null(lines, "sales_code").select(
        "sales_code", "store_id", sale_day().alias("day")
    )
    store_day_counts = occurrences.distinct().groupBy("sales_code").count()
    with bounded_tasks(lines.sparkSession, lines.count()):
        candidates = materialize(store_day_counts.filter(F.col("count") > 1))
        return materialize(
            occurrences.join(candidates, "sales_code", "left_semi")
            .groupBy("sales_code")
            .agg(
                F.count_distinct("store_id").alias("store_count"),
                F.count_distinct("day").alias("day_count"),
                F.min("day").alias("first_day"),
                F.max("day").alias("last_day"),
                F.count("*").alias("line_count"),
            )
            .filter((F.col("store_count") > 1) | (F.col("day_count") > 1))
        )


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the report's four input tables, with one row per column.

    ``top_count`` is the frequency of the most common value, revealing duplicate ids and hot keys.
    ``padded_count`` counts strings that are empty or have surrounding spaces, which will not match.
    """
    tables = Tables(spark, data_dir)
    profiles = [
        profile_columns(tables.read(name)).select(F.lit(name).alias("table_name"), "*")
        for name in _REPORT_TABLES
    ]
    return union_by_name(*profiles)


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the store and product ids on sales lines that are missing from their lookup tables.

    The report silently excludes their revenue. A ``suggestion`` is a known id that differs only
    in surrounding spaces and ASCII case.
    """
    tables = Tables(spark, data_dir)
    unmatched_dfs = [
        find_unmatched_ids(tables.lines, lookup_df, f"{kind}_id").select(
            F.lit(kind).alias("kind"), "*"
        )
        for kind, lookup_df in (("store", tables.stores), ("product", tables.products))
    ]
    return union_by_name(*unmatched_dfs)


def repeated_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate scans or uploads inflate revenue.

    Returns one row per group of identical lines. Duplicates received together suggest a till
    error, while multiple ``arrivals`` suggest a repeated upload.
    """
    tables = Tables(spark, data_dir)
    return find_duplicate_lines(tables.received_lines, tables.products)


def sale_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sale codes that span multiple stores or days and so cannot identify one sale.

    A store that reuses a code has two sales counted as one, which inflates its average ticket.
    """
    return conflicting_codes(Tables(spark, data_dir).lines)

"""Select report recipients and the stores they manage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.filters import filter_not_null
from tillwise.operators.joins import lookup_join
from tillwise.settings import BOARD


def manager_recipients(recipients: DataFrame) -> DataFrame:
    """Return all non-board recipients, including those with a null store id."""
    return recipients.filter(~F.col("store_id").eqNullSafe(BOARD))


def board_recipient(recipients: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the first board recipient in each mailing list, if there is one."""
    board_groups = recipients.filter(F.col("store_id") == BOARD).groupBy(*scope)
    first_rows = board_groups.agg(
        F.min_by(F.struct(*recipients.columns), "source_row").alias("first")
    )
    return filter_not_null(first_rows, "first").select("first.*")


def get_managed_store_ids(
    recipients: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct store ids in the mailing list, even those not in the stores table."""
    return (
        recipients.filter(F.col("store_id") != BOARD)
        .select(*scope, "store_id")
        .distinct()
    )


def filter_managed_stores(
    df: DataFrame, recipients: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the rows for managed stores. Multiple recipients do not duplicate rows."""
    return lookup_join(
        df, get_managed_store_ids(recipients, scope), [*scope, "store_id"], "left_semi"
    )

"""The outbox: a table of finished messages for a mailer to send. Nothing here sends mail."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.naming import numbered_paths
from tillwise.functions.text import has_placeholder, redirect_address
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.operators.recipients import board_recipient, manager_recipients
from tillwise.settings import BOARD, DEFAULT_MAIL, DEFAULT_REPORT_DATE, MailSettings
from tillwise.sinks.tables import SavedTable
from tillwise.sources.tables import Tables


def resolve_attachments(
    messages: DataFrame, manifest: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Resolve each message's ``wanted`` workbooks into written ``attachments`` and ``missing``.

    The join key is the store rather than the path, because a message's expected path may point
    to the file written for another store with the same name.
    """
    join_keys = [*scope, "store_id"]
    file_paths = numbered_paths(F.col("file_path"), F.col("file_count"))
    written_files = manifest.groupBy(*join_keys).agg(
        F.flatten(F.sort_array(F.collect_list(file_paths))).alias("attachments")
    )
    attachments = F.coalesce("attachments", F.array().cast("array<string>"))
    return lookup_join(messages, written_files, join_keys).withColumns(
        {"attachments": attachments, "missing": F.array_except("wanted", attachments)}
    )


def assemble_outbox(
    messages: DataFrame,
    manifest: DataFrame,
    mail: MailSettings,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Resolve addresses and attachments. Messages with a missing workbook are still included."""
    address = redirect_address(
        F.col("recipient"), mail.test_address, mail.placeholder_domain
    )
    return resolve_attachments(messages, manifest, scope).select(
        *scope,
        "source_row",
        "store_id",
        F.when(F.col("store_id") == BOARD, "board").otherwise("manager").alias("kind"),
        F.lit(mail.sender).alias("sender"),
        address.alias("recipient"),
        "subject",
        "body",
        "attachments",
        "missing",
    )


def get_delivery_states(
    recipients: DataFrame, mail_log: DataFrame, report_date: date
) -> DataFrame:
    """Derive the delivery ``state`` of each message due for a report date from the mail log."""
    addressee = F.struct("store_id", "email").alias("addressee")
    expected_messages = union_by_name(
        manager_recipients(recipients), board_recipient(recipients)
    )
    expected_messages = expected_messages.select("source_row", addressee)
    attempts = mail_log.filter(F.col("report_date") == report_date)
    attempts = attempts.select(
        "attempt_id", "logged_at", "outcome", addressee
    ).distinct()
    history = (
        union_by_name(expected_messages, attempts)
        .groupBy("addressee")
        .agg(
            F.min("source_row").alias("first_row"),
            F.count_if(F.col("outcome") == "failed").alias("failed_attempts"),
            F.min(F.when(F.col("outcome") == "sent", F.col("logged_at"))).alias(
                "sent_at"
            ),
        )
    )
    email = F.col("addressee.email")
    state = (
        F.when(F.col("sent_at").isNotNull(), "done")
        .when(email.isNull() | (F.trim(email) == ""), "no_address")
        .when(F.col("first_row") < F.col("source_row"), "duplicate")
        .otherwise("pending")
    )
    return lookup_join(expected_messages, history, ["addressee"]).select(
        "source_row", "addressee.*", state.alias("state"), "failed_attempts", "sent_at"
    )


def redirect_addresses(
    spark: SparkSession, data_dir: str, *, mail: MailSettings = DEFAULT_MAIL
) -> DataFrame:
    """Show where a dry run would send each message.

    Only placeholders go to the test inbox. A row that is not ``redirected`` reaches a real person.
    """
    email = F.col("email")
    domain = mail.placeholder_domain
    return Tables(spark, data_dir).recipients.select(
        "source_row",
        "store_id",
        redirect_address(email, mail.test_address, domain).alias("recipient"),
        has_placeholder(email, domain).alias("redirected"),
    )


def outbox_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = DEFAULT_REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Find and requeue unsent messages after an interrupted mailer run.

    Each message is ``done``, has ``no_address``, is a ``duplicate`` of an earlier row, or is
    ``pending``. Pending messages are saved to the mail queue, overwriting any existing partition
    for that date.
    """
    tables = Tables(spark, data_dir)
    states = get_delivery_states(
        tables.recipients, tables.read("mail_log"), report_date
    )
    mail_queue = SavedTable.under(spark, output_dir, "mail_queue").part(
        "report_date", report_date
    )
    mail_queue.save(states.filter(F.col("state") == "pending"))
    return states

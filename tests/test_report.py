"""Test the daily report on the small chain dataset against hand-calculated values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.samples import line
from tests.samples import SMALL_CHAIN_DATE as DAY
from tests.support import rows
from tillwise.plans.report import board, detail, messages, run, scorecard
from tillwise.plans.report.outbox import outbox_resume
from tillwise.settings import DEFAULT_MAIL, MailSettings, PeriodTargets, Targets
from tillwise.sinks.tables import SavedTable
from tillwise.sources.tables import ReportInputs, Tables

RUN_DAY = date(2024, 3, 2)


def extract_visible_text(markup: str) -> str:
    return " ".join(ElementTree.fromstring(markup).itertext())


def test_computes_daily_and_ytd_kpis(spark, small_chain):
    assert rows(scorecard.period_kpis(spark, small_chain, report_date=DAY)) == [
        ("daily", "S01", 1000, 4, 2, 500),
        ("daily", "S02", 250, 2, 2, 125),
        ("daily", "S03", 250, 2, 2, 125),
        ("daily", "S99", 2000, 1, 1, 2000),
        ("ytd", "S01", 1_651_000, 5, 3, 1_651_000 / 3),
        ("ytd", "S02", 450, 3, 3, 150),
        ("ytd", "S03", 250, 2, 2, 125),
        ("ytd", "S04", 300, 1, 1, 300),
        ("ytd", "S06", 0, 1, 1, 0),
        ("ytd", "S99", 2000, 1, 1, 2000),
    ]


def test_duplicate_product_doubles_its_revenue_but_is_counted_once(spark, chain_with):
    products = samples.make_small_chain()["products"]
    data_dir = chain_with(products=products + products[:1])
    kpis = scorecard.period_kpis(spark, data_dir, report_date=DAY)
    assert rows(kpis)[0] == ("daily", "S01", 1500, 4, 2, 750)


def test_average_ticket_is_null_without_sales_codes(spark, chain_with):
    data_dir = chain_with(till_lines=[line(None, "2024-03-01", "S01", "X1", 1)])
    kpis = scorecard.period_kpis(spark, data_dir, report_date=DAY)
    assert rows(kpis)[0] == ("daily", "S01", 500, 1, 0, None)


def test_scorecard_statuses(spark, small_chain):
    result = scorecard.store_scorecard(spark, small_chain, report_date=DAY)
    assert rows(result.groupBy("status").count()) == [
        ("green", 5),
        ("no_data", 12),
        ("red", 13),
    ]
    assert set(rows(result.filter("status = 'no_data'"), "store_id")) == {
        ("S04",),
        ("S05",),
    }
    below_target_df = result.filter("store_id = 'S01' AND status = 'red'")
    assert rows(below_target_df, "period", "kpi") == [("ytd", "distinct_products")]


def test_targets_are_configurable(spark, small_chain):
    low_targets = Targets(
        daily=PeriodTargets(250, 2, 125), ytd=PeriodTargets(250, 2, 125)
    )
    result = scorecard.store_scorecard(
        spark, small_chain, report_date=DAY, targets=low_targets
    )
    assert rows(result.groupBy("status").count()) == [("green", 18), ("no_data", 12)]


def test_whole_day_scorecard_includes_intraday_lines_and_inactive_store_ytd(
    spark, small_chain
):
    result = scorecard.whole_day_scorecard(spark, small_chain, report_date=DAY)
    revenue = result.filter("kpi = 'revenue' AND store_id IN ('S02', 'S04')")
    assert rows(revenue, "store_id", "period", "value") == [
        ("S02", "daily", 750),
        ("S02", "ytd", 950),
        ("S04", "daily", None),
        ("S04", "ytd", 300),
    ]


def test_worst_store_breaks_ties_by_highest_id_and_excludes_inactive_stores(
    spark, small_chain
):
    summary = board.board_summary(spark, small_chain, report_date=DAY)
    assert rows(
        summary, "period", "best_store_name", "worst_store_name", "store_count"
    ) == [
        ("daily", "North Market", "The Old Mill", 3),
        ("ytd", "North Market", "Sample Room", 5),
    ]


def test_equal_average_tickets_tie_despite_floating_point_error(spark, chain_with):
    stores = ["S01", "S02", "S02", "S02"]
    sales = [
        line(code, "2024-03-01", store, "X", 1) for code, store in enumerate(stores)
    ]
    data_dir = chain_with(till_lines=sales, products=[("X", "Belt", Decimal("100.10"))])
    rankings = board.kpi_rankings(spark, data_dir, report_date=DAY)
    avg_tickets = rankings.filter("period = 'daily' AND kpi = 'avg_ticket'")
    first, second = rows(avg_tickets, "position", "value")
    assert first[1] < second[1]


def test_manager_message_includes_daily_and_ytd_tables(spark, chain_with):
    data_dir = chain_with(stores=[("S01", "A & <B>")])
    mail = MailSettings(sign_off="R&D")
    messages_df = messages.manager_messages(spark, data_dir, report_date=DAY, mail=mail)
    by_store = {message.store_id: message for message in messages_df.collect()}
    assert by_store["S01"].subject == "OnePage 2024/03/01 - A & <B>"
    assert "A &amp; &lt;B&gt;" in by_store["S01"].body
    visible_text = extract_visible_text(by_store["S01"].body)
    for expected in (
        "Ari",
        "03/01",
        "Daily Values",
        "YTD Values",
        "$550,333.33",
        "120",
        "R&D",
    ):
        assert expected in visible_text
    assert by_store["S01"].body.count("color:green") == by_store["S01"].green_count == 5
    assert extract_visible_text(by_store["S04"].body).count("n/a") == 7


def test_markup_is_well_formed_for_arbitrary_names(spark, messy_chain):
    for table in messages.kpi_table_html(spark, messy_chain).collect():
        cells = [
            e.text
            for e in ElementTree.fromstring(table.html).iter()
            if e.tag in ("th", "td")
        ]
        assert "|".join(cells) == table.cell_text
        assert table.html.count("color:red") == table.colours.count("red")
    for message in run.message_outbox(spark, messy_chain).collect():
        assert "11/29" in extract_visible_text(message.body)


def test_board_message_is_generated_for_day_without_sales(spark, small_chain):
    [message] = messages.board_message(
        spark, small_chain, report_date=date(2024, 2, 15)
    ).collect()
    assert (message.best_daily, message.worst_daily) == (None, None)
    assert message.best_ytd == "North Market: $1,650,000.00"
    for expected in ("02/15", "2024", message.best_ytd, "Sample Room: $0.00"):
        assert expected in extract_visible_text(message.body)


def test_no_board_message_without_board_recipient(spark, chain_with):
    data_dir = chain_with(recipients=[(1, "Board", None, None)])
    assert messages.board_message(spark, data_dir, report_date=DAY).isEmpty()


def test_run_writes_all_outputs_and_rerun_overwrites_only_its_date(
    spark, small_chain, tmp_path
):
    def run_report(day: date) -> dict[str, int]:
        counts = run.daily_report_run(
            spark, small_chain, run_date=day, output_dir=str(tmp_path)
        )
        return dict(rows(counts, "output_name", "row_count"))

    assert run_report(date(2024, 1, 1))["ytd_sales_detail"] == 1
    for _ in range(2):
        assert run_report(RUN_DAY) == {
            "store_scorecard": 30,
            "ytd_sales_detail": 11,
            "store_workbooks": 4,
            "ranking_workbooks": 8,
            "message_outbox": 6,
        }
    outbox = SavedTable.under(spark, str(tmp_path), "outbox").read()
    assert rows(outbox.groupBy("report_date").count()) == [
        (date(2023, 12, 31), 6),
        (DAY, 6),
    ]

    by_store = {
        row.store_id: row
        for row in outbox.filter(F.col("report_date") == DAY).collect()
    }
    assert by_store["S01"].recipient == "qa+ari@inbox.example"
    assert by_store["S03"].recipient == "cy@example.org"
    assert by_store["S03"].attachments == [
        "the_old_mill/the_old_mill_2024_03_01_sales.xlsx"
    ]
    assert by_store["S05"].missing == [
        "quiet_corner/quiet_corner_2024_03_01_sales.xlsx"
    ]
    paths = [path for message in by_store.values() for path in message.attachments]
    assert len(paths) == 6 and all(
        (tmp_path / "workbooks" / p).is_file() for p in paths
    )


def test_store_name_collision_does_not_attach_wrong_workbook(spark, chain_with):
    data_dir = chain_with(stores=[("S01", "Twin"), ("S05", "TWIN")])
    outbox = run.message_outbox(spark, data_dir, report_date=DAY).filter(
        "source_row IN (1, 5)"
    )
    assert rows(outbox, "source_row", "attached_count", "missing_count") == [
        (1, 1, 0),
        (5, 0, 1),
    ]


def test_failed_run_publishes_no_messages(spark, small_chain, tmp_path, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("the disk is full")

    settings = {"run_date": RUN_DAY, "output_dir": str(tmp_path)}
    outbox = SavedTable.under(spark, str(tmp_path), "outbox")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(run.exports, "export_store_workbooks", raise_disk_full)
        run.daily_report_run(spark, small_chain, **settings)
    assert not outbox.exists()
    run.daily_report_run(spark, small_chain, **settings)
    assert outbox.read().count() == 6
    assert SavedTable.under(spark, str(tmp_path), "scorecard").read().count() == 30


@pytest.mark.parametrize("setting", ["sender", "test_address"])
@pytest.mark.parametrize("address", [None, "", " ", "nobody"])
def test_missing_or_invalid_address_is_rejected(setting, address):
    with pytest.raises(ValueError, match=setting):
        MailSettings(**{setting: address})


def test_missing_column_fails_validation_before_any_write(spark, small_chain, tmp_path):
    tables = Tables(spark, small_chain)
    for name in ("till_lines", "products", "stores", "recipients"):
        incomplete_df = tables.read(name).drop("received_at", "email")
        incomplete_df.write.parquet(f"{tmp_path}/in/{name}.parquet")
    with pytest.raises(ValueError, match="recipients lacks the columns email"):
        run.daily_report_run(
            spark, str(tmp_path / "in"), output_dir=str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_report_accepts_dataframes_with_other_id_types(spark, small_chain, tmp_path):
    tables = Tables(spark, small_chain)
    lines = tables.lines.withColumns(
        {
            "sales_code": F.concat(F.lit("T-"), "sales_code"),
            "quantity": F.expr("quantity * 0.5"),
        }
    )
    inputs = ReportInputs.of(lines, tables.products, tables.stores, tables.recipients)
    report = run.run_daily_report(inputs, DAY, str(tmp_path), DEFAULT_MAIL)
    assert rows(report.rankings, "period", "position", "revenue")[0] == (
        "daily",
        1,
        500,
    )


def test_rerun_on_empty_input_clears_only_its_snapshot(
    spark, small_chain, empty_chain, tmp_path
):
    archive = SavedTable(spark, str(tmp_path))
    for data_dir, day in (
        (small_chain, date(2024, 2, 15)),
        (small_chain, DAY),
        (empty_chain, DAY),
    ):
        detail.save_snapshot(Tables(spark, data_dir).report_inputs(), day, archive)
    assert rows(archive.read().groupBy("report_date").count()) == [
        (date(2024, 2, 15), 3)
    ]


def test_outbox_resume_is_idempotent(spark, messy_chain, tmp_path):
    for _ in range(2):
        states = outbox_resume(spark, messy_chain, output_dir=str(tmp_path))
    queued = rows(
        SavedTable.under(spark, str(tmp_path), "mail_queue").read(), "source_row"
    )
    assert queued and queued == rows(states.filter("state = 'pending'"), "source_row")

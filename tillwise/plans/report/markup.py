"""Text and HTML templates for the daily report emails, rendered as column expressions.

All markup is well-formed XML as well as HTML, and all text from the data is escaped.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.dates import format_report_date
from tillwise.functions.numbers import format_count, format_currency
from tillwise.functions.text import escape_html, format_template, na_if_null
from tillwise.operators.scoring import Score, scores
from tillwise.settings import Targets

# Labels and status symbol for the KPI tables.
TITLES = {"daily": "Daily Values", "ytd": "YTD Values"}
VALUE_HEADINGS = {"daily": "Day Value", "ytd": "Year Value"}
KPI_LABELS = {
    "revenue": "Revenue",
    "distinct_products": "Distinct Products",
    "avg_ticket": "Avg Ticket",
}
MARK = "◙"

_TABLE_TEMPLATE = (
    '<table rules="rows" cellpadding="6" style="min-width:20em;text-align:right">'
    '<caption style="font-weight:bold;text-align:left">{title}</caption>'
    "<tr>{headings}</tr>{rows}</table>"
)
_ROW_TEMPLATE = (
    "<tr><td>{label}</td><td>{value}</td><td>{target}</td>"
    '<td style="color:{colour}">{mark}</td></tr>'
)
_EMAIL_TEMPLATE = (
    '<div style="font-family:Arial,sans-serif">{content}<p>{sign_off}</p></div>'
)
_MANAGER_TEMPLATE = (
    "<p>Hello {name},</p>"
    "<p>This is how <b>{store}</b> did on {day}, and how its year stands.</p>"
    '<div style="display:inline-block;margin:0 2em 1em 0">{daily}</div>'
    '<div style="display:inline-block">{ytd}</div>'
    "<p>The workbook lists the sales behind these figures.</p>"
)
_BOARD_TEMPLATE = (
    "<p>To the directors,</p>"
    "<p>These stores lead and trail the chain in revenue.</p>"
    "<h3>On {day}</h3>{daily}<h3>In {year} so far</h3>{ytd}"
    "<p>The two workbooks hold the complete rankings.</p>"
)
_BEST_WORST_TEMPLATE = (
    "<dl><dt>Highest</dt><dd>{best}</dd><dt>Lowest</dt><dd>{worst}</dd></dl>"
)


def _to_html_text(text: Column) -> Column:
    return escape_html(na_if_null(text))


def _headings(period: str) -> list[str]:
    return ["Indicator", VALUE_HEADINGS[period], "Target", "Scenario"]


def _cells(score: Score) -> dict[str, Column]:
    formatter = format_count if score.kpi == "distinct_products" else format_currency
    return {
        "label": F.lit(KPI_LABELS[score.kpi]),
        "value": na_if_null(formatter(score.value)),
        "target": formatter(score.target),
        "mark": F.lit(MARK),
    }


def kpi_cells(period: str, targets: Targets) -> list[Column]:
    """Return the cell text of a period's KPI table in row-major order, headings first."""
    body = [
        cell for score in scores(targets, [period]) for cell in _cells(score).values()
    ]
    return [*map(F.lit, _headings(period)), *body]


def render_kpi_table(period: str, targets: Targets) -> Column:
    """Render a period's KPI table for a ``kpis.pivot_kpis`` row. Missing data is marked gray."""
    rows = [
        format_template(
            _ROW_TEMPLATE,
            colour=F.replace(score.status, F.lit("no_data"), F.lit("gray")),
            **_cells(score),
        )
        for score in scores(targets, [period])
    ]
    headings = "".join(f"<th>{heading}</th>" for heading in _headings(period))
    return format_template(
        _TABLE_TEMPLATE, title=TITLES[period], headings=headings, rows=F.concat(*rows)
    )


def render_manager_body(
    first_name: Column,
    store_name: Column,
    report_date: date,
    targets: Targets,
    sign_off: str,
) -> Column:
    """Render the manager's email body for a ``kpis.pivot_kpis`` row; never null."""
    content = format_template(
        _MANAGER_TEMPLATE,
        name=_to_html_text(first_name),
        store=_to_html_text(store_name),
        day=format_report_date(report_date, "short"),
        daily=render_kpi_table("daily", targets),
        ytd=render_kpi_table("ytd", targets),
    )
    return format_template(
        _EMAIL_TEMPLATE, content=content, sign_off=_to_html_text(F.lit(sign_off))
    )


def format_store_revenue(store: Column) -> Column:
    """Format a struct with ``store_name`` and ``revenue`` fields as ``NAME: AMOUNT``."""
    name = na_if_null(store["store_name"])
    amount = format_currency(store["revenue"])
    return format_template("{name}: {amount}", name=name, amount=amount)


def render_board_body(report_date: date, sign_off: str) -> Column:
    """Render the board's email body from columns ``best_daily``, ... ``worst_ytd``; never null."""

    def render_best_worst(period: str) -> Column:
        best = F.col(f"best_{period}")
        worst = F.col(f"worst_{period}")
        return format_template(
            _BEST_WORST_TEMPLATE, best=_to_html_text(best), worst=_to_html_text(worst)
        )

    content = format_template(
        _BOARD_TEMPLATE,
        day=format_report_date(report_date, "short"),
        year=format_report_date(report_date, "year"),
        daily=render_best_worst("daily"),
        ytd=render_best_worst("ytd"),
    )
    return format_template(
        _EMAIL_TEMPLATE, content=content, sign_off=_to_html_text(F.lit(sign_off))
    )

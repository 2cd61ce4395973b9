"""Compute the executive report from a warehouse and write it to a folder."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from paylens.analytics import report
from paylens.analytics.national import period_totals
from paylens.functions import labels
from paylens.operators.totals import combine_single_rows, sum_by
from paylens.runtime import new_work_folder, pin, run_concurrently
from paylens.schema import DISTRICT
from paylens.sources.files import write_text
from paylens.sources.tables import write_and_reread
from paylens.sources.warehouse import Source, read_tables, table_path

log = logging.getLogger(__name__)

_LIST_TITLES = {
    "top_states": "Largest states",
    "bottom_states": "Smallest states",
    "regions": "Regions",
    "categories": "Payment categories",
    "top_districts": "Largest districts",
    "insurance_states": "States by insurance premium",
    "top_brands": "Device brands by users",
}


def executive_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the report to ``target``, overwriting any existing one, and return its headline row.

    Writes the ``headline``, ``mix`` and ``rankings`` tables for downstream tools, and a
    human-readable version of the same metrics to ``report.md``.
    """
    report_dir = target or new_work_folder(spark, "report")
    all_time_source, period_source = _build_summaries(spark, source)
    table_builders = {
        "headline": lambda: combine_single_rows(
            report.payment_figures(spark, period_source),
            report.state_concentration(spark, all_time_source),
            report.insurance_figures(spark, source),
            report.engagement_figures(spark, source),
        ),
        "mix": lambda: combine_single_rows(
            report.mix_shift(spark, period_source),
            report.top_fifth_of_districts(spark, all_time_source),
        ),
        "rankings": lambda: report.report_rankings(spark, all_time_source).coalesce(1),
    }

    def write_report_table(name: str) -> DataFrame:
        return write_and_reread(
            table_builders[name](), table_path(report_dir, name), source
        )

    headline, mix, rankings = run_concurrently(
        spark, write_report_table, table_builders
    )
    write_text(
        spark,
        f"{report_dir}/report.md",
        _render_markdown(combine_single_rows(headline, mix), rankings),
    )
    log.info("Wrote the report to %s", report_dir)
    return headline


def _build_summaries(spark: SparkSession, source: Source) -> tuple[Source, Source]:
    """Pre-aggregate payments into two sources: all-time totals and national totals per period."""
    names = (
        "agg_transaction",
        "map_transaction",
        "agg_insurance",
        "agg_user_device",
        "dim_state",
    )
    transactions, districts, *other_tables = read_tables(spark, source, *names)
    totals = [
        period_totals(transactions, "category"),
        sum_by(transactions, ["state", "category"], "txn_count", "txn_amount"),
        sum_by(districts, DISTRICT, "txn_count", "txn_amount"),
    ]
    period_df, *all_time_dfs = run_concurrently(spark, pin, totals)
    return dict(zip(names, [*all_time_dfs, *other_tables])), {
        "agg_transaction": period_df
    }


def _render_markdown(metrics_df: DataFrame, rankings: DataFrame) -> str:
    """Render the single metrics row and the rankings (a few dozen rows) as Markdown."""
    metric_cols = {
        "Years covered": expr("y_first || ' to ' || y_last"),
        "Payment value": labels.lakh_crore_label("total_value"),
        "Payments": labels.report_count_label("total_count"),
        "Average payment": labels.amount_label("atv"),
        "Latest quarter": expr("lq_label"),
        "Value in that quarter": labels.whole_crore_label("lq_value"),
        "Payments in that quarter": labels.report_count_label("lq_count"),
        "Growth in the latest year": expr("yoy_last || '%'"),
        "Compound yearly growth": expr("cagr || '%'"),
        "Fourth quarter over first": expr("q4_uplift || '%'"),
        "Largest state": expr("top_state || ', ' || top_state_share || '%'"),
        "Share of the five largest states": expr("top_five_share || '%'"),
        "Share of the ten largest states": expr("top_ten_share || '%'"),
        "Share of the top fifth of districts": expr("pareto_dist || '%'"),
        "Merchant share, first to last year": expr(
            "merch_first || '% to ' || merch_last || '%'"
        ),
        "Recharge share, first to last year": expr(
            "rech_first || '% to ' || rech_last || '%'"
        ),
        "Registered users": labels.report_count_label("users"),
        "App opens in their latest quarter": labels.report_count_label("opens"),
        "App opens per user": expr("opu"),
        "Insurance premium": labels.whole_crore_label("ins_value"),
        "Policies sold": labels.report_count_label("ins_count"),
    }
    values = metrics_df.select(*metric_cols.values()).first()
    sections = [
        "# Executive report",
        _table(["Figure", "Value"], zip(metric_cols, values)),
    ]

    is_count = col("list_name") == "top_brands"
    entries = rankings.select(
        "list_name",
        "position",
        "name",
        when(is_count, labels.count_label("value")).otherwise(
            labels.amount_label("value")
        ),
        expr("share || '%'"),
        labels.amount_label("avg_ticket"),
    ).collect()
    for list_name, title in _LIST_TITLES.items():
        rows = sorted(entry[1:] for entry in entries if entry.list_name == list_name)
        sections += [
            f"## {title}",
            _table(["#", "Name", "Value", "Share", "Ticket size"], rows),
        ]
    return "\n\n".join(sections) + "\n"


def _table(header: Sequence[str], rows: Iterable[Sequence[object]]) -> str:
    def format_row(cells: Sequence[object]) -> str:
        escaped_cells = (
            "" if cell is None else str(cell).replace("|", r"\|") for cell in cells
        )
        return f"| {' | '.join(escaped_cells)} |"

    return "\n".join(map(format_row, [header, ["---"] * len(header), *rows]))

"""Command-line interface to load, validate and report on a warehouse."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cupel.incremental import layer, star
from cupel.plans import bronze, gold, load_log, publish, refresh, silver
from cupel.plans.audit import LOAD_AUDIT
from cupel.quality import history, star_checks, suite, summary
from cupel.quality.checks import CHECKS
from cupel.quality.kinds import EMPTY
from cupel.reports import customers, products, sales
from cupel.schemas import CUSTOMERS, PRODUCTS, SALES, Layer
from cupel.session import build_session
from cupel.sources.archive import Delivery
from cupel.sources.extracts import read_extracts
from cupel.sources.warehouse import Warehouse
from cupel.streaming.jobs import JOBS
from cupel.streaming.sink import WarehouseSink
from cupel.streaming.source import watch_folder


@dataclass(frozen=True)
class CommandContext:
    """The warehouse, options and derived inputs for one CLI invocation."""

    warehouse: Warehouse
    options: Namespace
    as_of: datetime

    @property
    def today(self) -> date:
        return self.as_of.date()

    @property
    def listed_session(self) -> SparkSession:
        refresh.register_in_catalog(self.warehouse)
        return self.warehouse.spark

    @property
    def delivery(self) -> Delivery:
        return Delivery.from_folder(self.warehouse.spark, self.options.source)

    @property
    def silver(self) -> Layer:
        return (
            layer.read_merged_silver(self.warehouse)
            if self.options.merged
            else silver.read_silver(self.warehouse)
        )

    @property
    def lines(self) -> DataFrame:
        return gold.build_order_lines(self.silver[SALES])

    @property
    def star(self) -> gold.Star:
        use_incremental = self.options.merged and star.has_incremental_star(
            self.warehouse
        )
        return (
            star.read_star(self.warehouse)
            if use_incremental
            else publish.read_gold(self.warehouse)
        )


REPORTS: dict[str, Callable[[CommandContext], DataFrame]] = {
    "audit": lambda ctx: ctx.warehouse.read(LOAD_AUDIT).orderBy(
        "started_at", ascending=False
    ),
    "quarantine": lambda ctx: ctx.warehouse.read(bronze.QUARANTINED_LINES),
    "loads": lambda ctx: load_log.get_load_volumes(
        ctx.listed_session, ctx.options.prefix
    ),
    "quality-history": lambda ctx: history.diff_findings(ctx.warehouse),
    "row-counts": lambda ctx: summary.summarize_row_counts(ctx.silver),
    "quality": lambda ctx: summary.build_quality_summary(ctx.silver, ctx.as_of),
    "integrity": lambda ctx: star_checks.check_gold_integrity(ctx.star),
    "kpis": lambda ctx: sales.business_kpis(ctx.star, ctx.today),
    "monthly-trend": lambda ctx: sales.monthly_sales_trend(ctx.lines, ctx.today),
    "shipping": lambda ctx: sales.shipping_performance(
        ctx.lines, ctx.star.customers, ctx.today
    ),
    "backlog": lambda ctx: sales.open_line_backlog(ctx.lines, ctx.today),
    "customers": lambda ctx: customers.customer_report(ctx.star, ctx.today),
    "rfm": lambda ctx: customers.customer_rfm(ctx.lines, ctx.today),
    "cohorts": lambda ctx: customers.compute_cohort_retention(ctx.lines, ctx.today),
    "purchase-gaps": lambda ctx: customers.repeat_purchase_gaps(ctx.lines, ctx.today),
    "demographics": lambda ctx: customers.sales_by_demographics(ctx.star),
    "top-customers": lambda ctx: customers.get_top_customers_by_country(
        ctx.lines, ctx.star.customers, ctx.today
    ),
    "products": lambda ctx: products.product_report(ctx.star, ctx.today),
    "margins": lambda ctx: products.sales_margin_as_of(ctx.silver),
    "categories": lambda ctx: products.category_rollup(ctx.star),
    "year-over-year": lambda ctx: products.product_year_over_year(ctx.lines, ctx.today),
    "daily-trend": lambda ctx: products.product_daily_trend(ctx.lines, ctx.today),
    "abc": lambda ctx: products.product_abc(ctx.lines),
    "basket-pairs": lambda ctx: products.basket_pairs(ctx.lines),
    "bundles": lambda ctx: products.frequent_product_sets(ctx.lines),
}


def _run_create(ctx: CommandContext) -> DataFrame:
    """Create missing namespaces and tables."""
    refresh.create_tables(ctx.warehouse, ctx.options.recreate)
    return summary.summarize_row_counts(silver.read_silver(ctx.warehouse))


def _run_refresh(ctx: CommandContext) -> DataFrame:
    """Rebuild bronze, silver, the quality summary and gold from a delivery."""
    strict = ctx.options.strict
    recreate = ctx.options.recreate
    return refresh.refresh_warehouse(
        ctx.warehouse, ctx.delivery, ctx.as_of, strict=strict, recreate=recreate
    )


def _run_bronze(ctx: CommandContext) -> DataFrame:
    """Reload the bronze tables from a delivery."""
    return bronze.load_bronze(ctx.warehouse, ctx.delivery, strict=ctx.options.strict)


def _run_silver(ctx: CommandContext) -> DataFrame:
    """Reload the silver tables from bronze."""
    raw = bronze.read_bronze(ctx.warehouse)
    options = ctx.options
    return silver.load_silver(
        ctx.warehouse, raw, options.as_of, strict=options.strict, resume=options.resume
    )


def _run_gold(ctx: CommandContext) -> DataFrame:
    """Build the star schema from silver and publish its views."""
    return publish.publish_gold(ctx.warehouse, ctx.silver)


def _run_merge(ctx: CommandContext) -> DataFrame:
    """Apply a Parquet extract of the three CRM tables to the merged silver tables."""
    load_extract = layer.store_crm if ctx.options.full else layer.apply_crm_extract
    load_extract(
        ctx.warehouse,
        read_extracts(ctx.warehouse.spark, ctx.options.folder),
        ctx.options.label,
    )
    return summary.summarize_row_counts(
        layer.read_merged_silver(ctx.warehouse), [CUSTOMERS, PRODUCTS, SALES]
    )


def _run_increment(ctx: CommandContext) -> DataFrame:
    """Merge an extract into silver and update the stored star schema, preserving its surrogate keys."""
    extract = read_extracts(ctx.warehouse.spark, ctx.options.folder)
    if ctx.options.full:
        layer.store_crm(ctx.warehouse, extract, ctx.options.label)
        star.store_star(ctx.warehouse)
    else:
        star.apply_increment(ctx.warehouse, extract, ctx.options.label)
    return summary.summarize_row_counts(
        layer.read_merged_silver(ctx.warehouse), [CUSTOMERS, PRODUCTS, SALES]
    )


def _run_stream(ctx: CommandContext) -> DataFrame:
    """Start or resume a streaming job on the Parquet files that land in a folder."""
    job = JOBS[ctx.options.job]
    job.prepare(ctx.warehouse, ctx.silver)
    stream_df = watch_folder(ctx.warehouse.spark, ctx.options.folder, job.source)
    job.start(
        WarehouseSink(ctx.warehouse, ctx.options.interval), stream_df
    ).awaitTermination()
    return job.result(ctx.warehouse)


def _run_check(ctx: CommandContext) -> DataFrame:
    """Run all quality checks on silver. Exits with 1 if a check that expects an empty result returns rows."""
    return suite.run_checks(
        ctx.warehouse,
        ctx.silver if ctx.options.merged else None,
        ctx.as_of,
        ctx.options.keep,
    )


def _run_findings(ctx: CommandContext) -> DataFrame:
    """List a check's findings from the latest run or a retained run."""
    return suite.read_findings(ctx.warehouse, ctx.options.check, ctx.options.load)


def _run_report(ctx: CommandContext) -> DataFrame:
    """Compute a report."""
    return REPORTS[ctx.options.name](ctx)


def _run_sql(ctx: CommandContext) -> DataFrame:
    """Run Spark SQL on the layers, the findings, the load log and the quarantine."""
    return ctx.listed_session.sql(ctx.options.statement)


_ARGUMENTS = {
    "--warehouse": {
        "required": True,
        "help": "root folder of the warehouse, on shared storage",
    },
    "--prefix": {
        "default": "",
        "help": "prefix of the warehouse's namespaces in the catalog",
    },
    "--master": {
        "help": "Spark master, such as 'local[*]'; leave out under spark-submit"
    },
    "--as-of": {"type": datetime.fromisoformat, "help": "the time to take as now"},
    "--output": {
        "help": "new folder for the whole result as Parquet; otherwise its top is shown"
    },
    "source": {"help": "folder that holds source_crm and source_erp"},
    "folder": {"help": "folder of Parquet input"},
    "label": {"help": "a name for the extract, kept with its rows"},
    "job": {"choices": JOBS},
    "check": {"choices": CHECKS, "metavar": "CHECK_ID"},
    "name": {"choices": REPORTS},
    "statement": {},
    "--strict": {
        "action": "store_true",
        "help": "stop at malformed lines and impossible dates",
    },
    "--recreate": {
        "action": "store_true",
        "help": "redefine and empty existing tables first",
    },
    "--resume": {
        "action": "store_true",
        "help": "continue the last load where it stopped",
    },
    "--full": {
        "action": "store_true",
        "help": "the extract is complete; start the merged tables afresh from it",
    },
    "--merged": {
        "action": "store_true",
        "help": "take the merged CRM tables as silver, and their star as gold",
    },
    "--keep": {
        "action": "store_true",
        "help": "keep the findings under this run's time when later runs come",
    },
    "--load": {"type": datetime.fromisoformat, "help": "the time of a kept run"},
    "--interval": {
        "help": "keep running at this pace, such as '1 minute'; otherwise stop when caught up"
    },
}
_COMMON_ARGUMENTS = ("--warehouse", "--prefix", "--master", "--as-of", "--output")
_COMMANDS = {
    "create": (_run_create, "--recreate"),
    "refresh": (_run_refresh, "source", "--strict", "--recreate"),
    "bronze": (_run_bronze, "source", "--strict"),
    "silver": (_run_silver, "--strict", "--resume"),
    "gold": (_run_gold, "--merged"),
    "merge": (_run_merge, "folder", "label", "--full"),
    "increment": (_run_increment, "folder", "label", "--full"),
    "stream": (_run_stream, "job", "folder", "--interval", "--merged"),
    "check": (_run_check, "--merged", "--keep"),
    "findings": (_run_findings, "check", "--load"),
    "report": (_run_report, "name", "--merged"),
    "sql": (_run_sql, "statement"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cupel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for argument in (*arguments, *_COMMON_ARGUMENTS):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)

    warehouse = Warehouse(
        build_session(options.master), options.warehouse, options.prefix
    )
    result = options.action(
        CommandContext(warehouse, options, options.as_of or datetime.now())
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(60, truncate=40)
    if options.action is _run_check:
        return int(
            not result.filter(f"expectation = '{EMPTY}' AND NOT passed").isEmpty()
        )
    return 0

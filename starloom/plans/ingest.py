"""Entry points for daily, date range, initial full, late-arrival and scheduled loads."""

import logging
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starloom.operators.frames import filter_without_pushdown
from starloom.period import Period, parse_run_date
from starloom.plans.load import ErrorMode, LoadRefusedError, LoadReport, load_lines
from starloom.sources.feed import IS_LATE, FeedError, clear_raw_for_valid_lines
from starloom.sources.scratch import materialize, scratch_scope
from starloom.sources.source import FeedSource
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_day(
    spark: SparkSession,
    run_date: str,
    source: FeedSource,
    target: str | Warehouse,
    mode: ErrorMode = ErrorMode.STRICT,
) -> LoadReport:
    """Load the lines for one sale date (YYYYMMDD). The load is idempotent."""
    return load_range(spark, run_date, run_date, source, target, mode)


def load_range(
    spark: SparkSession,
    first_date: str,
    last_date: str,
    source: FeedSource,
    target: str | Warehouse,
    mode: ErrorMode = ErrorMode.QUARANTINE,
) -> LoadReport:
    """Load a range of sale dates as one version, with the same result as sequential daily loads.

    In strict mode, one invalid day rejects the whole range, and emails are validated as of the end
    of the range.
    """
    period = Period.parse(first_date, last_date)
    with scratch_scope():
        lines, undated = source.split(spark, period)
        return load_lines(
            _resolve_warehouse(spark, target), lines, mode, undated=undated
        )


def run_full_load(
    spark: SparkSession, source: FeedSource, target: str | Warehouse
) -> LoadReport:
    """Create the tables, load the whole feed and audit the result before it is published."""
    warehouse = _resolve_warehouse(spark, target)
    with scratch_scope():
        lines = source.lines(spark)
        warehouse.create_tables()
        return load_lines(warehouse, lines, ErrorMode.QUARANTINE, audit=True)


def load_late_arrivals(
    spark: SparkSession,
    first_arrival: str,
    last_arrival: str,
    source: FeedSource,
    target: str | Warehouse,
) -> DataFrame:
    """Reload every sale date that received a valid late-arriving line during the given period.

    Each date is reloaded from all of its lines received by the end of the period. Returns those
    dates with their counts of ``late_lines`` and valid ``lines``.
    """
    period = Period.parse(first_arrival, last_arrival)
    # Filters on the bare column are pushed down, so finding the dates scans only this period.
    start, end = (f"TIMESTAMP_NTZ '{day}'" for day in (period.first, period.last))
    received = source.lines(spark).filter(f"received_at < {end} + INTERVAL 1 DAY")
    received_in_period = received.filter(f"received_at >= {start}")
    late_lines = filter_without_pushdown(
        received_in_period, f"status = 'sound' AND {IS_LATE}"
    )
    late_counts = materialize(
        late_lines.groupBy("sale_date").agg(F.count("*").alias("late_lines"))
    )
    # Literal dates enable pruning on a landed feed and avoid parsing other days in a raw feed.
    sale_dates = [row.sale_date for row in late_counts.collect()]
    lines = materialize(
        clear_raw_for_valid_lines(received.filter(col("sale_date").isin(sale_dates)))
    )
    load_lines(_resolve_warehouse(spark, target), lines, ErrorMode.QUARANTINE)
    valid_counts = lines.groupBy("sale_date").agg(
        expr("count_if(status = 'sound') AS lines")
    )
    return late_counts.join(valid_counts, "sale_date")


def run_scheduled(
    spark: SparkSession,
    schedule_date: str,
    source: FeedSource,
    target: str | Warehouse,
    run_date: str | None = None,
    retries: int = 1,
) -> LoadReport:
    """Run the strict daily load from a scheduler; ``run_date`` overrides ``schedule_date``.

    A rejected load is reported as FAILED without raising, so later days can still run. Unexpected
    errors are retried, which is safe because each attempt publishes atomically.
    """
    run_date = run_date or schedule_date
    day = parse_run_date(run_date)
    for attempt in count():
        try:
            report = load_day(spark, run_date, source, target)
        except LoadRefusedError as rejection:
            report = rejection.report
            log.error("%s", rejection)
        except Exception as error:
            if isinstance(error, FeedError) or attempt >= retries:
                log.error("Run for %s: FAILED", day)
                raise
            log.warning("Run for %s hit an error and is tried again: %s", day, error)
            continue
        log.info("Run for %s: %s", day, report.outcome)
        return report


def _resolve_warehouse(spark: SparkSession, target: str | Warehouse) -> Warehouse:
    return target if isinstance(target, Warehouse) else Warehouse(spark, target)

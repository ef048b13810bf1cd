"""Atomically load a batch of typed lines into the eleven warehouse tables.

A batch may span many days. It is loaded in one pass, equivalent to daily loads in date order.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame

from starloom.model import (
    FEED_COLUMNS_BY_NAME,
    CUSTOMER,
    ITEM,
    LOOKUPS,
    PRODUCT,
    REQUIRED_FEED_COLUMNS,
    CONSTRAINTS,
    SALE,
    Entity,
)
from starloom.operators.constraints import find_violations
from starloom.operators.integrity import (
    SALE_DAY_KEY,
    find_missing_sales,
    email_clashes,
    find_skipped_sales,
)
from starloom.operators.lookups import (
    NewNames,
    add_members,
    to_table_schema,
    names_to_add,
)
from starloom.operators.quarantine import QUARANTINE, add_once, to_raw_with_reasons
from starloom.operators.upsert import (
    KeyedRows,
    filter_changed_rows,
    is_large_table,
    keyed,
    upsert,
)
from starloom.operators.winners import final_rows, get_latest_records, loadable_by_day
from starloom.session import run_in_parallel
from starloom.sources.feed import clear_raw_for_valid_lines
from starloom.sources.scratch import materialize_measured, scratch_scope
from starloom.sources.warehouse import Draft, Snapshot, Warehouse

log = logging.getLogger(__name__)

SKIPPED_ITEMS = "skipped_items"


class ErrorMode(StrEnum):
    """What a load does about bad lines, items without a sale and shared emails."""

    STRICT = "strict"
    QUARANTINE = "quarantine"


@dataclass(frozen=True)
class LoadReport:
    """Line and error counts for a load. ``version`` is the published version, if any.

    ``undated_lines`` counts lines without a parseable date across the whole source. They never
    fail a load, but a high count means that the export uses a different date format.
    """

    lines: int
    bad_lines: int = 0
    orphan_items: int = 0
    email_clashes: int = 0
    broken_constraints: int = 0
    undated_lines: int = 0
    version: int | None = None

    @property
    def problems(self) -> dict[str, int]:
        counts = {
            "bad lines": self.bad_lines,
            "items without a sale": self.orphan_items,
            "customers sharing an email": self.email_clashes,
            "broken constraints": self.broken_constraints,
        }
        return {problem: count for problem, count in counts.items() if count}

    @property
    def outcome(self) -> str:
        if not self.lines:
            return "NO_DATA"
        return "FAILED" if self.version is None else f"OK:{self.lines}"

    def __str__(self) -> str:
        counts = self.problems | {"undated lines in the source": self.undated_lines}
        return "; ".join(
            [self.outcome, *(f"{label}: {n}" for label, n in counts.items() if n)]
        )


class LoadRefusedError(RuntimeError):
    """Raised when a batch fails validation. Nothing is published."""

    def __init__(self, report: LoadReport):
        super().__init__(str(report))
        self.report = report


def load_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    mode: ErrorMode = ErrorMode.STRICT,
    audit: bool = False,
    undated: DataFrame | None = None,
    logs: Mapping[str, DataFrame] | None = None,
) -> LoadReport:
    """Merge typed lines into the warehouse and publish them as one new version.

    Strict mode raises ``LoadRefusedError`` on invalid data before writing any table. Quarantine
    mode writes invalid lines and orphan items to separate tables and allows duplicate emails.
    ``audit`` also validates all other constraints on the whole new version before publishing.
    ``undated`` lines are only counted for the report. ``logs`` maps log tables to rows to publish.
    """
    strict = ErrorMode(mode) is ErrorMode.STRICT
    with scratch_scope():
        tasks = [
            partial(_read_batch, lines),
            lambda: 0 if undated is None else undated.count(),
        ]
        batch, undated_lines = run_in_parallel(warehouse.spark, tasks)
        report = replace(
            batch.report, undated_lines=batch.report.undated_lines + undated_lines
        )
        if not report.lines:
            if undated_lines:
                log.warning(
                    "Nothing to load, but %d lines have no readable date.",
                    undated_lines,
                )
            return report
        if strict and report.problems:
            raise LoadRefusedError(report)

        draft = warehouse.begin()
        draft.create_tables()
        new_names, (customers, conflict_count), products, sales, (items, orphans) = (
            run_in_parallel(
                draft.spark,
                [
                    partial(names_to_add, draft, batch.sound, LOOKUPS),
                    partial(_prepare_customers_and_count_conflicts, batch, draft),
                    partial(batch.rows_of, PRODUCT),
                    partial(batch.rows_of, SALE),
                    partial(_split_orphan_items, batch, draft),
                ],
            )
        )
        orphan_count = orphans.count if orphans else 0
        report = replace(
            report, orphan_items=orphan_count, email_clashes=conflict_count
        )
        if strict and report.problems:
            raise LoadRefusedError(report)

        batches = {CUSTOMER: customers, PRODUCT: products, SALE: sales, ITEM: items}
        log_tasks = (partial(add_once, draft, *entry) for entry in (logs or {}).items())
        write_entities(
            draft,
            new_names,
            batches,
            partial(_quarantine_rejects, draft, batch, orphans),
            *log_tasks,
        )
        if audit:
            _audit(draft, report)

        report = replace(report, version=draft.version)
        draft.publish(f"loaded {batch.days}: {report}", last_load=asdict(report))
    log.log(
        logging.WARNING if report.problems else logging.INFO,
        "%s: %s",
        batch.days,
        report,
    )
    return report


def write_entities(
    draft: Draft,
    new_names: NewNames,
    batches: Mapping[Entity, KeyedRows],
    *extra_tasks: Callable,
) -> None:
    """Insert new lookup members, then upsert each entity with its lookup names resolved to ids.

    ``extra_tasks`` write other tables of the draft and run concurrently.
    """

    def upsert_entity(entity: Entity) -> None:
        table, batch = entity.table.name, batches[entity]
        batch = batch.with_rows(to_table_schema(batch.rows, draft, entity))
        if not entity.is_fact and is_large_table(draft, table):
            # Every line repeats its customer and product; skip unchanged rows to avoid rewrites.
            batch = filter_changed_rows(draft[table], batch)
        upsert(draft, table, batch)

    def write_lookups_then_dependents() -> None:
        add_members(draft, new_names)
        run_in_parallel(
            draft.spark,
            [partial(upsert_entity, entity) for entity in batches if entity.lookups],
        )

    independent_tasks = [
        partial(upsert_entity, entity) for entity in batches if not entity.lookups
    ]
    run_in_parallel(
        draft.spark, [write_lookups_then_dependents, *independent_tasks, *extra_tasks]
    )


@dataclass(frozen=True)
class _Batch:
    """Materialized lines, with statistics collected on write that let a load skip steps."""

    sound: DataFrame
    bad: DataFrame
    report: LoadReport
    first_day: str | None
    last_day: str | None
    lacks_customers: bool

    @property
    def is_one_day(self) -> bool:
        return self.first_day == self.last_day

    @property
    def days(self) -> str:
        if self.is_one_day:
            return self.first_day or "undated lines"
        return f"{self.first_day} to {self.last_day}"

    def rows_of(self, entity: Entity) -> KeyedRows:
        deduplicate = loadable_by_day if self.is_one_day else final_rows
        return keyed(deduplicate(self.sound, entity), [entity.key])


def _read_batch(lines: DataFrame) -> _Batch:
    """Materialize the lines and collect statistics, reading and parsing the source only once."""
    lines, stats = materialize_measured(
        clear_raw_for_valid_lines(lines),
        lines="count(*)",
        bad_lines="count_if(status <> 'sound')",
        undated="count_if(status = 'undated')",
        anonymous="count_if(status = 'sound' AND sale_id IS NOT NULL AND customer_id IS NULL)",
        first_day="string(min(sale_date))",
        last_day="string(max(sale_date))",
    )
    return _Batch(
        sound=lines.filter("status = 'sound'"),
        bad=lines.filter("status <> 'sound'"),
        report=LoadReport(
            stats["lines"], stats["bad_lines"], undated_lines=stats["undated"]
        ),
        first_day=stats["first_day"],
        last_day=stats["last_day"],
        lacks_customers=stats["anonymous"] > 0,
    )


def _prepare_customers_and_count_conflicts(
    batch: _Batch, tables: Snapshot
) -> tuple[KeyedRows, int]:
    customers = batch.rows_of(CUSTOMER)
    return customers, email_clashes(customers.rows, tables).first().email_clashes


def _split_orphan_items(
    batch: _Batch, tables: Snapshot
) -> tuple[KeyedRows, KeyedRows | None]:
    """Split items into loadable rows and orphans, whose sale is missing at the end of their day.

    The orphans are ``None`` if the batch cannot contain any.
    """
    skipped_sales = (
        find_skipped_sales(batch.sound, not batch.is_one_day)
        if batch.lacks_customers
        else None
    )
    if not skipped_sales or not skipped_sales.count:
        return batch.rows_of(ITEM), None
    daily_items = loadable_by_day(batch.sound, ITEM)
    missing_sales = find_missing_sales(skipped_sales, tables)
    items = get_latest_records(
        daily_items.join(missing_sales, SALE_DAY_KEY, "left_anti"), ITEM
    )
    orphans = daily_items.join(missing_sales, SALE_DAY_KEY, "left_semi").select(
        daily_items.columns
    )
    tasks = [
        partial(keyed, items, [ITEM.key]),
        partial(keyed, orphans, [ITEM.key, "sale_date"]),
    ]
    return tuple(run_in_parallel(tables.spark, tasks))


def _quarantine_rejects(draft: Draft, batch: _Batch, orphans: KeyedRows | None) -> None:
    if batch.report.bad_lines:
        rejected_lines = to_raw_with_reasons(
            batch.bad, (FEED_COLUMNS_BY_NAME["sale_date"], *REQUIRED_FEED_COLUMNS)
        )
        add_once(draft, QUARANTINE, rejected_lines)
    if orphans and orphans.count:
        add_once(draft, SKIPPED_ITEMS, orphans.rows)


def _audit(draft: Draft, report: LoadReport) -> None:
    enforced_constraints = [
        rule for rule in CONSTRAINTS if rule.columns != CUSTOMER.table.unique
    ]
    if violation_count := find_violations(draft, enforced_constraints).count():
        raise LoadRefusedError(replace(report, broken_constraints=violation_count))

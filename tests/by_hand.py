"""Plain Python reference implementation of the cell parsing and daily load rules."""

import math
import re
from collections import Counter
from datetime import date
from decimal import Decimal
from fractions import Fraction

from starloom.functions.cells import MISSING_TOKENS, WHITESPACE_CHARS
from starloom.model import (
    FEED_COLUMNS,
    CUSTOMER,
    ENTITIES,
    ITEM,
    REQUIRED_FEED_COLUMNS,
    SALE,
    Entity,
)
from starloom.plain_sql import load_named_query
from tests.support import sort_rows, run_duckdb_query

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?")
DATE_PATTERN = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]|\Z)")


def as_text(cell):
    return None if cell in MISSING_TOKENS else cell


def as_name(cell):
    return (as_text(cell) or "").strip(WHITESPACE_CHARS) or None


def as_date(cell):
    match = DATE_PATTERN.match(as_name(cell) or "")
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def _parse_number(cell):
    text = as_name(cell) or ""
    return Fraction(Decimal(text)) if NUMBER_PATTERN.fullmatch(text) else None


def _round_to_hundredths(number):
    return math.floor(abs(number) * 100 + Fraction(1, 2)) * (-1 if number < 0 else 1)


def as_money(cell):
    if (number := _parse_number(cell)) is None or abs(
        _round_to_hundredths(number)
    ) >= 10**10:
        return None
    return Decimal(_round_to_hundredths(number)) / 100


def as_price(cell):
    return Decimal(0) if as_text(cell) is None else as_money(cell)


def as_count(cell):
    number = _parse_number(cell)
    return (
        int(number) if number is not None and -(2**31) <= int(number) < 2**31 else None
    )


def as_percent(cell):
    text = (as_name(cell) or "").removesuffix("%").replace(",", ".")
    number = _parse_number(text or "0")
    return (
        None
        if number is None
        else Decimal(_round_to_hundredths(min(max(number, 0), 100))) / 10_000
    )


READERS = {
    reader.__name__: reader
    for reader in (as_text, as_name, as_date, as_money, as_price, as_count, as_percent)
}


def typed(line: dict) -> dict:
    return line | {
        c.name: READERS[c.reader.__name__](line[c.name])
        for c in FEED_COLUMNS
        if c.reader
    }


def is_invalid(line: dict) -> bool:
    return any(
        line[column.name] is None
        or (column.minimum is not None and line[column.name] < column.minimum)
        for column in REQUIRED_FEED_COLUMNS
    )


class ReferenceLoader:
    """In-memory loader for the four incremental tables, with names in place of lookup IDs."""

    def __init__(self, data_dir: str):
        def fetch_rows(query: str) -> list[dict]:
            result = run_duckdb_query(data_dir, query)
            column_names = [column[0] for column in result.description]
            return [dict(zip(column_names, row)) for row in result.fetchall()]

        def read_table(entity: Entity) -> dict:
            rows = fetch_rows(
                f"WITH {load_named_query('named_tables')} FROM stored_{entity.name}s"
            )
            return {row[entity.key]: row for row in rows}

        self.feed = list(map(typed, fetch_rows("FROM sales_feed ORDER BY line_no")))
        self.tables = {entity: read_table(entity) for entity in ENTITIES}
        self.campaigns = {
            (row["channel_name"] or row["channel_id"], row["campaign_name"])
            for row in fetch_rows(
                "FROM dim_campaign LEFT JOIN dim_channel USING (channel_id)"
            )
        }

    def load(self, load_date: date, strict: bool) -> str:
        lines = [line for line in self.feed if line["sale_date"] == load_date]
        valid_lines = [line for line in lines if not is_invalid(line)]
        incoming = {entity: _deduplicate(valid_lines, entity) for entity in ENTITIES}
        sales = self.tables[SALE] | incoming[SALE]
        items = {
            key: row for key, row in incoming[ITEM].items() if row["sale_id"] in sales
        }
        customers = self.tables[CUSTOMER] | incoming[CUSTOMER]
        email_counts = Counter(
            row["email"] for row in customers.values() if row["email"] is not None
        )
        has_email_conflict = any(
            email_counts[row["email"]] > 1 for row in incoming[CUSTOMER].values()
        )
        if strict and (
            valid_lines != lines or items != incoming[ITEM] or has_email_conflict
        ):
            return "FAILED"
        for entity, rows in (incoming | {ITEM: items}).items():
            self.tables[entity] |= rows
        self.campaigns |= {
            (line["channel"], line["channel_campaigns"]) for line in valid_lines
        }
        return f"OK:{len(lines)}" if lines else "NO_DATA"

    def rows(self, entity: Entity) -> list[tuple]:
        columns = (entity.key, *entity.cells)
        return sort_rows(
            [row[name] for name in columns] for row in self.tables[entity].values()
        )


def _deduplicate(lines: list[dict], entity: Entity) -> dict:
    lines_by_key = {
        line[entity.key]: line
        for line in (reversed(lines) if entity.is_fact else lines)
    }
    required_keys = (entity.key, *entity.needs)
    return {
        key: line
        for key, line in lines_by_key.items()
        if all(line[name] is not None for name in required_keys)
    }

"""The input source for a load, in any supported feed format."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, try_to_date, when, year

from starloom.functions import cells
from starloom.model import FEED_COLUMNS, SOURCE_SCHEMA
from starloom.period import Period
from starloom.sources.feed import (
    FeedError,
    read_raw_feed,
    require_feed,
    parse_lines,
    typed_value_sql,
)
from starloom.sources.feed_csv import read_feed_csv
from starloom.sources.landing import read_landed

# "csv-lines" is CSV without line breaks inside fields, so files can be split without a shuffle.
RAW_FORMATS = ("csv", "csv-lines", "parquet")
FORMATS = (*RAW_FORMATS, "landed")
_DATE_CELLS = tuple(
    column.name for column in FEED_COLUMNS if column.reader is cells.as_date
)


@dataclass(frozen=True)
class FeedSource:
    """The location and format of a feed.

    ``date_formats`` are fallback Spark patterns, such as dd/MM/yyyy, for dates that are not
    YYYY-MM-DD. They are tried in order, and matches are normalized to YYYY-MM-DD in the raw feed.
    """

    path: str
    format: str = "csv"
    date_formats: tuple[str, ...] = ()

    def raw(self, spark: SparkSession) -> DataFrame:
        """Read all raw lines."""
        return self._raw(spark, lit(True))

    def lines(self, spark: SparkSession, period: Period | None = None) -> DataFrame:
        """Return the parsed lines, filtered by sale date if a period is given."""
        if period:
            return self.split(spark, period)[0]
        if self.format != "landed":
            return parse_lines(self.raw(spark))
        if self.date_formats:
            raise FeedError(
                "A landed feed is typed already; date formats belong to its landing."
            )
        require_feed(spark, self.path)
        return read_landed(spark, self.path)

    def split(self, spark: SparkSession, period: Period) -> tuple[DataFrame, DataFrame]:
        """Return the period's parsed lines and the undated lines, which belong to no period.

        Raw lines are filtered by date first, to avoid fully parsing lines outside the period.
        """
        if self.format == "landed":
            lines = self.lines(spark)
            sale_date = col("sale_date")
            return lines.filter(
                sale_date.between(period.first, period.last)
            ), lines.filter(sale_date.isNull())
        sale_date = self.date("sale_date")
        in_period = sale_date.between(period.first, period.last)
        if period.first == period.last and not self.date_formats:
            # A string predicate can be pushed down to Parquet, unlike one on the parsed date.
            in_period = col("sale_date").contains(period.first.isoformat()) & in_period
        raw_df = self._raw(
            spark,
            lit(True) if self.format == "parquet" else in_period | sale_date.isNull(),
        )
        return parse_lines(raw_df.filter(in_period)), raw_df.filter(sale_date.isNull())

    def date(self, name: str) -> Column:
        """Parse a raw date column, falling back to ``date_formats``."""
        text = expr(cells.trim_whitespace(name))
        candidates = (try_to_date(text, pattern) for pattern in self.date_formats)
        # Spark's patterns also accept signed years and year 0, so reject those.
        valid_dates = (
            when(year(day).between(1, 9999) & ~text.contains("+"), day)
            for day in candidates
        )
        return coalesce(expr(typed_value_sql(name)), *valid_dates)

    def _raw(self, spark: SparkSession, predicate: Column) -> DataFrame:
        if self.format not in RAW_FORMATS:
            raise FeedError(
                f"A raw feed has one of the formats {', '.join(RAW_FORMATS)}."
            )
        if self.format == "parquet":
            feed = read_raw_feed(spark, self.path, SOURCE_SCHEMA).filter(predicate)
        else:
            feed = read_feed_csv(
                spark, self.path, predicate, multiline=self.format == "csv"
            )
        if not self.date_formats:
            return feed
        return feed.withColumns({name: self._respelled(name) for name in _DATE_CELLS})

    def _respelled(self, name: str) -> Column:
        iso_date = when(
            expr(typed_value_sql(name)).isNull(), self.date(name).cast("string")
        )
        return coalesce(iso_date, name)

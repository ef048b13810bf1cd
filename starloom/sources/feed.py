"""Read, validate and parse the raw feed of sale lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from starloom.functions import cells
from starloom.model import (
    FEED_COLUMNS_BY_NAME,
    FEED_COLUMN_NAMES,
    FEED_COLUMNS,
    FEED_SCHEMA,
    PROVENANCE_COLUMNS,
    REQUIRED_FEED_COLUMNS,
    FeedColumn,
)
from starloom.operators.frames import filter_without_pushdown, union_all
from starloom.session import with_scaled_partitions
from starloom.sources.files import (
    Files,
    repartition_small_input,
    literal_path,
    scanned_path,
)

MISSING_COLUMN = "missing_column"
UNCLOSED_QUOTE = "unclosed_quote"
LATE_AFTER_DAYS = 2
DELAY_DAYS = "datediff(to_date(received_at), sale_date)"
IS_LATE = f"{DELAY_DAYS} >= {LATE_AFTER_DAYS}"

# Sentinels that never occur in an export and fall outside every Parquet row group's min/max range.
_NO_TEXT = "'\U0010ffff absent'"
_NO_NUMBER = "-9223372036854775783L"
_SENTINELS = {
    "line_no": _NO_NUMBER,
    "received_at": "TIMESTAMP_NTZ '9999-12-30 01:02:03.456789'",
    **{
        column.name: _NO_TEXT if column.reader else _NO_NUMBER
        for column in FEED_COLUMNS
    },
}
_IS_SENTINEL = {name: f"{name} = {sentinel}" for name, sentinel in _SENTINELS.items()}
_HAS_MISSING_COLUMNS = " OR ".join(_IS_SENTINEL.values())
_MISSING_COLUMNS_SQL = ", ".join(
    f"if({check}, '{name}', NULL)" for name, check in _IS_SENTINEL.items()
)


class FeedError(ValueError):
    """The source is missing or is not a valid sales export. This error is not retryable."""

    def __init__(self, message: str, reason: str = "unusable"):
        super().__init__(message)
        self.reason = reason


def require_feed(spark: SparkSession, path: str) -> None:
    if not Files(spark).names(path):
        raise FeedError(f"There is no feed at {path}.")


def build_sentinel_schema() -> StructType:
    """Build the feed schema with sentinel defaults for columns missing from a Parquet file.

    A missing column would otherwise read as null, and a load would erase its stored values.
    """
    schema = StructType()
    for field in StructType.fromDDL(FEED_SCHEMA):
        schema.add(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _SENTINELS[field.name]},
        )
    return schema


def _missing_columns_message_sql(missing_sql: str) -> str:
    return f"concat(_metadata.file_path, ' lacks the columns ', concat_ws(', ', {missing_sql}), '.')"


def fail_on_missing_columns(df: DataFrame) -> DataFrame:
    """Make a scan or stream using ``build_sentinel_schema`` fail on any file missing a column."""
    # Spark compiles a filter containing array_compact separately. In the same generated method as
    # the downstream column parsers, this check would exceed the JVM's JIT method size limit.
    message = _missing_columns_message_sql(
        f"array_compact(array({_MISSING_COLUMNS_SQL}))"
    )
    validated_df = df.filter(
        f"if({_HAS_MISSING_COLUMNS}, raise_error({message}), true)"
    )
    return validated_df.select(
        [col(name).alias(name, metadata={}) for name in _SENTINELS]
    )


def require_columns(spark: SparkSession, path: str) -> None:
    """Check each Parquet file for missing columns on the executors, usually from footers alone."""
    require_feed(spark, path)
    df = spark.read.schema(build_sentinel_schema()).parquet(literal_path(path))
    # A TIMESTAMP_NTZ predicate cannot be pushed down to Parquet and would block the others too.
    timestamp_check = _IS_SENTINEL["received_at"]
    other_checks = " OR ".join(
        check for check in _IS_SENTINEL.values() if check != timestamp_check
    )
    scans = (
        df.filter(check).selectExpr(_missing_columns_message_sql(_MISSING_COLUMNS_SQL))
        for check in (other_checks, timestamp_check)
    )
    for (message,) in union_all(scans).take(1):
        raise FeedError(scanned_path(message), MISSING_COLUMN)


def read_raw_feed(
    spark: SparkSession, path: str, schema: str = FEED_SCHEMA
) -> DataFrame:
    """Read a Parquet feed. Each file must have line_no, received_at and the 24 raw columns."""
    require_columns(spark, path)
    return spark.read.schema(schema).parquet(literal_path(path))


def feed_path(data_dir: str) -> str:
    return f"{data_dir}/sales_feed.parquet"


def open_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed stored alongside the tables in ``data_dir``."""
    return read_raw_feed(spark, feed_path(data_dir))


def open_repartitioned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed for jobs that fan out its rows; see ``repartition_small_input``."""
    return repartition_small_input(
        open_feed(spark, data_dir), [feed_path(data_dir)], "line_no"
    )


def open_feed_with_scaled_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the repartitioned feed for a full aggregation; see ``with_scaled_partitions``."""
    require_feed(spark, feed_path(data_dir))
    return open_repartitioned_feed(
        with_scaled_partitions(spark, [feed_path(data_dir)]), data_dir
    )


def typed_value_sql(name: str) -> str:
    """Return SQL that parses a raw column to its target type."""
    parser = FEED_COLUMNS_BY_NAME[name].reader
    return parser(name) if parser else name


def raw_text_sql(name: str) -> str:
    """Return SQL that reads a raw column as a string, with null for missing values."""
    return (
        cells.as_text(name) if FEED_COLUMNS_BY_NAME[name].reader else f"string({name})"
    )


def is_refused(cell: FeedColumn) -> str:
    """Return SQL that checks if a required column's parsed value is null or below its minimum."""
    if cell.minimum is None:
        return f"({cell.name} IS NULL)"
    return f"coalesce({cell.name} < {cell.minimum}, true)"


IS_INVALID = "(" + " OR ".join(map(is_refused, REQUIRED_FEED_COLUMNS)) + ")"


def parse_lines(feed: DataFrame) -> DataFrame:
    """Parse every feed column and add ``status``: ``undated``, ``faulty`` or ``sound``.

    The original values are kept in the ``raw`` struct. An unparseable ID makes a line invalid.
    """
    valid_ids_clause = (
        "AND unreadable_ids IS NULL" if "unreadable_ids" in feed.columns else ""
    )
    passthrough_columns = [
        name for name in feed.columns if name not in FEED_COLUMNS_BY_NAME
    ]
    parse_exprs = [
        f"{_split_codegen_sql(column)} AS {column.name}" for column in FEED_COLUMNS
    ]
    parsed_df = feed.selectExpr(
        *passthrough_columns,
        *parse_exprs,
        f"struct({', '.join(FEED_COLUMN_NAMES)}) AS raw",
    )
    # Keep the parsers in the first WHEN: in a later one, codegen would not give them own methods.
    status = f"""CASE
        WHEN sale_date IS NOT NULL AND NOT {IS_INVALID} {valid_ids_clause} THEN 'sound'
        WHEN sale_date IS NOT NULL THEN 'faulty'
        ELSE 'undated'
    END"""
    return parsed_df.withColumn("status", expr(status))


def _split_codegen_sql(cell: FeedColumn) -> str:
    """Return a column's parsing SQL, repeated so that codegen extracts it into its own method.

    In a single method the parsers exceed the JVM's JIT size limit and run at under half speed.
    """
    value = typed_value_sql(cell.name)
    return value if cell.reader in (None, cells.as_text) else f"least({value}, {value})"


def with_provenance(lines: DataFrame) -> DataFrame:
    """Add any missing CSV provenance columns as nulls."""
    missing = [name for name in PROVENANCE_COLUMNS if name not in lines.columns]
    return lines.withColumns(
        {name: lit(None).cast(PROVENANCE_COLUMNS[name]) for name in missing}
    )


def parse_valid_lines(feed: DataFrame) -> DataFrame:
    """Parse the feed and return the lines that have a sale date and pass validation."""
    return filter_without_pushdown(parse_lines(feed), "status = 'sound'").drop(
        "status", "raw"
    )


def clear_raw_for_valid_lines(lines: DataFrame) -> DataFrame:
    """Set ``raw`` to null on valid lines, halving their stored size. Only quarantine needs it."""
    return lines.withColumn("raw", expr("if(status = 'sound', NULL, raw)"))

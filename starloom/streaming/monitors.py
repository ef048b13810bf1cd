"""Streaming monitors for feed health, price mismatches and changes to customer details."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, window
from pyspark.sql.streaming import StreamingQuery

from starloom.model import CUSTOMER
from starloom.operators.lookups import read_in_feed_schema
from starloom.operators.ordering import with_previous_row
from starloom.operators.upsert import keyed, matching, upsert
from starloom.operators.winners import LAST_LINE, deduplicate_by_rank, drop_null_ids
from starloom.session import run_in_parallel
from starloom.sources.feed import IS_INVALID, IS_LATE, parse_valid_lines, parse_lines
from starloom.sources.files import literal_path
from starloom.sources.warehouse import Draft
from starloom.streaming.feed_stream import FeedStream, materialize_ordered_batch
from starloom.streaming.replay import DELIVERY_COUNT, replay

FEED_HEALTH = "feed_health"
PRICE_FINDINGS = "price_findings"
CUSTOMER_DETAILS = "customer_details"
CUSTOMER_CHANGES = "customer_changes"
ALERT_PERCENT = 3
HEALTH_STATE_STORES = 4


def start_feed_health(stream: FeedStream) -> StreamingQuery:
    """Maintain counts of invalid and late lines per arrival-time window in ``feed_health``.

    Windows span 24 hours and slide every six. There is no watermark, so no line is ever dropped;
    the state grows by four rows a day.
    """
    flags = parse_lines(stream.raw(HEALTH_STATE_STORES)).selectExpr(
        "received_at",
        "sale_date IS NULL AS undated",
        f"{IS_INVALID} AS faulty",
        f"{IS_LATE} AS late",
    )
    window_metrics = (
        flags.groupBy(window("received_at", "24 hours", "6 hours"))
        .agg(
            count("*").alias("lines"),
            *(
                count_if(flag).alias(f"{flag}_lines")
                for flag in ("undated", "faulty", "late")
            ),
            expr(
                f"count_if(undated OR faulty) * 100 > count(*) * {ALERT_PERCENT} AS alert"
            ),
        )
        .selectExpr("window.start AS period_start", "* EXCEPT (window)")
    )

    def upsert_metrics(draft: Draft, batch: DataFrame) -> None:
        upsert(draft, FEED_HEALTH, keyed(batch, ["period_start"], draft.spark))

    return stream.start(
        FEED_HEALTH, window_metrics, upsert_metrics, output_mode="update"
    )


def start_price_check(stream: FeedStream) -> StreamingQuery:
    """Append lines whose product or list price does not match ``dim_product`` to ``price_findings``.

    The sink is a plain Parquet folder in the warehouse. ``dim_product`` is read as of query start.
    """
    products = stream.warehouse.current()["dim_product"].selectExpr(
        "product_id", "original_price AS stored_price", "true AS listed"
    )
    finding_expr = """CASE
        WHEN listed IS NULL THEN 'unknown_product'
        WHEN stored_price IS NULL THEN 'unpriced_product'
        WHEN original_price < stored_price THEN 'lower'
        WHEN original_price > stored_price THEN 'higher'
    END"""
    findings = (
        drop_null_ids(parse_valid_lines(stream.raw()), "product_id")
        .join(products, "product_id", "left")
        .selectExpr(
            *("line_no", "product_id", "sale_date", f"{finding_expr} AS finding"),
            *("original_price AS feed_price", "stored_price"),
            "original_price - stored_price AS difference",
        )
        .filter("finding IS NOT NULL")
    )
    return stream.start_appending(PRICE_FINDINGS, findings)


def start_customer_log(stream: FeedStream) -> StreamingQuery:
    """Append each change to a customer's email or country to the ``customer_changes`` table.

    Customer state is initialized from the warehouse on the first batch. A file that arrives out of
    line order fails the query.
    """
    lines = drop_null_ids(parse_valid_lines(stream.raw()), "customer_id")
    details = lines.select("line_no", "customer_id", "email", "country")
    return stream.start(CUSTOMER_CHANGES, details, _log_changes)


def _log_changes(draft: Draft, batch: DataFrame) -> None:
    key = ["customer_id"]
    tracked_columns = ["email", "country"]
    lines = materialize_ordered_batch(draft, CUSTOMER_CHANGES, batch)
    if CUSTOMER_DETAILS not in draft:
        draft.replace(
            CUSTOMER_DETAILS,
            read_in_feed_schema(draft, CUSTOMER).select(*key, *tracked_columns),
        )
    latest = keyed(deduplicate_by_rank(lines, key, LAST_LINE, tracked_columns), key)
    # A customer's stored details get a null line_no, so they sort before that customer's new lines.
    history = lines.unionByName(
        matching(draft[CUSTOMER_DETAILS], latest), allowMissingColumns=True
    )

    def append_changes() -> None:
        changes = (
            with_previous_row(history, key, ["line_no"], tracked_columns)
            .filter("line_no IS NOT NULL AND NOT previous <=> struct(email, country)")
            .selectExpr(
                *(
                    "line_no",
                    "customer_id",
                    "if(previous IS NULL, 'insert', 'update') AS change",
                ),
                *("previous.email AS old_email", "email AS new_email"),
                *("previous.country AS old_country", "country AS new_country"),
            )
        )
        draft.append(CUSTOMER_CHANGES, changes)

    run_in_parallel(
        draft.spark, [append_changes, partial(upsert, draft, CUSTOMER_DETAILS, latest)]
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERY_COUNT
) -> DataFrame:
    """Replay the full feed and return the health metrics and alert flag for each window."""
    return replay(spark, data_dir, start_feed_health, deliveries).current()[FEED_HEALTH]


def stream_price_mismatches(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERY_COUNT
) -> DataFrame:
    """Replay the full feed and return the lines that do not match ``dim_product``."""
    warehouse = replay(spark, data_dir, start_price_check, deliveries)
    return spark.read.parquet(literal_path(f"{warehouse.root}/{PRICE_FINDINGS}"))


def stream_customer_changes(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERY_COUNT
) -> DataFrame:
    """Replay the full feed and return the change log of customer emails and countries."""
    return replay(spark, data_dir, start_customer_log, deliveries).current()[
        CUSTOMER_CHANGES
    ]

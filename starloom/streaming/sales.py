"""Streaming jobs that track items and sales, handling duplicate and corrected lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, min_by
from pyspark.sql.streaming import StreamingQuery

from starloom.functions import amounts
from starloom.functions.amounts import TOLERANCE, TOTAL_EXACT_TYPE, sum_cents, sum_exact
from starloom.functions.cells import MONEY_TYPE
from starloom.model import ITEM
from starloom.operators.frames import union_all
from starloom.operators.integrity import SALE_DAY_KEY
from starloom.operators.ordering import with_running_totals
from starloom.operators.upsert import (
    KeyedRows,
    keyed,
    matching,
    prune_by_key_range,
    filter_new_keys,
    upsert,
)
from starloom.operators.winners import (
    FIRST_LINE,
    deduplicate_by_rank,
    drop_null_ids,
    get_line_columns,
    precedence_sql,
)
from starloom.session import run_in_parallel
from starloom.sources.feed import parse_valid_lines
from starloom.sources.warehouse import Draft
from starloom.streaming.feed_stream import (
    FeedStream,
    materialize_ordered_batch,
    find_superseding_rows,
)
from starloom.streaming.replay import DELIVERY_COUNT, replay

FIRST_ITEMS = "first_items"
COUNTED_ITEMS = "counted_items"
CHANNEL_REVENUE = "channel_revenue"
SALE_ITEMS_SEEN = "sale_items_seen"
SALE_COMPLETION = "sale_completion"
_COMPLETION_SCHEMA = (
    f"sale_id bigint, sale_date date, total_amount {MONEY_TYPE}, items bigint, "
    f"items_net {TOTAL_EXACT_TYPE}, completed_line_no bigint, status string"
)


def start_first_items(stream: FeedStream) -> StreamingQuery:
    """Keep the first valid line per item and sale date in the ``first_items`` table.

    ``dropDuplicates`` is unsuitable because it keeps an arbitrary line within a batch.
    """

    def upsert_first_lines(draft: Draft, batch: DataFrame) -> None:
        first_lines = find_superseding_rows(
            draft, FIRST_ITEMS, batch, ["item_id", "sale_date"], FIRST_LINE
        )
        upsert(draft, FIRST_ITEMS, first_lines)

    items = drop_null_ids(parse_valid_lines(stream.raw()), "item_id").select(
        get_line_columns(ITEM)
    )
    return stream.start(FIRST_ITEMS, items, upsert_first_lines)


def start_channel_revenue(stream: FeedStream) -> StreamingQuery:
    """Incrementally maintain revenue per day and channel in the ``channel_revenue`` table.

    Each item is counted once, using the first line of its latest date. When a superseding line
    arrives, the item's previous contribution is retracted, so history is never re-aggregated.
    """
    items = drop_null_ids(parse_valid_lines(stream.raw()), "item_id").select(
        *("item_id", "sale_date", "line_no", "channel"),
        *("quantity", "discount_percent", "original_price"),
    )
    return stream.start(CHANNEL_REVENUE, items, _update_revenue)


def _update_revenue(draft: Draft, items: DataFrame) -> None:
    updates = find_superseding_rows(
        draft, COUNTED_ITEMS, items, ["item_id"], precedence_sql(ITEM)
    )
    parts = [_compute_revenue_deltas(updates.rows, 1)]
    if CHANNEL_REVENUE in draft:
        superseded_df = matching(draft[COUNTED_ITEMS], updates)
        parts += [_compute_revenue_deltas(superseded_df, -1), draft[CHANNEL_REVENUE]]
    totals = (
        union_all(parts)
        .groupBy("sale_date", "channel")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("items", "units", "discounted_items")
            ),
            sum_cents("gross").alias("gross"),
            sum_exact("net").alias("net"),
        )
        .filter("items > 0")
    )
    run_in_parallel(
        draft.spark,
        [
            partial(draft.replace, CHANNEL_REVENUE, totals),
            partial(upsert, draft, COUNTED_ITEMS, updates),
        ],
    )


def _compute_revenue_deltas(items: DataFrame, sign: int) -> DataFrame:
    return items.withColumn("quantity", col("quantity") * sign).select(
        "sale_date",
        "channel",
        lit(sign).alias("items"),
        col("quantity").alias("units"),
        expr(f"if(discount_percent > 0, {sign}, 0) AS discounted_items"),
        amounts.gross_amount().alias("gross"),
        amounts.net_amount().alias("net"),
    )


def start_sale_completion(stream: FeedStream) -> StreamingQuery:
    """Track whether each sale's items add up to its total in the ``sale_completion`` table.

    A file that arrives out of line order fails the query.
    """
    items = drop_null_ids(parse_valid_lines(stream.raw()), "sale_id", "item_id").select(
        *SALE_DAY_KEY,
        "item_id",
        "line_no",
        "total_amount",
        amounts.net_amount().alias("net"),
    )
    return stream.start(SALE_COMPLETION, items, _update_completion)


def _update_completion(draft: Draft, items: DataFrame) -> None:
    draft.create(SALE_COMPLETION, _COMPLETION_SCHEMA)
    key = [*SALE_DAY_KEY, "item_id"]
    items = materialize_ordered_batch(draft, SALE_COMPLETION, items)
    new_items = keyed(deduplicate_by_rank(items, key, FIRST_LINE, items.columns), key)
    if SALE_ITEMS_SEEN in draft:
        new_items = filter_new_keys(draft[SALE_ITEMS_SEEN], new_items)

    def upsert_sale_states() -> None:
        states = _compute_next_states(draft[SALE_COMPLETION], new_items)
        upsert(draft, SALE_COMPLETION, keyed(states, SALE_DAY_KEY))

    run_in_parallel(
        draft.spark,
        [upsert_sale_states, partial(draft.append, SALE_ITEMS_SEEN, new_items.keys)],
    )


def _compute_next_states(states: DataFrame, new_items: KeyedRows) -> DataFrame:
    """Return the updated state of each sale that has new items.

    Each sale's running balance starts at minus its outstanding amount, in an opening row whose null
    ``line_no`` sorts first. The net amounts of its new items are then added in line order.
    """
    opening_balances = (
        new_items.rows.groupBy(SALE_DAY_KEY)
        .agg(min_by("total_amount", "line_no").alias("stated"))
        .join(prune_by_key_range(states, new_items), SALE_DAY_KEY, "left")
        .withColumn("total_amount", coalesce("total_amount", "stated"))
        .withColumn("paid", expr("coalesce(items_net, 0) - total_amount"))
        .drop("stated", "status")
    )
    item_deltas = new_items.rows.selectExpr(
        *SALE_DAY_KEY, "line_no", "1L AS items", "net AS items_net", "net AS paid"
    )
    balance_entries = opening_balances.unionByName(
        item_deltas, allowMissingColumns=True
    )
    completed_line_expr = (
        f"least(completed_line_no, if(balance >= -{TOLERANCE}, line_no, NULL))"
    )
    status_expr = f"""CASE
        WHEN completed_line_no IS NULL THEN 'open'
        WHEN items_net > total_amount + {TOLERANCE} THEN 'excess'
        ELSE 'complete'
    END"""
    return (
        with_running_totals(balance_entries, SALE_DAY_KEY, ["line_no"], balance="paid")
        .groupBy(SALE_DAY_KEY)
        .agg(
            F.max("total_amount").alias("total_amount"),
            F.sum("items").alias("items"),
            sum_exact("items_net").alias("items_net"),
            expr(f"min({completed_line_expr}) AS completed_line_no"),
        )
        .withColumn("status", expr(status_expr))
    )


def stream_first_items(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERY_COUNT
) -> DataFrame:
    """Replay the full feed and return the first line per item and sale date."""
    first_items = replay(spark, data_dir, start_first_items, deliveries).current()[
        FIRST_ITEMS
    ]
    return first_items.select("sale_date", "item_id", "line_no", *ITEM.cells)


def stream_daily_channel_revenue(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERY_COUNT
) -> DataFrame:
    """Replay the full feed and return revenue per day and channel."""
    return replay(spark, data_dir, start_channel_revenue, deliveries).current()[
        CHANNEL_REVENUE
    ]


def stream_sale_completion(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERY_COUNT
) -> DataFrame:
    """Replay the full feed and return each sale's status: open, complete or excess."""
    return replay(spark, data_dir, start_sale_completion, deliveries).current()[
        SALE_COMPLETION
    ]

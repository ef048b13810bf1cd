"""Replay of a stored feed through a streaming job, to inspect the output it would produce."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from starloom.session import run_in_parallel, with_scaled_partitions
from starloom.sources.feed import feed_path, open_feed, require_feed
from starloom.sources.scratch import create_scratch_folder
from starloom.sources.warehouse import Warehouse
from starloom.streaming.feed_stream import FeedStream

DELIVERY_COUNT = 3
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    # Each row group is parsed by a single task, so large row groups would leave most cores idle.
    "parquet.block.size": 4 * 2**20,
}


def replay(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[[FeedStream], StreamingQuery],
    deliveries: int = DELIVERY_COUNT,
) -> Warehouse:
    """Replay the full feed in line order through a job that writes to a fork of the warehouse.

    Each delivery is staged in a hidden folder, then renamed so all its files appear at once. The
    job stops after each delivery and resumes from its checkpoint for the next.
    """
    inbox = create_scratch_folder(spark, "inbox")
    fork = Warehouse(spark, data_dir).fork()
    require_feed(spark, feed_path(data_dir))
    feed = open_feed(with_scaled_partitions(spark, [feed_path(data_dir)]), data_dir)
    writers = (
        part.write.options(**_WRITE_OPTIONS)
        for part in _split_by_line_number(feed, deliveries)
    )
    writers_by_name = {
        f"delivery-{number}": writer for number, writer in enumerate(writers, start=1)
    }
    run_in_parallel(
        spark,
        [
            partial(writer.parquet, f"{inbox}/_{name}")
            for name, writer in writers_by_name.items()
        ],
    )
    for name in writers_by_name:
        fork.storage.rename(f"{inbox}/_{name}", f"{inbox}/{name}")
        start_job(FeedStream(inbox, fork)).awaitTermination()
    return fork


def _split_by_line_number(feed: DataFrame, num_splits: int) -> list[DataFrame]:
    probabilities = [i / num_splits for i in range(1, num_splits)]
    quantiles = (
        feed.approxQuantile("line_no", probabilities, 0.01) if probabilities else []
    )
    if not quantiles:
        return [feed]
    bounds = sorted(set(map(int, quantiles)))
    line_no = col("line_no")
    inner_ranges = [
        (line_no > low) & (line_no <= high) for low, high in pairwise(bounds)
    ]
    return [
        feed.filter(predicate)
        for predicate in (line_no <= bounds[0], *inner_ranges, line_no > bounds[-1])
    ]

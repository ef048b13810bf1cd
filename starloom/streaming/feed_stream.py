"""Streaming reads of feed files from an inbox, with exactly-once publishing of each micro-batch.

A line may correct an arbitrarily old date, so no watermark could safely evict the state of an id.
That state is stored in warehouse tables instead, where it uses no executor memory and is committed
in the same version as the results and the batch id.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starloom.operators.upsert import KeyedRows, keyed, matching
from starloom.operators.winners import deduplicate_by_rank
from starloom.session import with_settings
from starloom.sources.feed import build_sentinel_schema, fail_on_missing_columns
from starloom.sources.scratch import materialize_measured, scratch_scope
from starloom.sources.warehouse import Draft, Snapshot, Warehouse
from starloom.streaming.checkpoints import (
    Checkpoint,
    StreamMismatchError,
    get_last_batch_id,
)

BatchStep = Callable[[Draft, DataFrame], None]


@dataclass(frozen=True)
class FeedStream:
    """A stream of Parquet feed files under ``inbox``, with results written to ``warehouse``.

    A job processes the available files and stops, unless given a trigger ``interval`` such as
    "1 minute". On restart it resumes from its checkpoint. A file with a missing column fails the
    job before any of that batch is published.
    """

    inbox: str
    warehouse: Warehouse
    interval: str | None = None
    files_per_batch: int | None = None

    def raw(self, num_state_stores: int | None = None) -> DataFrame:
        """Stream the raw feed lines.

        Spark keeps one state store per shuffle partition; ``num_state_stores`` overrides the count.
        """
        spark = self.warehouse.spark
        if num_state_stores:
            spark = with_settings(
                spark, {"spark.sql.shuffle.partitions": str(num_state_stores)}
            )
        reader = spark.readStream.schema(build_sentinel_schema())
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return fail_on_missing_columns(
            reader.parquet(self.inbox, recursiveFileLookup=True)
        )

    def writer(self, job: str, rows: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = Checkpoint(self.warehouse, job).folder
        return rows.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
            **trigger
        )

    def start(
        self, job: str, rows: DataFrame, step: BatchStep, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that applies each micro-batch to a new warehouse version using ``step``."""
        notes = self.warehouse.current().notes
        Checkpoint(self.warehouse, job).require(*_get_committed_progress(notes, job))
        publish = partial(publish_batch, self.warehouse, job, step)
        return (
            self.writer(job, rows).outputMode(output_mode).foreachBatch(publish).start()
        )

    def start_appending(self, job: str, rows: DataFrame) -> StreamingQuery:
        """Start a query that appends to a plain Parquet folder named ``job`` in the warehouse."""
        folder = f"{self.warehouse.root}/{job}"
        checkpoint = Checkpoint(self.warehouse, job)
        checkpoint.require(
            get_last_batch_id(self.warehouse, f"{folder}/_spark_metadata")
        )
        return self.writer(job, rows).format("parquet").start(folder)


def _get_committed_progress(notes: dict, job: str) -> tuple[int, str | None]:
    """Return the last published batch id and the id of the query that produced it."""
    return notes.get(f"{job}_batch", -1), notes.get(f"{job}_query")


def publish_batch(
    warehouse: Warehouse, job: str, step: BatchStep, batch: DataFrame, batch_id: int
) -> None:
    """Apply a batch idempotently, skipping a replay of one published just before a failure."""
    draft = warehouse.begin()
    checkpoint = Checkpoint(warehouse, job)
    published_batch_id, query_id = _get_committed_progress(draft.notes, job)
    checkpoint.require(published_batch_id, query_id)
    if batch_id == published_batch_id:
        # A replay must still be consumed: Spark commits its own state only as the rows are read.
        batch.write.format("noop").mode("overwrite").save()
        return
    with scratch_scope():
        step(draft, batch)
    progress = {f"{job}_batch": batch_id, f"{job}_query": checkpoint.query_id()}
    draft.publish(f"streamed batch {batch_id} of {job}", **progress)


def materialize_ordered_batch(draft: Draft, job: str, batch: DataFrame) -> DataFrame:
    """Materialize a batch for an order-sensitive job and record its highest line number.

    Raises ``StreamMismatchError`` unless every line comes after all lines of earlier batches.
    """
    last_line_key = f"{job}_last_line"
    bound_exprs = {"first": "min(line_no)", "last": "max(line_no)"}
    lines, bounds = materialize_measured(batch, draft.spark, **bound_exprs)
    if bounds["first"] is not None:
        if (
            last_line_key in draft.notes
            and bounds["first"] <= draft.notes[last_line_key]
        ):
            raise StreamMismatchError(
                f"{job} needs its files in line order, "
                f"but line {bounds['first']} came after line {draft.notes[last_line_key]}."
            )
        draft.notes[last_line_key] = bounds["last"]
    return lines


def find_superseding_rows(
    snapshot: Snapshot,
    table_name: str,
    rows: DataFrame,
    key: Sequence[str],
    rank_expr: str,
) -> KeyedRows:
    """Return the top-ranked row per key, if the key is new or the row outranks the stored one.

    Upserting the result keeps the top-ranked row seen so far, regardless of arrival order.
    """
    candidates = keyed(
        deduplicate_by_rank(rows, key, rank_expr, rows.columns), key, snapshot.spark
    )
    if not snapshot.has_files(table_name):
        return candidates
    existing_ranks = matching(snapshot[table_name], candidates).selectExpr(
        *key, f"{rank_expr} AS to_beat"
    )
    joined_df = candidates.rows.join(existing_ranks, candidates.key, "left")
    return keyed(
        joined_df.filter(f"to_beat IS NULL OR {rank_expr} > to_beat").drop("to_beat"),
        key,
    )

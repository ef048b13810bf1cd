"""Validation that a stream's checkpoint and its output cover the same batches.

If only one of them is lost or rolled back, new files could be mistaken for replays, or old files
wrongly treated as loaded.
"""

import json
from dataclasses import dataclass

from starloom.sources.warehouse import Warehouse


class StreamMismatchError(ValueError):
    """Continuing would skip lines or apply them out of order. This error is not retryable."""


def get_last_batch_id(warehouse: Warehouse, log_dir: str) -> int:
    """Return the highest batch id in a Spark metadata log folder, or -1 if there is none."""
    names = (name.removesuffix(".compact") for name in warehouse.storage.names(log_dir))
    return max((int(name) for name in names if name.isdigit()), default=-1)


@dataclass(frozen=True)
class Checkpoint:
    """A job's checkpoint, stored in the warehouse because its batch ids are only valid there."""

    warehouse: Warehouse
    job: str

    @property
    def folder(self) -> str:
        return f"{self.warehouse.root}/streams/{self.job}"

    def query_id(self) -> str | None:
        storage = self.warehouse.storage
        path = f"{self.folder}/metadata"
        return json.loads(storage.read(path))["id"] if storage.exists(path) else None

    def require(self, published_batch_id: int, query_id: str | None = None) -> None:
        """Raise if the output's last batch id or query id is inconsistent with this checkpoint."""
        committed_batch_id, started_batch_id = (
            get_last_batch_id(self.warehouse, f"{self.folder}/{log}")
            for log in ("commits", "offsets")
        )
        if published_batch_id > started_batch_id or query_id not in (
            None,
            self.query_id(),
        ):
            raise StreamMismatchError(
                f"{self.folder} is not the checkpoint that made the results of {self.job}. "
                "Put that one back, or return the results to before the job's first batch."
            )
        if published_batch_id < committed_batch_id:
            raise StreamMismatchError(
                f"The results of {self.job} lack batches {published_batch_id + 1} to {committed_batch_id}, which "
                f"{self.folder} has consumed. Restore a version that has them, or one from before "
                "the job's first batch and start it without that checkpoint."
            )

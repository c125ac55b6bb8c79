"""Log-structured streaming tables whose append cost scales with batch size, not table age.

Each micro-batch writes one part. Compaction is tiered: every eighth batch also merges the seven
preceding parts, every 64th the seven larger parts before those, and so on. After n batches,
write amplification is log8(n) and the table has at most seven active parts per tier.
"""

from collections.abc import Collection, Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from demandlab.sources.parquet_files import write_with_metrics
from demandlab.sources.versioned import VersionedTable, deduplicate_by_key
from demandlab.streaming.runner import write_noop

FAN_IN = 8

# Slots wrap around at this count, which bounds each part's metadata size and partition count.
N_SLOTS = FAN_IN**4


class DeduplicationRule(NamedTuple):
    """Among rows with the same ``keys``, keep the one that ranks highest by ``precedence``."""

    keys: Sequence[str]
    precedence: Sequence[str]


class BatchLog:
    """A compacting log of micro-batches, optionally deduplicated by the ``winners`` rule.

    ``slot`` is an integer SQL expression used as the lookup key, such as a day or a hash. Each
    part records its slots in its metadata and buckets them into as many partitions as it has
    batches. Data never expires: a lookup for a late row just reads a partition of an old part.
    """

    def __init__(
        self,
        table: VersionedTable,
        slot: str = "0",
        winners: DeduplicationRule | None = None,
    ):
        self.table, self._winners = table, winners
        self._slot = f"pmod({slot}, {N_SLOTS})"
        self._notes = lru_cache(table.notes)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch exactly once, compacting earlier parts when due."""
        if self.table.is_committed(batch_id):
            write_noop(df)
            return
        active_parts = _get_active_parts(batch_id)
        n_batches = _count_batches_in_part(batch_id)
        if parts_to_compact := sorted(
            set(_get_active_parts(batch_id - 1)) - set(active_parts)
        ):
            df = df.unionByName(self.table.read(parts_to_compact))
        if self._winners:
            df = deduplicate_by_key(df, *self._winners)
        partition_exprs = (
            {"shelf": f"{self._slot} % {n_batches} AS shelf"}
            if parts_to_compact
            else {}
        )
        metrics = write_with_metrics(
            df.selectExpr("*", *partition_exprs.values()),
            self.table.folder(batch_id),
            {"slots": f"collect_set({self._slot})"},
            partition_by=list(partition_exprs),
        )
        current_parts = [(part, "") for part in active_parts]
        self.table.mark(
            batch_id, df.schema, current=current_parts, winners=self._winners, **metrics
        )

    def read(self) -> DataFrame:
        """Read the current rows, applying the deduplication rule if there is one."""
        return self.table.read_current()

    def slots_of(self, df: DataFrame) -> set[int]:
        """Return the distinct slots of the rows in ``df``."""
        return {slot for (slot,) in df.selectExpr(self._slot).distinct().collect()}

    def within(self, slots: Collection[int], last_batch_id: int) -> DataFrame:
        """Read the rows in ``slots`` written by batches up to and including ``last_batch_id``."""
        target_slots = {slot % N_SLOTS for slot in slots}
        folders = set()
        for part in _get_active_parts(last_batch_id):
            folder = self.table.folder(part)
            n_batches = _count_batches_in_part(part)
            for slot in target_slots.intersection(self._notes(part)["slots"]):
                folders.add(
                    f"{folder}/shelf={slot % n_batches}" if n_batches > 1 else folder
                )
        df = self.table.read_folders(sorted(folders), self._notes(last_batch_id))
        return df.where(
            f"{self._slot} IN ({', '.join(map(str, target_slots)) or 'NULL'})"
        )


def _count_batches_in_part(part: int) -> int:
    """Return a part's batch count: the largest power of ``FAN_IN`` that divides ``part + 1``."""
    n_batches = 1
    while (part + 1) % (n_batches * FAN_IN) == 0:
        n_batches *= FAN_IN
    return n_batches


def _get_active_parts(last_batch_id: int) -> list[int]:
    """Return the parts covering each batch through ``last_batch_id`` exactly once, newest first."""
    parts, part = [], last_batch_id
    while part >= 0:
        parts.append(part)
        part -= _count_batches_in_part(part)
    return parts

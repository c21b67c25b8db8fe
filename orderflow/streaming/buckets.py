"""Tables kept in buckets, of which a micro-batch rewrites only those that it changes.

Every epoch writes its buckets to folders of its own.  Last of all it writes an index of
the folders that each bucket of each table is now in.  Readers go by the newest index, so
they never see half an epoch, and an epoch that is run again starts from the same tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from orderflow.streaming import snapshots as SN

INDEX = "name string, bucket int, written int"


class BucketedTables:
    """The tables below ``root`` as the last epoch before ``epoch`` left them."""

    def __init__(self, spark: SparkSession, root: str, epoch: int | None = None):
        self.spark, self.root = spark, root
        done = [e for e in SN.epochs(spark, f"{root}/_index") if epoch is None or e < epoch]
        self.started = bool(done)
        rows = spark.read.schema(INDEX).parquet(SN.epoch_path(f"{root}/_index", done[-1])).collect() if done else []
        self.parts: dict[tuple[str, int], list[int]] = {}  # the epochs whose folders make up each bucket of a table
        for r in sorted(rows, key=lambda r: r["written"]):
            self.parts.setdefault((r["name"], r["bucket"]), []).append(r["written"])

    @property
    def where(self) -> dict[tuple[str, int], int]:
        """The last epoch that wrote to each bucket of a table."""
        return {key: written_by[-1] for key, written_by in self.parts.items()}

    def read(self, name: str, like: DataFrame, buckets: Iterable[int] | None = None, written: int | None = None) -> DataFrame:
        """The columns of ``like`` of table ``name``, or of some of its ``buckets``, as they are or as epoch ``written`` left them."""
        wanted = None if buckets is None else set(buckets)
        found = [(b, e) for (n, b), written_by in list(self.parts.items()) if n == name and (wanted is None or b in wanted) for e in written_by]
        if written is not None:
            present = self._present(name, written)
            found = [(b, written) for b in (present if wanted is None else present & wanted)]
        if not found:
            return like.limit(0)
        paths = [f"{SN.epoch_path(f'{self.root}/{name}', e)}/bucket={b}" for b, e in found]
        return self.spark.read.schema(like.schema).parquet(*paths)

    def _present(self, name: str, epoch: int) -> set[int]:
        return set(SN.numbered_folders(self.spark, SN.epoch_path(f"{self.root}/{name}", epoch), "bucket"))

    def write(self, name: str, rows: DataFrame, epoch: int, buckets: Iterable[int] | None = None) -> None:
        """Write ``rows``, which a column ``bucket`` deals; they replace all that ``buckets`` held.

        Rebalancing puts a bucket into few files, and splits one that is too large for a task."""
        self.deal(name, rows.hint("rebalance", "bucket"), epoch)
        present = self._present(name, epoch)
        self.forget(name, present | set(buckets or ()))
        self.add(name, epoch, present)

    def deal(self, name: str, rows: DataFrame, epoch: int) -> None:
        """Write ``rows`` to their buckets' folders from the tasks that they are in, without moving them; they count once added."""
        rows.write.mode("overwrite").partitionBy("bucket").parquet(SN.epoch_path(f"{self.root}/{name}", epoch))

    def add(self, name: str, epoch: int, buckets: Iterable[int] | None = None) -> None:
        """Add what ``epoch`` wrote of ``buckets``, or of all, to what they hold."""
        present = self._present(name, epoch)
        for bucket in present if buckets is None else present & set(buckets):
            self.parts.setdefault((name, bucket), []).append(epoch)

    def forget(self, name: str, buckets: Iterable[int]) -> None:
        """Leave ``buckets`` empty; their folders stay."""
        for bucket in buckets:
            self.parts.pop((name, bucket), None)

    def commit(self, epoch: int) -> None:
        """Make what was written visible to readers and later epochs."""
        rows = [(name, bucket, written) for (name, bucket), epochs in self.parts.items() for written in epochs]
        SN.write_epoch(self.spark.createDataFrame(rows, INDEX).coalesce(1), f"{self.root}/_index", epoch)

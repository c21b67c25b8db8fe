"""Micro-batch snapshots: every epoch writes its own folder ``epoch=N``.

A replayed epoch overwrites its own folder, so replays after a restart are
harmless; readers use the highest epoch whose folder is complete (has _SUCCESS).
State for the next epoch is read back from the previous epoch's folder, which
also cuts the lineage between micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderflow import schemas


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``{data_dir}/{name}.parquet`` (a file or a folder of files) read as a stream with
    its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schemas.ALL[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not is_directory(spark, path):
        # A file stream watches folders; a one-character class turns the single file
        # into a pattern that matches only itself.
        path = path[:-1] + f"[{path[-1]}]"
    return reader.parquet(path)


def epochs(spark: SparkSession, root: str) -> list[int]:
    """Complete epochs under ``root``, ascending."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("epoch=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def numbered_folders(spark: SparkSession, root: str, name: str) -> list[int]:
    """The numbers N of all folders ``name=N`` in ``root``."""
    p, fs = _fs(spark, root)
    found = [status.getPath().getName() for status in fs.listStatus(p)]
    return [int(f.split("=", 1)[1]) for f in found if f.startswith(f"{name}=")]


def epoch_path(root: str, epoch: int) -> str:
    return f"{root}/epoch={epoch}"


def previous(spark: SparkSession, root: str, epoch: int, ddl: str | None = None) -> DataFrame | None:
    """The snapshot of the latest complete epoch before ``epoch``, or None."""
    earlier = [e for e in epochs(spark, root) if e < epoch]
    if not earlier:
        return None
    reader = spark.read
    if ddl:
        reader = reader.schema(ddl)
    return reader.parquet(epoch_path(root, earlier[-1]))


def latest(spark: SparkSession, root: str, ddl: str | None = None) -> DataFrame | None:
    done = epochs(spark, root)
    if not done:
        return None
    reader = spark.read.schema(ddl) if ddl else spark.read
    return reader.parquet(epoch_path(root, done[-1]))


def write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(epoch_path(root, epoch))


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything available now through ``handler`` and stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

"""Write large numbers of small Parquet partitions to a mounted file system.

On such file systems, Spark's writer spends far longer setting up a small partition than writing its rows: without
Hadoop's native library, it spawns a process to set permissions on every directory, file and checksum. Arrow's writer
avoids this overhead.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyframe.session import preferring
from tallyframe.sources.data_sets import PARTITIONED_WRITE_CONF

_ROW_GROUP_BYTES = 8 << 20
# With any lower limit, Spark checks the batch size after every row, which costs more than writing the row.
_ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}


def write_folders(df: DataFrame, root: str, partition_by: Sequence[str]) -> None:
    """Write `df` as a partitioned Parquet dataset to the new directory `root`, which every executor must have mounted.

    Rows with equal `partition_by` values must be contiguous within each Spark partition, and the values must be
    path-safe. Files are renamed into place once complete, and a retried task overwrites its earlier attempt's files.
    """
    write_id = uuid4().hex

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():05}-{write_id}.parquet"
        temp_name = f".{uuid4().hex}"
        written_paths = set()
        for partition_path, slices in groupby(
            _split_batches_by_key(batches, partition_by), itemgetter(0)
        ):
            if partition_path in written_paths:
                raise ValueError(f"The rows of {partition_path} do not come together.")
            written_paths.add(partition_path)
            target_dir = Path(root, partition_path)
            target_dir.mkdir(parents=True, exist_ok=True)
            _write_file(map(itemgetter(1), slices), target_dir / temp_name)
            (target_dir / temp_name).replace(target_dir / file_name)
        return iter(())

    with preferring(df.sparkSession, _ARROW_BATCH_CONFIG | PARTITIONED_WRITE_CONF):
        df.mapInArrow(write_partition, "name string").write.format("noop").mode(
            "append"
        ).save()


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield the partition path and non-key columns for each run of rows with equal `keys` in each batch."""
    for batch in filter(len, batches):
        key_changes = [
            pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        data_batch = batch.drop_columns(list(keys))
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.any(key_changes, axis=0)) + 1, len(batch)]
        ):
            yield "/".join(
                f"{key}={batch[key][start].as_py()}" for key in keys
            ), data_batch.slice(start, stop - start)


def _write_file(batches: Iterator[pa.RecordBatch], path: Path) -> None:
    row_group = [next(batches)]
    n_bytes = row_group[0].nbytes
    with pa.OSFile(str(path), "wb") as file, pq.ParquetWriter(
        file, row_group[0].schema, store_schema=False
    ) as writer:
        for batch in batches:
            if n_bytes >= _ROW_GROUP_BYTES:
                writer.write_table(pa.Table.from_batches(row_group))
                row_group, n_bytes = [], 0
            row_group.append(batch)
            n_bytes += batch.nbytes
        writer.write_table(pa.Table.from_batches(row_group))

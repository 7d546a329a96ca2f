"""Fault injection for simulating a crash partway through a write."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tallyframe.sources.partitioned_table import PartitionedTable


@contextmanager
def crash_in_write(after_storing: str) -> Iterator[None]:
    """Inject a failure into the block's first table write and assert that the block raises it.

    Only rows matching the SQL predicate `after_storing` are written before the failure.
    """
    original_replace = PartitionedTable.replace

    def write_partially_then_fail(table, rows):
        original_replace(table, rows.where(after_storing))
        raise RuntimeError("simulated crash")

    with patch.object(
        PartitionedTable, "replace", write_partially_then_fail
    ), pytest.raises(Exception, match="simulated crash"):
        yield

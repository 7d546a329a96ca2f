"""Tests for batched fitting of time series stored as arrays."""

import numpy as np

from tallyframe.operators.batches import to_struct_lists, fit_series
from tallyframe.operators.panel import Panel
from tallyframe.schemas import DOUBLE, LONG, schema
from tests.builders import FIRST_DAY, date_range, values


def test_fit_batch_size_is_bounded_regardless_of_partition_size(spark):
    def sum_batch(series):
        return to_struct_lists(
            np.ones(len(series), int),
            total=series.sum(1),
            among=np.full(len(series), len(series)),
        )

    series_df = spark.range(0, 2_345, 1, 1).selectExpr(
        "id", "array(id, 2 * id) AS series"
    )
    fitted_df = fit_series(
        Panel(series_df, tuple(date_range(FIRST_DAY, 2))),
        sum_batch,
        schema(total=DOUBLE, among=LONG),
        "number",
    )
    rows = values(fitted_df)
    assert [row[:3] for row in rows] == [
        (series_id, 1, 3 * series_id) for series_id in range(2_345)
    ]
    assert max(batch_size for *_, batch_size in rows) <= 500

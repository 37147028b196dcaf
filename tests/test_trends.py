"""Daily backup volume against its reference SQL, and the hourly wait-category trend against a
plain-Python rollup of the wait deltas."""

from __future__ import annotations

from collections import defaultdict

import pytest
from conftest import assert_same_rows, compare_with_sql, duck, sf_dir
from fleetpulse.operators import waits as W
from fleetpulse.sources.telemetry import Telemetry


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_wait_category_trend_rolls_up_deltas(spark, data_root, sf):
    waits = Telemetry(spark, sf_dir(data_root, sf)).wait_samples
    sums = defaultdict(lambda: [None, None, None])
    for r in W.wait_deltas(waits).where("NOT is_ignorable").collect():
        key = (r.server_name, r.check_date.replace(minute=0, second=0, microsecond=0), r.wait_category)
        for i, v in enumerate((r.delta_wait_ms, r.delta_signal_ms, r.delta_tasks)):
            if v is not None:  # SQL sums skip nulls and are null only when every value is
                sums[key][i] = v if sums[key][i] is None else sums[key][i] + v
    hour_total = defaultdict(int)
    for (s, h, _), v in sums.items():
        hour_total[(s, h)] += v[0] or 0
    expected = [(s, h, c, v[0], v[1], v[2], v[0] * 100.0 / hour_total[(s, h)] if hour_total[(s, h)] else None)
                for (s, h, c), v in sums.items()]
    got = W.wait_category_trend(waits).collect()
    assert len(got) > 0
    assert_same_rows([tuple(r) for r in got], expected, tol=1e-9)

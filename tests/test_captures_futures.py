"""Capture-level and futures jobs checked against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from enermart.plans import  settlements
from tests.oracle import assert_same_rows


CSV_CASES = [
    (settlements.settle_csv_repeats, settlements.SETTLE_CSV_REPEATS_SQL),
    (settlements.nodal_gas_prices_load, settlements.NODAL_GAS_PRICES_LOAD_SQL),
    (settlements.basis_swaps_load, settlements.BASIS_SWAPS_LOAD_SQL),
    (settlements.holiday_inference, settlements.HOLIDAY_INFERENCE_SQL),
]


@pytest.mark.parametrize("job,sql", CSV_CASES, ids=[c[0].__name__ for c in CSV_CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_settlement_jobs_match_sql(spark, folder_name, job, sql):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    assert_same_rows(job(spark, folder), folder, sql)

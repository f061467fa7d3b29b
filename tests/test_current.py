"""The past-moment view of the unified table."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from yieldlake.plans import current
from yieldlake.plans.sql import reference_sql
from yieldlake.schemas import FACT_TABLES


def test_as_of_after_everything_equals_now(spark, tiny_dir):
    now = current.unified_yields(spark, tiny_dir).collect()
    later = current.unified_yields_as_of(spark, tiny_dir, "2100-01-01 00:00:00").collect()
    assert_same(later, now, json_cols=(2,))


def test_as_of_never_uses_later_rows(spark, tiny_dir):
    cut = "2025-03-01 00:00:00"
    rows = current.unified_yields_as_of(spark, tiny_dir, cut).collect()
    assert all(r.created_at.isoformat() <= "2025-03-01T00:00:00" for r in rows)


@pytest.mark.parametrize("cut", ["2025-02-01 00:00:00", "2025-04-15 12:00:00", "2025-05-05 00:00:00"])
def test_as_of_equals_the_tables_cut_to_that_moment(spark, small_dir, cut):
    got = current.unified_yields_as_of(spark, small_dir, cut).collect()
    where = {name: f"created_at <= TIMESTAMPTZ '{cut}+00'" for name in FACT_TABLES + ["batch_ledger"]}
    assert_same(got, duck(small_dir, reference_sql("unified_yields"), where), json_cols=(2,))

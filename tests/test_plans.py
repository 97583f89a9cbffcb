"""Physical plans: native code only, pushed-down scans, no single-task bottlenecks."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from portolan.plans import reports
from portolan.plans.arrivals import stage_arrivals
from portolan.plans.cities import stage_cities
from portolan.plans.snapshots import restore_arrivals, snapshot_staging
from portolan.plans.staging import month_slice, lookups_for, staged_arrivals, staged_cities
from portolan.sources.inputs import read_arrivals, read_cities


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_native(plan: str) -> None:
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, marker
    assert "SinglePartition" not in plan


def test_staging_pipelines_have_no_python_and_no_single_partition(spark, sf_small):
    lookups = lookups_for(spark, sf_small)
    _assert_native(_plan(stage_arrivals(read_arrivals(spark, sf_small), lookups, check_ids=False)))
    _assert_native(_plan(stage_cities(read_cities(spark, sf_small), check_ids=False)))


def test_staging_has_one_row_shuffle_and_broadcast_lookups(spark, sf_small):
    lookups = lookups_for(spark, sf_small)
    plan = _plan(stage_arrivals(read_arrivals(spark, sf_small), lookups, check_ids=False))
    row_exchanges = [k for k in re.findall(r"Exchange hashpartitioning\(([^)]*)", plan) if "arrival_date" in k]
    assert len(row_exchanges) == 1
    assert plan.count("BroadcastHashJoin") == 4


def test_report_without_labels_joins_no_dictionary(spark, sf_small):
    assert "Join" not in _plan(reports.monthly_influx(spark, sf_small))


@pytest.mark.parametrize("report", [reports.month_over_month_influx_change, reports.duplicate_collapse_report])
def test_report_scans_the_arrivals_once(spark, sf_small, report):
    assert _plan(report(spark, sf_small)).count("FileScan parquet") == 1


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(reports.monthly_influx(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "arrival_records" in line][0]
    assert "i94port" not in scan and "visatype" not in scan


def test_month_slice_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(month_slice(read_arrivals(spark, sf_small), 2016, 7))
    assert "PushedFilters: [IsNotNull(i94yr), IsNotNull(i94mon), GreaterThanOrEqual(i94yr" in plan


def test_snapshot_restore_prunes_other_months(spark, sf_small, scratch):
    arrivals = staged_arrivals(spark, sf_small, check_ids=True)
    cities = staged_cities(spark, sf_small, check_ids=True)
    snapshot_staging(arrivals, cities, scratch, "2017-11")
    snapshot_staging(arrivals, cities, scratch, "2017-12")
    restored = restore_arrivals(spark, scratch, "2017-12")
    plan = _plan(restored)
    assert "PartitionFilters: [isnotnull(snapshot_month" in plan and "2017-12" in plan
    got, expected = (Counter(map(str, df.select(arrivals.columns).collect())) for df in (restored, arrivals))
    assert got == expected


def test_reports_aggregate_before_joining(spark, sf_small):
    plan = _plan(reports.arrival_share_by_state(spark, sf_small)).splitlines()
    joined = [plan[i + 1] for i, line in enumerate(plan) if "Join" in line]
    assert joined and all(":- HashAggregate" in side and "count(1)" in side for side in joined)


def test_skewed_groups_are_split_before_their_final_merge(spark, sf_small):
    sketch = _plan(reports.approx_distinct_travellers_by_state(spark, sf_small))
    assert "hll_union_agg" in sketch and "keys=[state_address#" in sketch and "_salt#" in sketch
    ranked = _plan(reports.top_airlines_by_state(spark, sf_small))
    assert ranked.count("Window [row_number()") == 2
    quantiles = _plan(reports.approx_age_quantiles_by_visa(spark, sf_small))
    assert "percentile_approx" not in quantiles and "Window [sum(" in quantiles

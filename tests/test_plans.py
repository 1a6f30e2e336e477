"""Physical plans keep the properties that matter at scale."""

import re
import shutil

import pytest

from gridcast.plans import jobs
from gridcast.plans.inputs import GridTables, files_state
from gridcast.plans.warehouse import Warehouse
from gridcast.session import SHUFFLE_PARTITIONS, size_tasks


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_windows(plan: str) -> list[str]:
    # A window whose partition spec is empty moves all its rows to one task.
    return [line for line in plan.splitlines() if re.search(r"Window \[.*\], \[\], \[", line)]


def plan_from_raw(spark, root, job) -> str:
    """The plan of a job over a warehouse without staged tables, so the whole of it shows."""
    key = jobs._inputs(spark, root)
    staged = jobs._WAREHOUSES.pop(key, None)
    jobs._WAREHOUSES[key] = Warehouse(GridTables(spark, root))
    try:
        return executed(job(spark, root))
    finally:
        del jobs._WAREHOUSES[key]
        if staged:
            jobs._WAREHOUSES[key] = staged


@pytest.mark.parametrize(
    "job",
    [
        jobs.clean_energy_demand_job,
        jobs.clean_weather_job,
        jobs.weather_by_position_job,
        jobs.regularize_hourly_job,
        jobs.build_features_job,
        jobs.analysis_table_job,
        jobs.latest_snapshot_job,
        jobs.relational_records_after_changes_job,
    ],
)
def test_no_python_and_no_single_task_window(spark, sf0001, job):
    plan = plan_from_raw(spark, sf0001, job)
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsIn|MapIn(Pandas|Arrow)", plan)
    assert single_partition_windows(plan) == []


def test_correlations_are_summed_without_a_row_per_pair(spark, sf0001):
    plan = plan_from_raw(spark, sf0001, jobs.load_autocorrelation_job)
    assert "FlatMapGroupsInArrow" in plan and "posexplode" not in plan
    assert single_partition_windows(plan) == []


def test_scan_reads_only_needed_columns(spark, sf0001):
    from gridcast.plans import cleaning

    raw = GridTables(spark, sf0001)
    plan = executed(cleaning.clean_energy_demand(raw.energy))
    schemas = re.findall(r"struct<([^>]*)>", plan)
    assert schemas
    for s in schemas:
        assert "generation_" not in s and "forecast_" not in s


def test_a_range_of_hours_is_filtered_in_the_scan(spark, sf0001):
    plan = executed(jobs.records_in_range_job(spark, sf0001))
    assert "ExistingRDD" not in plan
    assert re.search(r"FileScan parquet .*DataFilters: \[[^\]]*\(ts#\d+ >= ", plan)


def test_replaced_exports_count_as_new(spark, sf0001, tmp_path):
    copy = str(shutil.copytree(sf0001, tmp_path / "exports", copy_function=shutil.copyfile))  # writable, even if the exports are not
    before = files_state(spark, copy)
    assert files_state(spark, copy) == before
    shutil.copy(f"{copy}/grid_areas.parquet", f"{copy}/record_changes.parquet")
    assert files_state(spark, copy) != before


def test_some_exports_are_enough(spark, sf0001, tmp_path):
    shutil.copy(f"{sf0001}/energy_hourly.parquet", tmp_path)
    assert files_state(spark, str(tmp_path)).startswith("1-")
    assert not jobs.daily_load_means_job(spark, str(tmp_path)).isEmpty()


def test_shuffles_get_more_partitions_for_larger_exports(spark):
    session = spark.newSession()  # its settings are its own
    session.conf.set("spark.sql.shuffle.partitions", "3")
    size_tasks(session, 8 << 20)
    assert session.conf.get(SHUFFLE_PARTITIONS, None) is None  # three partitions are enough
    size_tasks(session, 100 << 20)
    assert session.conf.get(SHUFFLE_PARTITIONS) == "25"
    size_tasks(session, 8 << 20)
    assert session.conf.get(SHUFFLE_PARTITIONS) == "25"
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32m")
    size_tasks(session, 100 << 20)
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "32m"  # a session's own size stays

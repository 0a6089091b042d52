"""Plan checks: no job plans a Cartesian product or a nested-loop join, and Python runs
only in the jobs that decode files or compute on coordinates."""

import pytest

from tests.conftest import data_dir
from tests.test_jobs_against_sql import JOBS

# Jobs whose plans may hold Arrow-batched Python: reprojection and grid clipping.
PYTHON_ALLOWED = {"grid_meshblocks", "grid_cell_density", "reproject_ta_layer"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, name):
    plan = JOBS[name](spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "Python" not in plan and "MapInArrow" not in plan and "MapInPandas" not in plan


def test_delivery_lines_filter_reaches_the_scan(spark):
    from refsync.plans import layers as L
    from refsync.sources.tables import Tables

    t = Tables(spark, data_dir("sf0.01"))
    staged = L.stage_concordance(t.concordance_drops, t.drop_files).rows
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(delivery_file), EqualTo(delivery_file," in plan


def test_review_prunes_unused_columns(spark):
    from refsync.plans import imports

    plan = imports.review_meshblock_changes(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "ogc_fid" not in plan
    assert "PushedFilters: [IsNotNull(mb_code)]" in plan

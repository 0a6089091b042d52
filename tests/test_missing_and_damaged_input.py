"""Deliveries that are missing, damaged or oddly written. All rows and archives are made up."""

import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from refsync.functions.text import cast_fails, decimal_or_null, is_digest
from refsync.operators.accounts import app_payloads
from refsync.plans import imports
from refsync.sinks.store import TableStore
from refsync.streaming.reload import staged_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def without_markers(spark, tmp_path_factory):
    """A data folder in which no delivery is complete."""
    source, folder = data_dir("sf0.001"), tmp_path_factory.mktemp("incomplete")
    for name in os.listdir(source):
        if name != "drop_files.parquet":
            os.symlink(os.path.join(source, name), folder / name)
    listing = spark.read.parquet(f"{source}/drop_files.parquet")
    listing.where(~F.col("path").endswith(".done")).write.parquet(f"{folder}/drop_files.parquet")
    return str(folder)


def test_nothing_complete_publishes_nothing(spark, without_markers):
    history = spark.read.parquet(f"{without_markers}/concordance_history.parquet")
    after = imports.commit_concordance_revision(spark, without_markers).select(*history.columns)
    assert after.exceptAll(history).count() == history.exceptAll(after).count() == 0
    assert "concordance" not in {r["layer"] for r in imports.transfer_all_layers(spark, without_markers).collect()}


def test_nothing_complete_is_blank_and_without_changes(spark, without_markers):
    status = {r["layer"]: r["status"] for r in imports.import_status_report(spark, without_markers).collect()}
    assert status["concordance"] == "BLANK"
    assert imports.review_concordance_changes(spark, without_markers).count() == 0
    assert {r["layer"] for r in imports.change_notice(spark, without_markers).collect()} <= {"meshblock"}


def test_reload_that_staged_nothing_is_empty(spark, tmp_path):
    rows = staged_rows(TableStore(spark, str(tmp_path)))
    assert rows.count() == 0 and rows.columns[0] == "meshblock"


def test_line_ends_do_not_pass_as_part_of_a_value(spark):
    texts = ["0.5", " 1e3 ", "0.5\u0085", "0.5\u2028", "ab" * 32, "ab" * 32 + "\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(decimal_or_null(F.col("t")), cast_fails(F.col("t")), is_digest(F.col("t"))).collect()
    assert [r[0] for r in got] == [0.5, 1000.0, None, None, None, None]
    assert [r[1] for r in got] == [False, False, True, True, True, True]
    assert [r[2] for r in got] == [False] * 4 + [True, False]

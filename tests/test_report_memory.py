"""Tests that the reports used to compare calibration runs buffer no rows after their regions are filled in."""

import re

import pytest

from milepost.plans import reports
from tests.support import link, get_physical_plan, profile, trip, write_tables


@pytest.mark.parametrize("job", [reports.trip_report, reports.assignment_report])
def test_no_aggregate_sort_or_shuffle_after_region_fill(spark, tmp_path, job):
    hourly_tables = dict.fromkeys(
        ["link_volumes", "link_times", "link_passengers"], [profile("road")]
    )
    root = write_tables(
        tmp_path, link_table=[link("road")], joined_trips=[trip()], **hourly_tables
    )
    operators = " ".join(
        re.findall(r"^\(\d+\) (\w+)", get_physical_plan(job(spark, root)), re.MULTILINE)
    )
    after_last_window = operators.rpartition("Window")[2]
    assert "Generate" in after_last_window and not re.search(
        "Aggregate|Sort|Exchange", after_last_window
    )

"""Tests for invariants that the full report must satisfy for any realistic model run."""

import pytest

from milepost.operators.report import REPORT_KEY
from milepost.plans import reports
from tests.support import query


@pytest.fixture(scope="module")
def report(spark, sample_root):
    report_pdf = reports.all_indicators(spark, sample_root).toArrow().to_pandas()
    return report_pdf.fillna(dict.fromkeys(REPORT_KEY, "(null)"))


def test_report_keys_are_unique(report):
    assert not report.duplicated(["scenario", *REPORT_KEY]).any()


def test_region_with_links_trips_and_residents_has_231_rows(report, sample_root):
    select = "SELECT scenario, boundary, coalesce(region, '(null)') FROM "
    regions = query(
        sample_root,
        " INTERSECT ".join(
            select + view for view in ("link_regions", "trip_ends", "persons")
        ),
    )
    rows_per_region = report.groupby(["scenario", "boundaries", "region"]).size()
    assert regions and set(rows_per_region[rows_per_region == 231].index) == set(
        regions
    )


def test_daily_total_equals_sum_of_periods(report):
    totals = report[report.metric.str.endswith("Travelled")]
    periods = totals.set_index(["scenario", *REPORT_KEY]).value.unstack("time_period")
    assert periods.Daily.to_numpy() == pytest.approx(
        periods[["AM", "IP", "PM", "OP"]].sum(axis=1).to_numpy()
    )


def test_congested_shares_are_fractions_and_do_not_increase_with_threshold(report):
    def get_shares(threshold_pct):
        rows = report[report.metric.str.contains(f"> {threshold_pct}%")]
        return rows.sort_values(["scenario", *REPORT_KEY]).value.fillna(0).to_numpy()

    above_80 = get_shares(80.0)
    above_100 = get_shares(100.0)
    assert above_100.any()
    assert (
        (0 <= above_100) & (above_100 <= above_80 + 1e-12) & (above_80 <= 1 + 1e-12)
    ).all()

import datetime as dt

import pytest

from quarry.operators import experiments as exp
from quarry.plans import experiments as plans
from quarry.sources.tables import SCHEMAS
from tests.helpers import assert_matches_sql

CASES = {
    "latest_click_versions": ["tracker_clicks"],
    "campaign_outcomes": ["tracker_campaigns", "tracker_clicks", "tracker_conversions"],
    "campaign_arm_summary": ["tracker_campaigns", "tracker_clicks", "tracker_conversions"],
    "latest_device_versions": ["devices"],
    "contaminated_units": ["devices"],
    "exposure_counts": ["push_events"],
    "exposed_population": ["devices", "push_events"],
}


@pytest.mark.parametrize("name", list(CASES))
def test_experiments_match_sql(spark, tables_dir, name):
    assert_matches_sql(getattr(plans, name)(spark, tables_dir),
                       getattr(plans, name.upper() + "_SQL"), tables_dir, CASES[name])


DEV = "id long, gadid string, tag string, country_name string, type int, active boolean, " \
      "version long, updated_at timestamp"
T0 = dt.datetime(2025, 5, 1)


def test_latest_version_before_filter(spark):
    devices = spark.createDataFrame([
        (1, "g1", "1", "UA", 1, True, 1, T0),
        (1, "g1", "2", "UA", 1, False, 2, T0),   # current row is inactive
        (2, "g1", "3", "UA", 1, True, 1, T0),
        (3, "g2", "1", "UA", 1, True, 1, T0),
        (4, "g2", "2", "UA", 1, True, 5, T0),
        (4, "g2", "2", "UA", 1, True, 5, T0),    # exact repeat
    ], DEV)
    got = {r.gadid: r.tag_qty for r in exp.contaminated_units(devices).collect()}
    assert got == {"g2": 2}


def test_holdout_without_push_is_kept(spark):
    devices = spark.createDataFrame([
        (1, "g1", "6", "UA", 1, True, 1, T0),
        (2, None, "2", "PL", 1, True, 1, T0),
        (3, "g3", "2", "PL", 1, True, 1, T0),
    ], DEV)
    events = spark.createDataFrame([
        (2, dt.datetime(2025, 5, 29, 23, 59), 7, 1),
        (2, dt.datetime(2025, 5, 30, 0, 0), 7, 1),   # outside the week
        (3, dt.datetime(2025, 5, 23), 7, None),      # null sub_1 does not match
    ], "device_id long, created_at timestamp, event_type int, sub_1 int")
    got = sorted((r.gadid or "", r.tag, r.push_qty) for r in
                 exp.exposed_population(devices, events).collect())
    assert got == [("", "2", 1), ("g1", "6", 0)]


def test_campaign_outcomes_by_hand(spark):
    day = dt.date(2025, 5, 23)
    when = dt.datetime(2025, 5, 23, 12)
    campaigns = spark.createDataFrame([(1, 2101, "a", "on"), (2, 2102, "b", "on"), (3, 7, "other", "on")],
                                      SCHEMAS["tracker_campaigns"])
    click = lambda campaign, sub, lead, sale, version=1, date=day: (campaign, date, when, sub, lead, sale, version, None)
    clicks = spark.createDataFrame([
        click(1, "x", 0, 0), click(1, "x", 1, 0, 2), click(1, "y", 1, 1), click(2, "z", 0, 0), click(3, "o", 1, 1),
        click(1, "late", 1, 1, date=dt.date(2025, 5, 30)), click(2, "alone", 1, 1)], SCHEMAS["tracker_clicks"])
    conversion = lambda i, campaign, sub, person: (i, campaign, sub, person, "lead", when, 0.0)
    conversions = spark.createDataFrame([
        conversion(1, 1, "x", "p"), conversion(2, 1, "x", "p"), conversion(3, 1, "y", "p"), conversion(4, 2, "z", "p"),
        conversion(5, 2, "z", None), conversion(6, 3, "o", "q"), conversion(7, 1, "late", "p")], SCHEMAS["tracker_conversions"])
    got = {tuple(r) for r in exp.campaign_outcomes(campaigns, clicks, conversions).collect()}
    assert got == {("p", "arm_a", 1, 1), ("p", "arm_b", 0, 0), (None, "arm_b", 0, 0)}

from decimal import Decimal

import pytest

from quarry.operators import ads
from quarry.plans import ads as plans
from tests.helpers import assert_matches_sql

CASES = [
    ("ad_spend_parse", plans.ad_spend_parse, plans.AD_SPEND_PARSE_SQL),
    ("channel_economics", plans.channel_economics, plans.CHANNEL_ECONOMICS_SQL),
    ("channel_matrix", plans.channel_matrix, plans.CHANNEL_MATRIX_SQL),
    ("unprofitable_markets", plans.unprofitable_markets, plans.UNPROFITABLE_MARKETS_SQL),
    ("viable_market_totals", plans.viable_market_totals, plans.VIABLE_MARKET_TOTALS_SQL),
    ("top_spend_breakdown", plans.top_spend_breakdown, plans.TOP_SPEND_BREAKDOWN_SQL),
    ("channel_averages", plans.channel_averages, plans.CHANNEL_AVERAGES_SQL),
    ("high_value_markets", plans.high_value_markets, plans.HIGH_VALUE_MARKETS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_ads_matches_sql(spark, tables_dir, name, job, sql):
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir, ["ad_spend"])


def test_budget_recommendation_written_and_matches(spark, tables_dir, out_dir):
    df = plans.budget_recommendation(spark, tables_dir, target=out_dir + "/budget")
    assert_matches_sql(df, plans.BUDGET_RECOMMENDATION_SQL, tables_dir, ["ad_spend"])


def test_decimal_comma_and_na_country(spark):
    raw = spark.createDataFrame(
        [(1, None, "NA", "net_alpha", "c", " 12,5 ", 3, "340"),
         (2, None, None, "net_alpha", "c", "", None, "-3,25"),
         (3, None, "NA", "net_alpha", "c", "abc", 1, None)],
        "row_id long, report_date date, country_code string, media_source string, "
        "campaign_name string, spend_usd string, subscribers long, erevenue_12month_usd string")
    got = {r.row_id: r for r in ads.ad_spend_parse(raw).collect()}
    assert got[1].spend_usd == Decimal("12.50") and got[1].country_code == "NA"
    assert got[2].spend_usd is None and got[2].erevenue_12month_usd == Decimal("-3.25")
    assert got[3].spend_usd is None and got[3].erevenue_12month_usd is None
    cells = {r.country_code: r for r in ads.channel_economics(ads.ad_spend_parse(raw)).collect()}
    assert float(cells["NA"].spend_usd) == 12.5 and cells["NA"].subscribers == 4
    assert cells[None].ROI == 0.0


def test_budget_rules_examples(spark):
    rows = [("A", 1.0, 1.0, 0.0, 0.5, 0.9, 0.0),
            ("B", 60.0, 40.0, 0.0, 0.5, 2.0, 0.0),
            ("C", 60.0, 40.0, 0.0, 1.2, 2.0, 0.0),
            ("D", 40.0, 60.0, 0.0, 1.2, 2.0, 0.0),
            ("E", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "country_code string, spend_usd_net_alpha double, "
                                     "spend_usd_net_beta double, spend_usd_net_gamma double, "
                                     "ROI_net_alpha double, ROI_net_beta double, ROI_net_gamma double")
    df = df.withColumn("total_spend", df.spend_usd_net_alpha + df.spend_usd_net_beta + df.spend_usd_net_gamma)
    got = {r.country_code: r.recommendation for r in ads.budget_recommendation(df).collect()}
    assert got == {"A": "withdraw", "B": "shift", "C": "optimize", "D": "ok", "E": "withdraw"}


def test_market_reports_by_hand(spark):
    economics = [  # country, source, spend, subscribers, revenue, ROI, CPI, ARPU
        ("LOSS", "net_alpha", 900.0, 10, 450.0, 0.5, 90.0, 45.0), ("LOSS", "net_beta", 600.0, 0, 0.0, 0.0, 0.0, 0.0),
        ("GAIN", "net_alpha", 1000.0, 20, 3000.0, 3.0, 50.0, 150.0), ("GAIN", "net_gamma", 500.0, 5, 250.0, 0.5, 100.0, 50.0),
        ("FREE", "net_beta", 0.0, 3, 30.0, 0.0, 0.0, 10.0)]
    matrix = ads.channel_matrix(spark.createDataFrame(
        economics, "country_code string, media_source string, spend_usd double, subscribers long, revenue double, "
                   "ROI double, CPI double, ARPU double"))
    assert [tuple(r) for r in ads.unprofitable_markets(matrix).collect()] == [("LOSS", 1500.0, 0.5, 0.0, 0.0)]
    totals = ads.viable_market_totals(matrix).first()
    assert tuple(totals) == (2, 1500.0, 3280.0, 28.0, pytest.approx(3280 / 1500), True)
    top = {(r.country_code, r.media_source): (r.spend_usd, r.spend_rank) for r in ads.top_spend_breakdown(matrix, k=2).collect()}
    assert top == {("GAIN", "net_alpha"): (1000.0, 1), ("GAIN", "net_beta"): (0.0, 1), ("GAIN", "net_gamma"): (500.0, 1),
                   ("LOSS", "net_alpha"): (900.0, 2), ("LOSS", "net_beta"): (600.0, 2), ("LOSS", "net_gamma"): (0.0, 2)}
    means = {(r.media_source, r.metric): r.value for r in ads.channel_averages(matrix).collect()}
    assert means["net_alpha", "ROI"] == 3.0 and means["net_beta", "ARPU"] == 10.0 and means["net_beta", "CPI"] is None
    assert [tuple(r) for r in ads.high_value_markets(matrix).collect()] == [
        ("GAIN", pytest.approx(200 / 3), 1500.0), ("LOSS", 15.0, 1500.0)]

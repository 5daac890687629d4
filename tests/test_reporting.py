from quarry.operators import reporting as rep

CODES = [("0101", "class 1", "9100"), ("0102", "class 2", "9100"), ("0103", "class 3", "9200"),
         ("0104", "class 4", "9200"), ("9100", "group A", "9000"), ("9200", "group B", "9000"),
         ("9000", "all classes", None)]


def test_rollup_example(spark):
    codes = spark.createDataFrame(CODES, "code string, name string, parent string")
    obs = spark.createDataFrame([(1, h, 1, 1, "2020", float(v)) for h, v in
                                 [(101, 1), (102, 2), (103, 3), (104, 4), (105, 9)]],
                                "company long, hazard long, material long, waste int, "
                                "TIME_PERIOD string, OBS_VALUE double")
    coded = rep.attach_codelist(obs, codes)
    got = {r.code: r.OBS_VALUE for r in rep.hierarchy_rollup(coded, codes).collect()}
    assert got == {"9100": 3.0, "9200": 7.0, "9000": 10.0}
    unmatched = [r for r in coded.collect() if r.hazard_code == "0105"]
    assert unmatched[0].name is None


def test_long_keeps_missing_and_completeness(spark):
    wide = spark.createDataFrame([(1, 1.0, None), (2, 2.0, 3.0), (3, None, None)],
                                 "company long, `2000` double, `2001` double")
    obs = rep.observations_long(wide, ["company"])
    assert obs.count() == 6
    r = rep.reporting_completeness(obs, "2000", "2001").first()
    assert (r.base_count, r.current_count, r.pct, r.trend) == (2, 1, 50.0, "down")
    none = rep.reporting_completeness(obs, "1999", "2001").first()
    assert none.pct is None and none.trend is None


def test_grains_drop_null_keys(spark):
    obs = spark.createDataFrame(
        [(101, 1, 1, "K01", "2020", "01", 5.0), (101, 1, 1, None, "2020", "01", None),
         (101, 1, 1, "K01", "2020", None, 7.0)],
        "hazard long, material long, waste int, activity string, TIME_PERIOD string, "
        "region string, OBS_VALUE double")
    rows = rep.multi_grain_totals(obs).collect()
    by = {(r.grain, r.activity): r.OBS_VALUE for r in rows}
    assert by[("class_activity", "K01")] == 5.0
    assert by[("year_region", None)] == 5.0
    assert by[("class_material_waste", None)] == 5.0
    assert len(rows) == 3
    share = rep.region_share(obs.where("region IS NOT NULL")).collect()
    assert share[0].percentage == 100.0 and share[0].is_leader

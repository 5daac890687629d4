import json

from pyspark.sql import types as T

from quarry.plans import commerce as commerce_plans
from quarry.sources import files
from quarry.sources.tables import read_table
from tests.helpers import assert_rows_equal, spark_rows


def test_orders_export_round_trip(spark, tables_dir, out_dir):
    target = out_dir + "/orders"
    got = commerce_plans.orders_table_export(spark, tables_dir, target=target)
    src = read_table(spark, tables_dir, "shop_orders")
    assert got.dtypes == src.dtypes
    assert_rows_equal(spark_rows(got), spark_rows(src))
    again = commerce_plans.orders_table_export(spark, tables_dir, target=target)
    assert again.count() == src.count()


def test_csv_report_and_schema_scans(spark, tmp_path):
    df = spark.createDataFrame([(1, "a,b", 2.5), (2, None, None)], "id int, s string, x double")
    path = files.write_report(df, str(tmp_path / "r"), fmt="csv")
    back = files.read_report(spark, path, schema=df.schema, fmt="csv")
    assert sorted(spark_rows(back), key=str) == sorted(spark_rows(df), key=str)
    also = files.csv_scan(spark, path, schema="id int, s string, x double")
    assert also.count() == 2


def test_json_schema_and_codelist_scans(spark, tmp_path):
    # Made-up nested records and a code-list document for the test.
    (tmp_path / "recs.json").write_text("\n".join(json.dumps(r) for r in [
        {"id": 1, "hair": {"color": "Brown"}}, {"id": 2, "hair": None}]))
    schema = T.StructType([T.StructField("id", T.IntegerType()),
                           T.StructField("hair", T.StructType([T.StructField("color", T.StringType())]))])
    recs = files.json_schema_scan(spark, str(tmp_path / "recs.json"), schema.jsonValue())
    assert [r.hair.color if r.hair else None for r in recs.orderBy("id").collect()] == ["Brown", None]
    flat = files.flatten_struct(recs)
    assert flat.columns == ["id", "hair_color"]
    (tmp_path / "codes.json").write_text(json.dumps({"codes": [
        {"id": "0101", "name": "a", "names": {"en": "A"}, "parent": "9100"},
        {"id": "9100", "name": "g", "names": {"en": "G"}, "parent": None}]}, indent=2))
    codes = files.json_codelist_scan(spark, str(tmp_path / "codes.json"), "codes")
    assert sorted(r.id for r in codes.collect()) == ["0101", "9100"]
    assert "names_en" in codes.columns

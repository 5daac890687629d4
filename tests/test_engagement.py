import json
import urllib.error

import pytest

from quarry.operators import engagement as eng
from quarry.sources import paged_api


def _avg(spark, values):
    return spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(values)],
                                 "user_id long, avg_likes double")


def test_exact_iqr_example(spark):
    got = sorted(r.avg_likes for r in eng.iqr_outliers(_avg(spark, [0, 1, 2, 3, 100]), exact=True).collect())
    assert got == [0.0, 100.0]


def test_equal_values_flag_everything(spark):
    assert eng.iqr_outliers(_avg(spark, [5.0] * 7), exact=True).count() == 7
    assert eng.iqr_outliers(_avg(spark, [5.0] * 7)).count() == 7


def test_exact_quantiles_against_brute_force(spark):
    import random
    random.seed(3)
    vals = [float(random.randint(0, 50)) for _ in range(997)] + [None]
    df = _avg(spark, vals)
    q = eng.exact_quantiles(df, "avg_likes", [0.25, 0.5, 0.75])
    xs = sorted(v for v in vals if v is not None)
    for p, got in zip([0.25, 0.5, 0.75], q):
        want = next(v for v in xs if sum(1 for x in xs if x <= v) >= p * len(xs))
        assert got == want


def test_rankings_tie_breaks(spark):
    posts = spark.createDataFrame([(1, 10, 5), (2, 10, None), (3, 11, 5), (4, 99, 100)],
                                  "post_id long, userId long, likes long")
    users = spark.createDataFrame([(10, "A"), (11, None), (12, "A")], "user_id long, city string")
    joined = eng.posts_with_authors(posts, users)
    assert [r.post_id for r in eng.top_posts(joined).collect()] == [1, 3, 2]
    assert [tuple(r) for r in eng.top_cities(joined).collect()] == [("A", 5), (None, 5)]
    assert [r.user_id for r in eng.inactive_users(users, posts).collect()] == [12]
    seg = eng.segment_posts(posts, users, "city", "A").collect()
    assert sorted(r.post_id for r in seg) == [1, 2]


def test_paged_source_reads_all_strides(spark, tmp_path):
    # Made-up API pages for the test: 7 users over pages of 3, one short page.
    folder = tmp_path / "users"
    folder.mkdir()
    ids = list(range(1, 8))
    for skip in range(0, 7, 3):
        (folder / f"{skip}.json").write_text(json.dumps(
            {"users": [{"id": i, "address": {"city": f"c{i}"}} for i in ids[skip:skip + 3]]}))
    df = paged_api.read_paged(spark, paged_api.USER_SCHEMA, url=f"file://{tmp_path}",
                              endpoint="users", page_size=3, partitions=2)
    assert sorted(r.id for r in df.select("id").collect()) == ids
    assert {r.city for r in eng.users_from_api(df).collect()} == {f"c{i}" for i in ids}


def test_retry_only_on_listed_status(monkeypatch):
    calls, sleeps = [], []

    def fake_open(req, timeout):
        calls.append(req.full_url)
        raise urllib.error.HTTPError(req.full_url, 503 if len(calls) < 3 else 404, "x", {}, None)

    monkeypatch.setattr(paged_api.urllib.request, "urlopen", fake_open)
    with pytest.raises(urllib.error.HTTPError) as err:
        paged_api.fetch_json("https://api.invalid/users?limit=30&skip=0", sleep=sleeps.append)
    assert err.value.code == 404 and len(calls) == 3 and sleeps == [2.0, 4.0]
    assert paged_api.page_url("https://h", "users", 30, 60, "hair.color", "Brown") == \
        "https://h/users/filter?key=hair.color&value=Brown&limit=30&skip=60"

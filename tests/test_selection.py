import itertools
import random

from quarry.operators import selection as sel


def brute(rows, quotas):
    slots = [r for r, q in quotas.items() for _ in range(q)]
    best = None
    by_role = {r: [x for x in rows if x[1] == r] for r in quotas}
    for combo in itertools.product(*[by_role[r] for r in slots]):
        pids = [c[0] for c in combo]
        nations = [c[3] for c in combo if c[3] is not None]
        clubs = [c[4] for c in combo if c[4] is not None]
        if len(set(pids)) < len(pids) or len(set(nations)) < len(nations) or len(set(clubs)) < len(clubs):
            continue
        t = sum(c[2] for c in combo)
        best = t if best is None or t > best else best
    return best


def test_example_beats_greedy():
    rows = [(1, "GK", 90, "X", None), (2, "GK", 89, "Y", None),
            (3, "ST", 88, "X", None), (4, "ST", 50, "Z", None)]
    total, picks = sel.solve_lineup(rows, {"GK": 1, "ST": 1})
    assert total == 177 and sorted(p[0] for p in picks) == [2, 3]


def test_random_instances_match_brute_force():
    rnd = random.Random(5)
    quotas = {"A": 1, "B": 2, "C": 1}
    for _ in range(60):
        rows = []
        for pid in range(rnd.randint(2, 9)):
            nation = rnd.choice(["n1", "n2", "n3", None])
            club = rnd.choice(["c1", "c2", None])
            for role in quotas:
                if rnd.random() < 0.6:
                    rows.append((pid, role, rnd.randint(1, 9), nation, club))
        want = brute(rows, quotas)
        got, picks = sel.solve_lineup(rows, quotas)
        assert got == want
        if got is not None:
            assert sum(p[2] for p in picks) == got


def test_too_few_nations_or_clubs_are_noticed_at_once():
    rnd = random.Random(3)
    for nations, clubs in ((10, 50), (50, 10)):
        rows = [(60 * i + j, role, rnd.randint(1, 99), f"n{rnd.randrange(nations)}", f"c{rnd.randrange(clubs)}")
                for i, role in enumerate(sel.QUOTAS) for j in range(60)]
        assert sel.solve_lineup(rows) == (None, [])


def test_shortlist_keeps_an_optimum(spark):
    rnd = random.Random(11)
    quotas = {"A": 1, "B": 2, "C": 1}
    for _ in range(5):
        rows = [(pid, role, rnd.randint(1, 30), rnd.choice(["n1", "n2", None]), rnd.choice(["c1", "c2", "c3", None]))
                for pid in range(40) for role in quotas if rnd.random() < 0.7]
        df = spark.createDataFrame(rows, "player_id long, role string, rating int, nation string, club string")
        short = [tuple(r) for r in sel.shortlist_candidates(df, quotas).collect()]
        k = sum(quotas.values())
        assert all(sum(1 for r in short if r[1] == role) <= 2 * k * (k - 1) + 1 for role in quotas)
        assert sel.solve_lineup(short, quotas)[0] == sel.solve_lineup(rows, quotas)[0]


def test_a_large_partition_is_dealt_out_before_sorting(spark, capsys):
    df = spark.range(0, 100, 1, 1).selectExpr("id AS player_id", "'GK' AS role", "CAST(id % 9 AS INT) AS rating",
                                              "CAST(id % 5 AS STRING) AS nation", "CAST(NULL AS STRING) AS club")
    sel.shortlist_candidates(df).explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line or "Sort [" in line]
    assert "Exchange" in steps[-1]   # plans are printed from the last step to the first


def test_few_shuffle_partitions_do_not_make_large_sorts(spark, capsys):
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) < sel.STREAMED_PARTITIONS
    df = spark.createDataFrame([(1, "GK", 9, "X", None)], "player_id long, role string, rating int, nation string, club string")
    sel.shortlist_candidates(df).explain()
    dealt = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line][-1]
    assert f", {sel.STREAMED_PARTITIONS})" in dealt


def test_infeasible_and_role_parsing(spark):
    players = spark.createDataFrame(
        [(1, "Brand#1 x", "-", *(["90%"] * 11), "80%", None),
         (2, "Brand#2", "7", *(["70%"] * 11), "60%", "65%")],
        "player_id long, nation string, club string, " + ", ".join(
            f"`{r} Rating` string" for r in sel.RATED_ROLES))
    cands = {(r.player_id, r.role): r for r in sel.role_candidates(players).collect()}
    assert (1, "ST") not in cands and cands[(2, "ST")].rating == 65
    assert cands[(1, "GK")].nation == "Brand#1" and cands[(1, "GK")].club is None
    out = sel.best_lineup(sel.role_candidates(players)).collect()
    assert len(out) == 1 and out[0].status == "infeasible"

"""Best team selection under role quotas and uniqueness rules.

A team fills every role quota exactly; each player, nation and (non-null)
club appears at most once.  Greedy choice is wrong because the nation and
club rules interact, so the search is exact, in two steps:

1. :func:`shortlist_candidates` cuts any number of candidates to at most
   ``2k(k-1)+1`` per role (``k`` = team size) with four per-group top-k
   filters that provably keep a best team.  Each filter is a
   ``row_number() <= k`` window, which Spark evaluates with a partial top-k
   before the shuffle, so a crowded nation or club does not pile up in one
   task.
2. :func:`best_lineup` runs a branch-and-bound search over that bounded
   shortlist (at most a few thousand rows, whatever the input size).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import first_token, parse_percent

# Role quotas of an eleven-player team.
QUOTAS = {"GK": 1, "DL": 1, "DC": 2, "DR": 1, "MC": 2, "AML": 1, "AMR": 1, "AMC": 1, "ST": 1}
#: Up to so many partitions, Spark writes shuffled rows straight to files (spark.shuffle.sort.bypassMergeThreshold).
STREAMED_PARTITIONS = 200
RATED_ROLES = ("GK", "DL", "DC", "DR", "DM", "ML", "MC", "MR", "AML", "AMC", "AMR", "FS", "TS")


def role_candidates(players: DataFrame, quotas: dict[str, int] = QUOTAS,
                    id_col: str = "player_id", nation_col: str = "nation",
                    club_col: str = "club", rating_col: str = "{role} Rating") -> DataFrame:
    """One candidate row per player and quota role with a known rating.

    The nation is the first token of the nation text; a club of ``-`` means
    no club; ratings are percentage text.  ST is the larger of FS and TS and
    is unknown when either is.
    """
    ratings = {r: parse_percent(F.col(f"`{rating_col.format(role=r)}`")) for r in RATED_ROLES}
    fs, ts = ratings["FS"], ratings["TS"]
    ratings["ST"] = F.when(fs.isNull() | ts.isNull(), None).otherwise(F.greatest(fs, ts))
    club = F.trim(F.col(club_col))
    base = players.select(
        F.col(id_col).cast("bigint").alias("player_id"),
        first_token(F.col(nation_col)).alias("nation"),
        F.when(club.isNull() | (club == "-") | (club == ""), None).otherwise(club).alias("club"),
        *[ratings[r].cast("int").alias(r) for r in quotas])
    long = base.unpivot(["player_id", "nation", "club"], list(quotas), "role", "rating")
    return long.where(F.col("rating").isNotNull()).select("player_id", "role", "rating", "nation", "club")


def _keep_top(df: DataFrame, keys: Sequence, k: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("rating").desc(), F.col("player_id").asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def shortlist_candidates(cands: DataFrame, quotas: dict[str, int] = QUOTAS) -> DataFrame:
    """A subset of candidates that still contains a best team.

    Per role: the best row per (nation, club); the best k per nation; the best
    k per club; the best 2k(k-1)+1 overall.  A missing nation or club is the
    player's own (it blocks nobody).  Any dropped row can be swapped for a
    kept row at least as good that the other k-1 picks do not block.
    """
    k = sum(quotas.values())
    keyed = cands.where(F.col("role").isin(*quotas)).withColumns({
        "_nk": F.coalesce(F.col("nation"), F.concat(F.lit("\u0000p"), F.col("player_id").cast("string"))),
        "_ck": F.coalesce(F.col("club"), F.concat(F.lit("\u0000p"), F.col("player_id").cast("string")))})
    # Each filter sorts its task's rows in memory, and a large file may arrive as one partition: deal the rows out first,
    # whatever the usual number of partitions is.  With more than these, the task that deals them out would hold all its rows.
    keyed = keyed.repartition(STREAMED_PARTITIONS, "player_id", "role")
    step = _keep_top(keyed, ["role", "_nk", "_ck"], 1)
    step = _keep_top(step, ["role", "_nk"], k)
    step = _keep_top(step, ["role", "_ck"], k)
    step = _keep_top(step, ["role"], 2 * k * (k - 1) + 1)
    return step.select(*cands.columns)


def _all_placed(wanted: list[set]) -> bool:
    """Whether every place can get a value of its own from its set (augmenting paths)."""
    holder: dict = {}

    def place(i: int, tried: set) -> bool:
        for value in wanted[i] - tried:
            if value in tried:
                continue
            tried.add(value)
            if value not in holder or place(holder[value], tried):
                holder[value] = i
                return True
        return False

    return all(place(i, set()) for i in range(len(wanted)))


def solve_lineup(rows: list[tuple], quotas: dict[str, int] = QUOTAS):
    """Exact branch and bound over candidate tuples (player_id, role, rating, nation, club).

    Returns (total, picks) or (None, []) when no team exists.  A branch ends as
    soon as its open places cannot all get different players, nations or clubs.
    """
    by_role = {r: sorted((x for x in rows if x[1] == r), key=lambda x: (-x[2], x[0]))
               for r in quotas}
    slots = []
    for role in sorted(quotas, key=lambda r: (len(by_role[r]), r)):
        slots += [role] * quotas[role]
    # Optimistic value of every suffix of slots, ignoring conflicts.
    best_of = {}
    for role, q in quotas.items():
        vals = [x[2] for x in by_role[role][:q]]
        best_of[role] = sum(vals) if len(vals) == q else None
    if any(v is None for v in best_of.values()):
        return None, []
    per_slot = []
    seen = {}
    for role in slots:
        i = seen.get(role, 0)
        per_slot.append(by_role[role][i][2] if i < len(by_role[role]) else 0)
        seen[role] = i + 1
    suffix = [0] * (len(slots) + 1)
    for i in range(len(slots) - 1, -1, -1):
        suffix[i] = suffix[i + 1] + per_slot[i]

    best = [None, []]
    used_p, used_n, used_c = set(), set(), set()
    # A missing nation or club is the player's own.
    own = lambda value, row: ("player", row[0]) if value is None else value
    options = {role: ({x[0] for x in c}, {own(x[3], x) for x in c}, {own(x[4], x) for x in c})
               for role, c in by_role.items()}

    def possible(i: int) -> bool:
        return all(_all_placed([options[role][k] - used for role in slots[i:]])
                   for k, used in enumerate((used_p, used_n, used_c)))

    chosen: list[tuple] = []
    start_at = {}

    def dfs(i: int, total: int):
        if best[0] is not None and total + suffix[i] <= best[0]:
            return
        if i == len(slots):
            best[0], best[1] = total, list(chosen)
            return
        if not possible(i):
            return
        role = slots[i]
        lo = start_at.get((role, i), 0)
        cands = by_role[role]
        for j in range(lo, len(cands)):
            pid, _, rating, nation, club = cands[j]
            if best[0] is not None and total + rating + suffix[i + 1] <= best[0]:
                break
            if pid in used_p or (nation is not None and nation in used_n) or \
                    (club is not None and club in used_c):
                continue
            used_p.add(pid)
            if nation is not None:
                used_n.add(nation)
            if club is not None:
                used_c.add(club)
            chosen.append(cands[j])
            # Picks for repeated slots of a role are taken in list order.
            if i + 1 < len(slots) and slots[i + 1] == role:
                start_at[(role, i + 1)] = j + 1
            dfs(i + 1, total + rating)
            chosen.pop()
            used_p.discard(pid)
            used_n.discard(nation)
            used_c.discard(club)

    dfs(0, 0)
    return best[0], best[1]


def best_lineup(cands: DataFrame, quotas: dict[str, int] = QUOTAS) -> DataFrame:
    """The highest-rated team; one row per pick with the total and a status.

    The candidates are first cut to the provably sufficient shortlist on the
    cluster; only that bounded set (at most quota-roles x 221 rows) is searched.
    """
    spark = cands.sparkSession
    short = shortlist_candidates(cands, quotas).collect()
    rows = [(r.player_id, r.role, r.rating, r.nation, r.club) for r in short]
    total, picks = solve_lineup(rows, quotas)
    schema = ("role string, player_id bigint, rating int, nation string, club string, "
              "total_rating bigint, status string")
    if total is None:
        return spark.createDataFrame([(None, None, None, None, None, None, "infeasible")], schema)
    return spark.createDataFrame([(p[1], p[0], p[2], p[3], p[4], total, "optimal") for p in picks],
                                 schema)

"""Statistical reporting of yearly waste volumes per company and class.

Observations are long rows ``(id columns..., TIME_PERIOD, OBS_VALUE)``.
Totals are produced at several reporting grains in one pass, and a
parent/child code list turns class totals into totals of every ancestor
class.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import zero_pad
from quarry.session import checkpoint_root


def observations_long(wide: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """One row per id row and year column; missing values are kept."""
    years = [c for c in wide.columns if c not in id_cols]
    vals = wide.select(*id_cols, *[F.col(f"`{y}`").cast("double").alias(y) for y in years])
    return vals.unpivot(list(id_cols), years, "TIME_PERIOD", "OBS_VALUE")


def reporting_completeness(obs: DataFrame, base: str, current: str) -> DataFrame:
    """Filled observations in ``current`` as a percentage of ``base`` (2 places)."""
    filled = F.col("OBS_VALUE").isNotNull()
    counts = obs.agg(F.count_if(filled & (F.col("TIME_PERIOD") == base)).alias("base_count"),
                     F.count_if(filled & (F.col("TIME_PERIOD") == current)).alias("current_count"))
    pct = F.bround(F.try_divide(F.lit(100.0) * F.col("current_count"), F.col("base_count")), 2)
    trend = F.when(pct > 100, "up").when(pct == 100, "same").when(pct < 100, "down")
    return counts.select(F.col("base_count").cast("bigint"), F.col("current_count").cast("bigint"),
                         pct.alias("pct"), trend.alias("trend"))


def enrich_entities(obs: DataFrame, register: DataFrame, key: str = "company") -> DataFrame:
    """Attach activity and territory codes by company; region = territory chars 3-4."""
    reg = register.select(F.col(key).alias("_key"), "activity", "territory")
    out = obs.join(reg, obs[key] == reg["_key"], "left").drop("_key")
    return out.withColumn("region", F.substring("territory", 3, 2))


GRAINS = {
    "class_material_waste": ("hazard", "material", "waste", "TIME_PERIOD", "region"),
    "class_activity": ("hazard", "activity", "TIME_PERIOD", "region"),
    "year_region": ("TIME_PERIOD", "region"),
}
GRAIN_COLUMNS = ("hazard", "material", "waste", "activity", "TIME_PERIOD", "region")


def multi_grain_totals(obs: DataFrame, grains: dict[str, Sequence[str]] = GRAINS,
                       columns: Sequence[str] = GRAIN_COLUMNS) -> DataFrame:
    """Totals at several grains in one scan (GROUPING SETS).

    Within each grain, groups with a NULL in any of that grain's columns are
    left out; the sum of an all-NULL group is 0.  Columns outside a row's
    grain are NULL.
    """
    sets = [[F.col(c) for c in cols] for cols in grains.values()]
    g = obs.groupingSets(sets, *[F.col(c) for c in columns]).agg(
        F.coalesce(F.sum("OBS_VALUE"), F.lit(0.0)).alias("OBS_VALUE"),
        F.grouping_id(*[F.col(c) for c in columns]).alias("_gid"))
    label = None
    keep = None
    for name, cols in grains.items():
        gid = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in cols)
        in_grain = F.col("_gid") == gid
        complete = in_grain
        for c in cols:
            complete = complete & F.col(c).isNotNull()
        label = (F.when(in_grain, F.lit(name)) if label is None
                 else label.when(in_grain, F.lit(name)))
        keep = complete if keep is None else keep | complete
    return g.where(keep).select(label.alias("grain"), *columns, "OBS_VALUE")


def region_share(obs: DataFrame) -> DataFrame:
    """Each region's share of the total over all years, and the leading region.

    One row per region remains after the aggregate, so the ranking window
    over all regions is small.
    """
    per = (obs.where(F.col("region").isNotNull()).groupBy("region")
           .agg(F.coalesce(F.sum("OBS_VALUE"), F.lit(0.0)).alias("OBS_VALUE")))
    everything = Window.partitionBy()
    pct = F.try_divide(F.lit(100.0) * F.col("OBS_VALUE"), F.sum("OBS_VALUE").over(everything))
    ranked = per.withColumn("percentage", pct).withColumn(
        "_r", F.row_number().over(Window.orderBy(F.col("percentage").desc_nulls_last(),
                                                 F.col("region").asc())))
    return ranked.select("region", "OBS_VALUE", "percentage", (F.col("_r") == 1).alias("is_leader"))


def attach_codelist(obs: DataFrame, codes: DataFrame, width: int = 4,
                    code_col: str = "hazard") -> DataFrame:
    """Replace the numeric class by its zero-padded code and add name and parent."""
    cols = [c if c != code_col else "hazard_code" for c in obs.columns]
    padded = obs.withColumn("hazard_code", zero_pad(code_col, width)).select(*cols)
    cl = codes.select(F.col("code").alias("hazard_code"), "name", "parent")
    return padded.join(cl, "hazard_code", "left").select(*cols, "name", "parent")


def ancestor_closure(codes: DataFrame) -> DataFrame:
    """(code, ancestor, distance) for every strict ancestor in a parent list of any depth.

    Built by one self-join per hierarchy level until a level adds nothing.
    Codes that are their own ancestors raise an error.
    """
    checkpoint_root(codes.sparkSession)
    edges = codes.where(F.col("parent").isNotNull()).select("code", F.col("parent").alias("ancestor")).checkpoint()
    up = edges.select(F.col("code").alias("ancestor"), F.col("ancestor").alias("_up"))
    levels, most = [edges.withColumn("distance", F.lit(1))], edges.count()
    while not levels[-1].isEmpty():
        if len(levels) > most:
            raise ValueError("the code list has a cycle")
        levels.append(levels[-1].join(up, "ancestor").select(
            "code", F.col("_up").alias("ancestor"), F.lit(len(levels) + 1).alias("distance")).checkpoint())
    return reduce(DataFrame.unionByName, levels)


def hierarchy_rollup(coded: DataFrame, codes: DataFrame) -> DataFrame:
    """Yearly totals of every strict ancestor class, never a row's own code."""
    closure = ancestor_closure(codes)
    names = codes.select(F.col("code").alias("ancestor"), "name")
    # Few sums per year and code are left to meet the ancestors.
    sums = coded.groupBy("TIME_PERIOD", "hazard_code").agg(F.sum("OBS_VALUE").alias("OBS_VALUE"))
    rolled = (sums.join(closure, F.col("hazard_code") == F.col("code"))
              .groupBy("TIME_PERIOD", "ancestor")
              .agg(F.coalesce(F.sum("OBS_VALUE"), F.lit(0.0)).alias("OBS_VALUE")))
    return (rolled.join(names, "ancestor", "left")
            .select("TIME_PERIOD", F.col("ancestor").alias("code"), "name", "OBS_VALUE"))

"""Churn profiling, feature encoding, stratified splitting and evaluation.

The customer extract has one row per customer (repeated rows are kept and
count again) with a ``churn`` label of ``Yes``/``No``.  Everything here is a
DataFrame job; only small, bounded metadata (category levels, bucket
boundaries of a hash, per-class totals) ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import safe_ratio
from quarry.operators.relational import range_number

CATEGORICAL = ("gender", "partner", "dependents", "phone_service", "multiple_lines",
               "internet_service", "online_security", "online_backup", "device_protection",
               "tech_support", "streaming_tv", "streaming_movies", "contract",
               "paperless_billing", "payment_method")
NUMERIC = ("senior_citizen", "tenure", "monthly_charges", "total_charges")
LABEL_VALUES = {"Yes": 1.0, "No": 0.0}


# --------------------------------------------------------------------------- profiles

def churn_profile(df: DataFrame, features: Sequence[str] = CATEGORICAL,
                  label: str = "churn") -> DataFrame:
    """Row counts per (feature, value, label) for every categorical feature.

    One ``unpivot`` and one grouped count: a single scan and shuffle for all
    features together.
    """
    long = df.select(label, *features).unpivot([label], list(features), "feature", "value")
    return (long.groupBy("feature", "value", label)
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
            .select("feature", "value", F.col(label).alias("churn"), "customers"))


def churn_by_tenure(df: DataFrame, segment: str = "contract", tenure: str = "tenure",
                    label: str = "churn") -> DataFrame:
    return (df.groupBy(segment, tenure, label)
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers")))


def churn_survival(df: DataFrame, segment: str = "contract") -> DataFrame:
    """Share of customers who stay beyond each month of tenure (Kaplan-Meier), with 95 % bounds (Greenwood).

    Customers who have not left count as at risk up to their tenure.  The
    windows run over one row per segment and tenure, not over customers.
    """
    customers = df.where(F.col("churn").isin("Yes", "No")).select("customer_id", segment, "tenure", "churn").distinct()
    months = customers.groupBy(segment, "tenure").agg(
        F.count("*").alias("customers"), F.count_if(F.col("churn") == "Yes").alias("churned"))
    by_tenure = Window.partitionBy(segment).orderBy("tenure")
    at_risk = months.withColumn("at_risk", F.sum("customers").over(
        by_tenure.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    stays = 1 - F.col("churned") / F.col("at_risk")
    spread = F.try_divide(F.col("churned"), F.col("at_risk") * (F.col("at_risk") - F.col("churned")))
    # Zero once all have left: a sum of logarithms cannot hold it.
    survival = F.when(F.min(stays).over(by_tenure) > 0, F.exp(F.sum(F.when(stays > 0, F.log(stays))).over(by_tenure))).otherwise(0.0)
    out = at_risk.withColumns({"survival": survival, "error": F.coalesce(F.sqrt(F.sum(spread).over(by_tenure)), F.lit(0.0))})
    error = 1.96 * F.col("survival") * F.col("error")
    return out.select(segment, "tenure", "at_risk", "churned", "survival",
                      F.greatest(F.col("survival") - error, F.lit(0.0)).alias("survival_lower"),
                      F.least(F.col("survival") + error, F.lit(1.0)).alias("survival_upper"))


# --------------------------------------------------------------------------- encoding

def label_column(label: str = "churn") -> Column:
    return F.when(F.col(label) == "Yes", 1.0).when(F.col(label) == "No", 0.0)


def total_charges_number(c: str = "total_charges") -> Column:
    """Text number; blank or unreadable text reads as 0."""
    return F.coalesce(F.trim(F.col(c)).try_cast("double"), F.lit(0.0))


def category_levels(df: DataFrame, features: Sequence[str] = CATEGORICAL) -> dict[str, list[str]]:
    """Distinct non-null values per categorical column, sorted by code point.

    One aggregation; the result is bounded by the columns' cardinality (a few
    values each), which is the only thing brought to the driver.
    """
    row = df.agg(*[F.collect_set(c).alias(c) for c in features]).collect()[0]
    return {c: sorted(row[c]) for c in features}


def feature_names(levels: dict[str, list[str]], numeric: Sequence[str] = NUMERIC) -> list[str]:
    names = list(numeric)
    for c, vals in levels.items():
        names += [f"{c}={v}" for v in vals[1:]]
    return names


def features_column(levels: dict[str, list[str]], numeric: Sequence[str] = NUMERIC) -> Column:
    """Numbers first, then one 0/1 entry per level except each column's first.

    A NULL or a value not among the levels gives zeros, the same as the
    dropped first level.
    """
    items = []
    for c in numeric:
        if c == "total_charges":
            items.append(total_charges_number(c))
        else:
            items.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    for c, vals in levels.items():
        for v in vals[1:]:
            items.append(F.when(F.col(c) == v, 1.0).otherwise(0.0))
    return F.array(*items)


def encode_features(df: DataFrame, levels: dict[str, list[str]] | None = None,
                    id_col: str = "customer_id", label: str = "churn") -> DataFrame:
    """customer_id, label (1.0 Yes / 0.0 No / NULL) and a feature array."""
    levels = levels or category_levels(df)
    return df.select(id_col, label_column(label).alias("label"),
                     features_column(levels).alias("features"))


# --------------------------------------------------------------------------- sampling

def hash_rank(df: DataFrame, group: str, seed: int | Column, key_cols: Sequence[str],
               buckets: int = 1024) -> DataFrame:
    """Exact 0-based rank of every row within ``group`` by a seeded hash.

    Instead of one window over each whole group (two huge partitions for a
    binary label), rows go to ``buckets`` hash ranges; the bucket sizes (a
    table of groups x buckets rows) give each bucket's offset, and rows are
    ranked only inside their bucket.  Ties between equal hashes are identical
    rows, so their order does not change the output.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    shift = 64 - (buckets.bit_length() - 1)
    with_h = df.withColumn("_h", h).withColumn(
        "_b", F.shiftrightunsigned(F.col("_h"), shift).cast("int"))
    sizes = with_h.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_off", F.sum("_n").over(
        Window.partitionBy(group).orderBy("_b")
        .rowsBetween(Window.unboundedPreceding, -1))).fillna(0, subset=["_off"])
    # groups x buckets rows at most: a proven bound, safe to broadcast.
    ranked = with_h.join(F.broadcast(offsets.select(group, "_b", "_off")), [group, "_b"])
    w = Window.partitionBy(group, "_b").orderBy("_h")
    return (ranked.withColumn("_rank", F.col("_off") + F.row_number().over(w) - 1)
            .drop("_h", "_b", "_off"))


def stratified_split(df: DataFrame, label: str = "churn", test: float = 0.1, seed: int = 101,
                     key_cols: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Seeded split keeping the class shares: per class, round-half-up(test x n) rows to test.

    Rows with a label other than ``Yes``/``No`` are left out.  Returns the
    input columns plus ``split`` ('test' or 'train').
    """
    rows = df.where(F.col(label).isin(*LABEL_VALUES))
    ranked = hash_rank(rows, label, seed, key_cols)
    quota = (rows.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
             .select(label, F.floor(F.col("_n") * F.lit(test) + F.lit(0.5)).alias("_q")))
    out = ranked.join(F.broadcast(quota), label)
    return out.withColumn("split", F.when(F.col("_rank") < F.col("_q"), "test").otherwise("train")) \
        .drop("_rank", "_q")


def stratified_folds(df: DataFrame, label: str = "label", folds: int = 5, seed: int = 7,
                     key_cols: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Add ``fold`` in 0..folds-1, dealing each class's hash-ranked rows in turn."""
    ranked = hash_rank(df, label, seed, key_cols)
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(folds)).cast("int")).drop("_rank")


def balanced_weights(df: DataFrame, label: str = "churn") -> DataFrame:
    """Weight n / (2 x n_class) per row; the two classes weigh the same in total."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    # One row per class: the global window and the broadcast are bounded.
    everything = Window.partitionBy()
    w = counts.select(label, (F.sum("_nc").over(everything)
                              / (2 * F.col("_nc"))).alias("weight"))
    return df.join(F.broadcast(w), label)


# --------------------------------------------------------------------------- evaluation

def _confusion_counts(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    cells = (scored.groupBy(F.col(label).cast("int").alias("actual"),
                            F.col(prediction).cast("int").alias("predicted"))
             .agg(F.count(F.lit(1)).alias("count")))
    grid = scored.sparkSession.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)],
                                                "actual int, predicted int")
    return (grid.join(cells, ["actual", "predicted"], "left")
            .withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint")))


def confusion_matrix(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Four cells of (actual, predicted) with counts and shares of the actual class."""
    cells = _confusion_counts(scored, label, prediction)
    per_actual = F.sum("count").over(Window.partitionBy("actual"))
    return cells.select("actual", "predicted", "count",
                        safe_ratio(F.col("count"), per_actual).alias("share_of_actual"))


def classification_report(scored: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    c = _confusion_counts(scored, label, prediction)
    t = c.agg(*[F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("count")))
                .alias(f"n{a}{p}") for a in (0, 1) for p in (0, 1)])

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    n = {k: F.col(k) for k in ("n00", "n01", "n10", "n11")}
    total = n["n00"] + n["n01"] + n["n10"] + n["n11"]
    p1, r1 = ratio(n["n11"], n["n11"] + n["n01"]), ratio(n["n11"], n["n11"] + n["n10"])
    p0, r0 = ratio(n["n00"], n["n00"] + n["n10"]), ratio(n["n00"], n["n00"] + n["n01"])
    s1, s0 = n["n11"] + n["n10"], n["n00"] + n["n01"]
    t = t.select(p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                 s0.alias("s0"), s1.alias("s1"), total.alias("n"),
                 ratio(n["n00"] + n["n11"], total).alias("acc"))
    def f(p, r):
        return ratio(F.lit(2.0) * F.col(p) * F.col(r), F.col(p) + F.col(r))

    t = t.withColumn("f0", f("p0", "r0")).withColumn("f1", f("p1", "r1"))

    def wavg(a, b):
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def row(name, p, r, f1, support):
        return F.struct(F.lit(name).alias("class_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f1.cast("double").alias("f1_score"),
                        support.cast("bigint").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", none, none, F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), F.col("n")))
    return t.select(F.inline(rows)).withColumn("support", F.col("support").cast("bigint"))


def score_counts_desc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Per distinct score: positives, negatives and positives/negatives above it.

    The running totals from the highest score down are computed without a
    global window: scores are grouped first and split into ranges, the totals of
    the ranges give each one's offset, and only rows inside a range are ordered
    together.
    """
    g = (scored.groupBy(F.col(score).alias("s"))
         .agg(F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).alias("pos"),
              F.sum(F.when(F.col(label) == 0.0, 1).otherwise(0)).alias("neg")))
    g = g.withColumn("_b", range_number(g, "s"))
    tot = g.groupBy("_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = (Window.orderBy(F.col("_b").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    # One row per range: a global window and a broadcast are bounded.
    everything = Window.partitionBy()
    off = tot.select("_b", F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
                     F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"),
                     F.sum("_bp").over(everything).alias("P"),
                     F.sum("_bn").over(everything).alias("N"))
    w = Window.partitionBy("_b").orderBy(F.col("s").desc()).rowsBetween(Window.unboundedPreceding, -1)
    out = g.join(F.broadcast(off), "_b")
    return out.select(
        "s", "pos", "neg", "P", "N",
        (F.col("_op") + F.coalesce(F.sum("pos").over(w), F.lit(0))).alias("pos_above"),
        (F.col("_on") + F.coalesce(F.sum("neg").over(w), F.lit(0))).alias("neg_above"))


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """tpr and fpr at every distinct score threshold (score >= threshold is positive)."""
    out = score_counts_desc(scored, label, score)
    return out.select(F.col("s").alias("threshold"),
                      safe_ratio(F.col("neg_above") + F.col("neg"), "N").alias("fpr"),
                      safe_ratio(F.col("pos_above") + F.col("pos"), "P").alias("tpr"))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Area under the ROC curve: P(positive outscores negative), ties count half."""
    c = score_counts_desc(scored, label, score)
    pairs = c.agg(F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") / 2.0)).alias("w"),
                  F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return pairs.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                               F.col("w") / (F.col("P").cast("double") * F.col("N")))
                        .alias("auc"))

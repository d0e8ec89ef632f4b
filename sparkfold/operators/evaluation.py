"""Model evaluation: confusion counts, rates, ROC curves and costs, as aggregates over scored rows.

Scored rows carry an actual label, a prediction or a score, and optionally a
cutoff. Counts are conditional sums; every (actual, predicted) cell is present
even when empty. The ROC curve uses a distributed running sum over distinct
scores, so no single task sorts all scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.operators.ordering import running_sums

CELLS = [(0, 0), (0, 1), (1, 0), (1, 1)]


def confusion_counts(df: DataFrame, actual: str, predicted: str, by: str = "cutoff") -> DataFrame:
    """Per ``by`` value, the four (actual, predicted) cells with n and share; null pairs skipped."""
    valid = df.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    sums = valid.groupBy(by).agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if((F.col(actual) == a) & (F.col(predicted) == p)).alias(f"_c{a}{p}") for a, p in CELLS],
    )
    cells = F.array(
        *[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"_c{a}{p}").alias("n")) for a, p in CELLS]
    )
    return sums.select(by, "_all", F.inline(cells)).select(
        by, "actual", "predicted", F.col("n").cast("long").alias("n"), (F.col("n") / F.col("_all")).alias("share")
    )


def _ratio(num, den):
    return F.when(den != 0, num / den)


def classification_rates(confusion: DataFrame, by: str = "cutoff") -> DataFrame:
    """Accuracy, error, sensitivity, specificity, precision, false discovery and false positive rates."""
    wide = confusion.groupBy(by).agg(
        *[F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n"))).alias(name) for (a, p), name in
          zip(CELLS, ["tn", "fp", "fn", "tp"])]
    )
    tp, fp, tn, fn = F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")
    total = tp + fp + tn + fn
    acc = _ratio(tp + tn, total)
    return wide.select(
        by,
        acc.alias("accuracy"),
        (1 - acc).alias("error"),
        _ratio(tp, tp + fn).alias("sensitivity"),
        _ratio(tn, tn + fp).alias("specificity"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(fp, tp + fp).alias("false_discovery"),
        _ratio(fp, fp + tn).alias("false_positive_rate"),
    )


def roc_points(df: DataFrame, label: str, score: str) -> DataFrame:
    """ROC points (threshold, tpr, fpr) per distinct score plus the origin, with the trapezoid AUC.

    tpr at threshold t is the share of positives scoring >= t. Tied scores
    form one step. AUC = sum over score groups of (neg_g / N) * (pos_above + pos_g / 2) / P.
    """
    per = df.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    totals = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    p_all, n_all = totals.select("P").scalar(), totals.select("N").scalar()
    cum = running_sums(per, [F.col("threshold").desc()], ["pos", "neg"])
    pts = cum.select(
        "threshold",
        ((F.col("pos_before") + F.col("pos")) / p_all).alias("tpr"),
        ((F.col("neg_before") + F.col("neg")) / n_all).alias("fpr"),
        (F.col("neg") / n_all * (F.col("pos_before") + F.col("pos") / 2) / p_all).alias("_area"),
    )
    auc = pts.agg(F.sum("_area")).scalar()
    origin = df.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("tpr"), F.lit(0.0).alias("fpr")
    )
    return pts.drop("_area").unionByName(origin).withColumn("auc", auc)

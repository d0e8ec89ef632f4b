"""Model searches by cross-validation: a screening forest by cost, a sparse classifier by error."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.draws import uniform
from sparkfold.operators.forests import decision_costs, fit_forest
from sparkfold.operators.lasso_logistic import lasso_logistic_folds
from sparkfold.plans.classification import median_mpg
from sparkfold.plans.fraud import FEATURES, REVIEW_COST, SPLIT_TAG, TEST_SHARE
from sparkfold.plans.regression import CANDIDATES, FOLD_MOD
from sparkfold.plans.vehicles import read_clean
from sparkfold.session import fresh_folder
from sparkfold.tables import read_table, small_frame

FOLDS = 5
FOREST_SIZES = [20, 40, 60]
FOREST_DEPTHS = range(2, 10)
FOREST_COSTS = "trees int, depth int, cv_cost double, is_best boolean"


def search_forest(txns: DataFrame, root: str, sizes: list[int] = FOREST_SIZES, depths: range = FOREST_DEPTHS) -> DataFrame:
    """Mean cost per fold of every forest size and depth; the best forest is refitted and its cost on test rows stored.

    Writes the forests below ``root``/forests and the final cost to ``root``/test_cost.
    Folds without rows are left out of the mean.
    """
    draw = uniform(SPLIT_TAG, "txn_id")
    rows = txns.where("class is not null").withColumn("is_test", draw < TEST_SHARE).withColumn("fold", F.floor(FOLDS * uniform(f"{SPLIT_TAG}-0", "txn_id")).cast("int"))
    rows = rows.select("is_test", "fold", "class", *FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.where("not is_test")
    folds = [r["fold"] for r in train.select("fold").distinct().collect()]

    def costs_without(fold: int) -> dict[tuple[int, int], float]:
        forest = fit_forest(train.where(F.col("fold") != fold), FEATURES, "class", max(sizes), max(depths), f"{root}/forests/fold={fold}")
        return decision_costs(train.where(F.col("fold") == fold), forest, FEATURES, "class", "amount", REVIEW_COST, sizes, depths)

    with ThreadPoolExecutor(FOLDS) as pool:
        by_fold = list(pool.map(costs_without, folds))
    found = {(n, d): float(np.mean([costs[n, d] for costs in by_fold])) for n in sizes for d in depths} if by_fold else {}
    if not found:
        return small_frame(txns.sparkSession, [], FOREST_COSTS)
    trees, depth = best = min(found, key=lambda pair: (found[pair], pair))
    forest = fit_forest(train, FEATURES, "class", trees, depth, f"{root}/forests/best")
    cost = decision_costs(rows.where("is_test"), forest, FEATURES, "class", "amount", REVIEW_COST, [trees], range(depth, depth + 1)).get(best, 0.0)
    small_frame(txns.sparkSession, [(trees, depth, cost)], "trees int, depth int, test_cost double").write.mode("overwrite").parquet(f"{root}/test_cost")
    rows.unpersist()
    return small_frame(txns.sparkSession, [(*pair, cost, pair == best) for pair, cost in found.items()], FOREST_COSTS)


def forest_cost_search(spark: SparkSession, folder: str) -> DataFrame:
    """Number and depth of trees of a fraud forest by what its misses and reviews cost."""
    return search_forest(read_table(spark, folder, "card_txns"), fresh_folder(spark, "forest-search"))


LOGISTIC_PENALTIES = [0.001, 0.01, 0.05, 0.1, 0.2, 0.3]
KEPT_SLOPE = 1e-3


def lasso_logistic_search(spark: SparkSession, folder: str) -> DataFrame:
    """Misclassification of fuel efficiency per L1 penalty over five folds, with the predictors each penalty keeps."""
    clean = read_clean(spark, folder)
    schema = "lambda double, cv_error double, cv_se double, is_min boolean, is_1se boolean, predictors string"
    if clean.isEmpty():
        return small_frame(spark, [], schema)
    rows = clean.withColumn("efficient", (F.col("mpg") > F.lit(median_mpg(clean))).cast("int")).withColumn("fold", (F.col("id") % FOLD_MOD).cast("int"))
    models, errors = lasso_logistic_folds(rows, CANDIDATES, "efficient", "fold", LOGISTIC_PENALTIES)
    kept = {m.penalty: ",".join(sorted(c for c, b in zip(CANDIDATES, m.coef[1:]) if abs(b) > KEPT_SLOPE)) for m in models}
    by_penalty = {p: [e for (_, penalty), e in errors.items() if penalty == p] for p in LOGISTIC_PENALTIES}
    error = {p: float(np.mean(e)) for p, e in by_penalty.items()}
    spread = {p: float(np.std(e, ddof=1)) / math.sqrt(len(e)) if len(e) > 1 else 0.0 for p, e in by_penalty.items()}
    best = max(p for p in LOGISTIC_PENALTIES if error[p] == min(error.values()))
    simplest = max(p for p in LOGISTIC_PENALTIES if error[p] <= error[best] + spread[best])
    return small_frame(spark, [(p, error[p], spread[p], p == best, p == simplest, kept[p]) for p in LOGISTIC_PENALTIES], schema)

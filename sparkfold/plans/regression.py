"""Regression jobs over the clean vehicles: least squares and its diagnostics, penalised paths,
subset search, resampling, neighbour and tree regression, and held-out metrics.

Every least-squares job makes one Spark pass for moments (per part, fold or
replicate) and solves the small p x p systems on the driver; row-level outputs
(fits, residuals, leverage, intervals) are column expressions over the table.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.distributions import t_quantile, t_two_sided
from sparkfold.functions.draws import poisson1, uniform
from sparkfold.operators import moments as mo
from sparkfold.operators import neighbours as nb
from sparkfold.plans.vehicles import _CLEAN_SQL, knn_space, read_clean
from sparkfold.session import fresh_folder
from sparkfold.sources.files import write_delimited
from sparkfold.tables import small_frame

HOLDOUT_MOD = 4
FOLD_MOD = 5
LINEAR_XS = ["weight", "horsepower", "displacement", "acceleration", "model_year"]
CANDIDATES = ["weight", "horsepower", "displacement", "acceleration", "model_year", "cylinders"]


def _is_test() -> Column:
    return F.col("id") % HOLDOUT_MOD == 0


def _linear(fit: mo.LinearFit, names: list[str] | None = None) -> Column:
    names = names or fit.names
    expr = F.lit(fit.intercept)
    for b, c in zip(fit.coef, names):
        expr = expr + F.lit(float(b)) * F.col(c)
    return expr


def simple_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of horsepower on displacement per origin."""
    return read_clean(spark, folder).groupBy("origin").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("horsepower", "displacement").alias("slope"),
        F.regr_intercept("horsepower", "displacement").alias("intercept"),
        F.regr_r2("horsepower", "displacement").alias("r2"),
    )


SIMPLE_REGRESSION_SQL = f"""
SELECT origin, COUNT(*) AS n, regr_slope(horsepower, displacement) AS slope,
  regr_intercept(horsepower, displacement) AS intercept, regr_r2(horsepower, displacement) AS r2
FROM ({_CLEAN_SQL}) GROUP BY origin
"""


def coefficient_table(m: mo.Moments, xs: list[str], y: str, level: float = 0.95) -> tuple[list[tuple], dict]:
    """OLS estimates with standard errors, t values, p-values and intervals, and the fit summary."""
    fit = mo.ols(m, xs, y)
    n, p = m.n, len(xs) + 1
    sub = m.sub(xs)
    sigma2 = fit.rss / (n - p)
    inv = np.linalg.pinv(sub.scatter)
    se_slopes = np.sqrt(np.diag(inv) * sigma2)
    se_int = math.sqrt(sigma2 * (1.0 / n + sub.mean @ inv @ sub.mean))
    tq = t_quantile(0.5 + level / 2.0, n - p)
    rows = []
    for term, est, se in [("intercept", fit.intercept, se_int)] + list(zip(xs, fit.coef, se_slopes)):
        t = est / se
        rows.append((term, float(est), float(se), float(t), t_two_sided(t, n - p), float(est - tq * se), float(est + tq * se)))
    ll = n * math.log(2 * math.pi * fit.rss / n) + n
    summary = {
        "r2": fit.r2,
        "adj_r2": 1 - (fit.rss / (n - p)) / (fit.tss / (n - 1)),
        "aic": ll + 2 * (p + 1),
        "bic": ll + math.log(n) * (p + 1),
    }
    return rows, summary


def linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Multiple regression of mpg with standard errors, t values, p-values, 95% intervals, R squared, AIC and BIC."""
    m = mo.moments(read_clean(spark, folder), LINEAR_XS + ["mpg"])
    rows, s = coefficient_table(m, LINEAR_XS, "mpg")
    out = [r + (s["r2"], s["adj_r2"], s["aic"], s["bic"]) for r in rows]
    return small_frame(
        spark,
        out,
        "term string, estimate double, std_error double, t double, p_value double, ci_low double, ci_high double, "
        "r2 double, adj_r2 double, aic double, bic double",
    )


def prediction_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Confidence and prediction intervals of mpg for held-out vehicles from a line on weight fitted on the rest."""
    clean = read_clean(spark, folder)
    m = mo.moments(clean.where(~_is_test()), ["weight", "mpg"])
    fit = mo.ols(m, ["weight"], "mpg")
    n = m.n
    s = math.sqrt(fit.rss / (n - 2))
    t = t_quantile(0.975, n - 2)
    xbar, sxx = float(m.mean[0]), float(m.scatter[0, 0])
    h = F.lit(1.0 / n) + (F.col("weight") - xbar) ** 2 / sxx
    yhat = _linear(fit)
    return clean.where(_is_test()).select(
        "id",
        "mpg",
        yhat.alias("fit"),
        (yhat - t * s * F.sqrt(h)).alias("conf_low"),
        (yhat + t * s * F.sqrt(h)).alias("conf_high"),
        (yhat - t * s * F.sqrt(1 + h)).alias("pred_low"),
        (yhat + t * s * F.sqrt(1 + h)).alias("pred_high"),
    )


DIAGNOSTIC_XS = ["weight", "horsepower"]


def residual_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Residuals, leverage, standardized residuals and Cook's distance of mpg on weight and horsepower."""
    clean = read_clean(spark, folder)
    m = mo.moments(clean, DIAGNOSTIC_XS + ["mpg"])
    fit = mo.ols(m, DIAGNOSTIC_XS, "mpg")
    p = len(DIAGNOSTIC_XS) + 1
    s = math.sqrt(fit.rss / (m.n - p))
    inv = np.linalg.pinv(m.sub(DIAGNOSTIC_XS).scatter)
    centred = [F.col(c) - float(m.mean[i]) for i, c in enumerate(DIAGNOSTIC_XS)]
    quad = sum((float(inv[i, j]) * centred[i] * centred[j] for i in range(len(centred)) for j in range(len(centred))), F.lit(0.0))
    lev = F.lit(1.0 / m.n) + quad
    fitted = _linear(fit)
    resid = F.col("mpg") - fitted
    std = resid / (s * F.sqrt(1 - lev))
    return clean.select(
        "id",
        fitted.alias("fitted"),
        resid.alias("residual"),
        lev.alias("leverage"),
        std.alias("std_residual"),
        (std * std * lev / (p * (1 - lev))).alias("cooks_distance"),
    )


MAX_DEGREE = 5


def polynomial_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Polynomial fits of mpg on horsepower, degrees 1 to 5: train and test R squared, AIC and BIC."""
    clean = read_clean(spark, folder)
    train = clean.where(~_is_test())
    # Powers of the training-standardised input keep the normal equations well conditioned.
    centre = train.agg(F.avg("horsepower")).collect()[0][0]
    scale = train.agg(F.stddev_samp("horsepower")).collect()[0][0]
    t = (F.col("horsepower") - centre) / scale
    powered = clean.select(_is_test().alias("is_test"), "mpg", *[(t**d).alias(f"p{d}") for d in range(1, MAX_DEGREE + 1)])
    names = [f"p{d}" for d in range(1, MAX_DEGREE + 1)]
    parts = mo.moments_by(powered, names + ["mpg"], ["is_test"])
    tr, te = parts[(False,)], parts[(True,)]
    rows = []
    for d in range(1, MAX_DEGREE + 1):
        xs = names[:d]
        fit = mo.ols(tr, xs, "mpg")
        n, k = tr.n, d + 1
        test_sse = mo.sse_on(te, fit, "mpg")
        test_tss = te.sub(["mpg"]).scatter[0, 0]
        rows.append((d, fit.r2, 1 - test_sse / test_tss, n * math.log(fit.rss / n) + 2 * k, n * math.log(fit.rss / n) + k * math.log(n)))
    return small_frame(spark, rows, "degree int, train_r2 double, test_r2 double, aic double, bic double")


RIDGE_LAMBDAS = [0.0, 0.1, 1.0, 10.0, 100.0, 1000.0]


def ridge_path(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge coefficients on the standardized scale and train and test R squared per penalty."""
    clean = read_clean(spark, folder)
    parts = mo.moments_by(clean.withColumn("is_test", _is_test()), LINEAR_XS + ["mpg"], ["is_test"])
    tr, te = parts[(False,)], parts[(True,)]
    system = mo.zscore_system(tr, LINEAR_XS, "mpg")
    test_tss = te.sub(["mpg"]).scatter[0, 0]
    rows = []
    for lam in RIDGE_LAMBDAS:
        z = np.linalg.pinv(system["szz"] + lam * np.eye(len(LINEAR_XS))) @ system["szy"]
        fit = mo.raw_fit(system, z, LINEAR_XS)
        train_r2 = 1 - fit.rss / fit.tss
        test_r2 = 1 - mo.sse_on(te, fit, "mpg") / test_tss
        rows.append((lam, "intercept", float(system["ymean"]), train_r2, test_r2))
        rows += [(lam, name, float(c), train_r2, test_r2) for name, c in zip(LINEAR_XS, z)]
    return small_frame(spark, rows, "lambda double, term string, coefficient double, train_r2 double, test_r2 double")


LASSO_LAMBDAS = [0.01, 0.1, 0.5, 1.0, 2.0]


def lasso_path(spark: SparkSession, folder: str) -> DataFrame:
    """Lasso coefficients on the standardized scale and the non-zero set per penalty."""
    m = mo.moments(read_clean(spark, folder), CANDIDATES + ["mpg"])
    system = mo.zscore_system(m, CANDIDATES, "mpg")
    rows = []
    for lam in LASSO_LAMBDAS:
        z = mo.lasso_cd(system["szz"], system["szy"], m.n, lam)
        rows += [(lam, name, float(c), bool(abs(c) > 1e-6)) for name, c in zip(CANDIDATES, z)]
    return small_frame(spark, rows, "lambda double, term string, coefficient double, nonzero boolean")


SEARCH_LAMBDAS = [0.001, 0.01, 0.1, 0.5, 1.0, 2.0]


def _fold_moments(clean: DataFrame, cols: list[str]) -> dict:
    return mo.moments_by(clean.withColumn("fold", (F.col("id") % FOLD_MOD).cast("int")), cols, ["fold"])


def penalty_search(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold cross-validated lasso error per penalty, with the minimising and one-standard-error penalties."""
    folds = _fold_moments(read_clean(spark, folder), CANDIDATES + ["mpg"])
    keys = sorted(folds)
    errors = {lam: [] for lam in SEARCH_LAMBDAS}
    for key in keys:
        train = mo.combine([folds[k] for k in keys if k != key])
        system = mo.zscore_system(train, CANDIDATES, "mpg")
        for lam in SEARCH_LAMBDAS:
            z = mo.lasso_cd(system["szz"], system["szy"], train.n, lam)
            fit = mo.raw_fit(system, z, CANDIDATES)
            errors[lam].append(mo.sse_on(folds[key], fit, "mpg") / folds[key].n)
    stats = {lam: (float(np.mean(e)), float(np.std(e, ddof=1) / math.sqrt(len(e)))) for lam, e in errors.items()}
    best = min(SEARCH_LAMBDAS, key=lambda lam: (stats[lam][0], lam))
    limit = stats[best][0] + stats[best][1]
    one_se = max(lam for lam in SEARCH_LAMBDAS if stats[lam][0] <= limit)
    rows = [(lam, stats[lam][0], stats[lam][1], lam == best, lam == one_se) for lam in SEARCH_LAMBDAS]
    return small_frame(spark, rows, "lambda double, cv_mse double, cv_se double, is_min boolean, is_1se boolean")


def _subset_key(names) -> str:
    return ",".join(sorted(names))


def best_subsets(m: mo.Moments, y: str) -> dict[int, tuple[str, float]]:
    """Least-RSS subset of every size by exhaustive search; ties to the subset whose sorted names come first."""
    out = {}
    for k in range(1, len(CANDIDATES) + 1):
        best = None
        for combo in itertools.combinations(CANDIDATES, k):
            rss = mo.ols(m, list(combo), y).rss
            key = (rss, _subset_key(combo))
            best = key if best is None or key < best else best
        out[k] = (best[1], best[0])
    return out


def forward_subsets(m: mo.Moments, y: str) -> dict[int, tuple[str, float]]:
    chosen: list[str] = []
    out = {}
    for k in range(1, len(CANDIDATES) + 1):
        options = [(mo.ols(m, chosen + [c], y).rss, _subset_key(chosen + [c]), c) for c in CANDIDATES if c not in chosen]
        rss, key, pick = min(options)
        chosen.append(pick)
        out[k] = (key, rss)
    return out


def backward_subsets(m: mo.Moments, y: str) -> dict[int, tuple[str, float]]:
    """From all predictors down, always without the one whose removal raises the RSS least."""
    chosen = list(CANDIDATES)
    out = {len(chosen): (_subset_key(chosen), mo.ols(m, chosen, y).rss)}
    while len(chosen) > 1:
        options = [[c for c in chosen if c != gone] for gone in chosen]
        rss, key, chosen = min((mo.ols(m, rest, y).rss, _subset_key(rest), rest) for rest in options)
        out[len(chosen)] = (key, rss)
    return out


def exchanged_subsets(m: mo.Moments, y: str) -> dict[int, tuple[str, float]]:
    """From one predictor up: add the best one, then exchange chosen for left-out ones as long as the RSS falls."""
    chosen: list[str] = []
    out = {}
    while len(chosen) < len(CANDIDATES):
        added = [chosen + [c] for c in CANDIDATES if c not in chosen]
        rss, key, chosen = min((mo.ols(m, names, y).rss, _subset_key(names), names) for names in added)
        while len(chosen) < len(CANDIDATES):
            exchanges = [[c for c in chosen if c != gone] + [new] for gone in chosen for new in CANDIDATES if new not in chosen]
            better = min((mo.ols(m, names, y).rss, _subset_key(names), names) for names in exchanges)
            if better[0] >= rss:
                break
            rss, key, chosen = better
        out[len(chosen)] = (key, rss)
    return out


def _subset_measures(spark: SparkSession, m: mo.Moments, searches: dict[str, dict[int, tuple[str, float]]]) -> DataFrame:
    """The fit measures of every subset that each search found."""
    n = m.n
    tss = m.sub(["mpg"]).scatter[0, 0]
    sigma2 = mo.ols(m, CANDIDATES, "mpg").rss / (n - len(CANDIDATES) - 1)
    rows = []
    for method, found in searches.items():
        for k, (names, rss) in found.items():
            rows.append(
                (
                    method, k, names, rss, 1 - rss / tss, 1 - (rss / (n - k - 1)) / (tss / (n - 1)),
                    rss / sigma2 - n + 2 * (k + 1), n * math.log(rss / n) + (k + 1) * math.log(n),
                )
            )
    return small_frame(
        spark,
        rows, "method string, size int, predictors string, rss double, r2 double, adj_r2 double, cp double, bic double"
    )


def subset_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Best predictor subsets of each size by exhaustive and forward search, with R squared, RSS, adjusted R squared, Cp, BIC."""
    m = mo.moments(read_clean(spark, folder), CANDIDATES + ["mpg"])
    return _subset_measures(spark, m, {"exhaustive": best_subsets(m, "mpg"), "forward": forward_subsets(m, "mpg")})


def stepwise_subsets(spark: SparkSession, folder: str) -> DataFrame:
    """Predictor subsets of each size by backward elimination and by sequential replacement, from one pass over the rows."""
    m = mo.moments(read_clean(spark, folder), CANDIDATES + ["mpg"])
    return _subset_measures(spark, m, {"backward": backward_subsets(m, "mpg"), "replacement": exchanged_subsets(m, "mpg")})


def subset_selection_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated training and test error of the best subset of each size, and how often each predictor is chosen."""
    folds = _fold_moments(read_clean(spark, folder), CANDIDATES + ["mpg"])
    keys = sorted(folds)
    sums = {k: [0.0, 0.0, [0] * len(CANDIDATES)] for k in range(1, len(CANDIDATES) + 1)}
    for key in keys:
        train = mo.combine([folds[k] for k in keys if k != key])
        for k, (names, rss) in best_subsets(train, "mpg").items():
            fit = mo.ols(train, names.split(","), "mpg")
            sums[k][0] += rss / train.n
            sums[k][1] += mo.sse_on(folds[key], fit, "mpg") / folds[key].n
            for i, c in enumerate(CANDIDATES):
                sums[k][2][i] += int(c in names.split(","))
    rows = [(k, v[0] / len(keys), v[1] / len(keys), v[2]) for k, v in sums.items()]
    return small_frame(spark, rows, "size int, train_mse double, test_mse double, picks array<int>")


STABILITY_SPLITS = 30
STABILITY_LASSO = 0.1
STABILITY_RIDGE = 1.0


def coefficient_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Over thirty hash-drawn half splits: lasso inclusion counts, mean ridge coefficients and mean test error."""
    clean = read_clean(spark, folder)
    split = F.explode(F.sequence(F.lit(0), F.lit(STABILITY_SPLITS - 1))).alias("split")
    tagged = clean.select("*", split).withColumn(
        "is_train", uniform(F.concat(F.lit("half"), F.col("split").cast("string")), "id") < 0.5
    )
    parts = mo.moments_by(tagged, CANDIDATES + ["mpg"], ["split", "is_train"])
    kept = np.zeros(len(CANDIDATES))
    ridge = np.zeros(len(CANDIDATES))
    mse = []
    for s in range(STABILITY_SPLITS):
        train, test = parts[(s, True)], parts[(s, False)]
        system = mo.zscore_system(train, CANDIDATES, "mpg")
        z = mo.lasso_cd(system["szz"], system["szy"], train.n, STABILITY_LASSO)
        kept += np.abs(z) > 1e-6
        zr = np.linalg.pinv(system["szz"] + STABILITY_RIDGE * np.eye(len(CANDIDATES))) @ system["szy"]
        ridge += zr
        mse.append(mo.sse_on(test, mo.raw_fit(system, zr, CANDIDATES), "mpg") / test.n)
    rows = [(c, int(kept[i]), float(ridge[i] / STABILITY_SPLITS), float(np.mean(mse))) for i, c in enumerate(CANDIDATES)]
    return small_frame(spark, rows, "term string, lasso_kept int, mean_ridge_coef double, mean_test_mse double")


REPLICATES = 200
RESAMPLE_XS = ["weight", "horsepower"]


def resampled_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Percentile intervals of OLS coefficients over 200 half-size subsamples drawn without replacement."""
    clean = read_clean(spark, folder)
    rep = F.explode(F.sequence(F.lit(0), F.lit(REPLICATES - 1))).alias("rep")
    drawn = clean.select("id", *RESAMPLE_XS, "mpg", rep).where(uniform(F.col("rep").cast("string"), "id") < 0.5)
    parts = mo.moments_by(drawn, RESAMPLE_XS + ["mpg"], ["rep"])
    est = []
    for r in range(REPLICATES):
        fit = mo.ols(parts[(r,)], RESAMPLE_XS, "mpg")
        est.append([fit.intercept, *fit.coef])
    est = np.array(est)
    rows = [
        (term, float(est[:, i].mean()), float(np.quantile(est[:, i], 0.025)), float(np.quantile(est[:, i], 0.975)))
        for i, term in enumerate(["intercept"] + RESAMPLE_XS)
    ]
    return small_frame(spark, rows, "term string, mean_estimate double, ci_low double, ci_high double")


_U = "CAST(('0x' || substr(md5(CAST(r AS VARCHAR) || ':' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0"
RESAMPLED_INTERVALS_SQL = f"""
WITH c AS ({_CLEAN_SQL}), d AS (SELECT r, id, weight AS w, horsepower AS h, mpg AS y FROM c, range(0, {REPLICATES}) t(r)
                             WHERE {_U} < 0.5),
s AS (SELECT r, covar_pop(w, w) AS sww, covar_pop(h, h) AS shh, covar_pop(w, h) AS swh, covar_pop(w, y) AS swy,
        covar_pop(h, y) AS shy, AVG(w) AS mw, AVG(h) AS mh, AVG(y) AS my FROM d GROUP BY r),
b AS (SELECT (swy * shh - shy * swh) / (sww * shh - swh * swh) AS bw, (shy * sww - swy * swh) / (sww * shh - swh * swh) AS bh,
        my, mw, mh FROM s),
e AS (SELECT 'intercept' AS term, my - bw * mw - bh * mh AS v FROM b UNION ALL SELECT 'weight', bw FROM b
      UNION ALL SELECT 'horsepower', bh FROM b)
SELECT term, AVG(v) AS mean_estimate, quantile_cont(v, 0.025) AS ci_low, quantile_cont(v, 0.975) AS ci_high FROM e GROUP BY term
"""

BOOTSTRAPS = 50
BOOT_RIDGE = 1.0


def bootstrap_error(spark: SparkSession, folder: str) -> DataFrame:
    """In-bag and out-of-bag RMSE over Poisson bootstrap replicates as predictors are added, with ridge R squared.

    A row's weight in replicate b is a Poisson(1) draw from its hash; in-bag
    moments repeat each row by its weight, out-of-bag moments take the rows of
    weight zero, and every replicate comes from the same single pass.
    """
    clean = read_clean(spark, folder)
    rep = F.explode(F.sequence(F.lit(0), F.lit(BOOTSTRAPS - 1))).alias("b")
    weighted = clean.select("id", *CANDIDATES, "mpg", rep).withColumn(
        "w", poisson1(uniform(F.concat(F.lit("boot"), F.col("b").cast("string")), "id"))
    )
    in_bag = weighted.where(F.col("w") > 0).select("*", F.explode(F.array_repeat(F.lit(1), F.col("w"))).alias("_copy"))
    inb = mo.moments_by(in_bag, CANDIDATES + ["mpg"], ["b"])
    oob = mo.moments_by(weighted.where(F.col("w") == 0), CANDIDATES + ["mpg"], ["b"])
    rows = []
    ridge_r2 = []
    for b in range(BOOTSTRAPS):
        system = mo.zscore_system(inb[(b,)], CANDIDATES, "mpg")
        z = np.linalg.pinv(system["szz"] + BOOT_RIDGE * np.eye(len(CANDIDATES))) @ system["szy"]
        o = oob[(b,)]
        ridge_r2.append(1 - mo.sse_on(o, mo.raw_fit(system, z, CANDIDATES), "mpg") / o.sub(["mpg"]).scatter[0, 0])
    for p in range(1, len(CANDIDATES) + 1):
        xs = CANDIDATES[:p]
        ins, outs = [], []
        for b in range(BOOTSTRAPS):
            fit = mo.ols(inb[(b,)], xs, "mpg")
            ins.append(math.sqrt(fit.rss / inb[(b,)].n))
            outs.append(math.sqrt(mo.sse_on(oob[(b,)], fit, "mpg") / oob[(b,)].n))
        rows.append((p, ",".join(xs), float(np.mean(ins)), float(np.mean(outs)), float(np.mean(ridge_r2)), float(np.median(ridge_r2))))
    return small_frame(
        spark,
        rows, "n_predictors int, predictors string, in_bag_rmse double, oob_rmse double, ridge_r2_mean double, ridge_r2_median double"
    )


KNN_K = 5


def knn_regression(spark: SparkSession, folder: str) -> DataFrame:
    """mpg of held-out vehicles predicted as the mean of the five nearest training vehicles."""
    clean = knn_space(read_clean(spark, folder))
    test, train = clean.where(_is_test()), clean.where(~_is_test())
    near = nb.knn_join(test, train, ["_f1", "_f2"], KNN_K, query_id="id", ref_id="id", ref_cols=["mpg"])
    pred = near.groupBy(F.col("qid").alias("id")).agg(F.avg("r_mpg").alias("predicted"))
    return test.select("id", "mpg").join(pred, "id", "left")


KNN_REGRESSION_SQL = f"""
WITH c AS (SELECT id, mpg, weight / 1000.0 AS a, displacement / 100.0 AS b FROM ({_CLEAN_SQL})),
q AS (SELECT * FROM c WHERE id % {HOLDOUT_MOD} = 0), t AS (SELECT * FROM c WHERE id % {HOLDOUT_MOD} <> 0),
nn AS (SELECT q.id, q.mpg, t.mpg AS y FROM q, t
       QUALIFY row_number() OVER (PARTITION BY q.id ORDER BY sqrt((q.a - t.a) ** 2 + (q.b - t.b) ** 2), t.id) <= {KNN_K})
SELECT id, mpg, AVG(y) AS predicted FROM nn GROUP BY id, mpg
"""

TREE_DEPTH = 5


def tree_regression(spark: SparkSession, folder: str) -> DataFrame:
    """A regression tree of mpg with depth at most five; held-out predictions with its depth and node count."""
    clean = VectorAssembler(inputCols=CANDIDATES, outputCol="features").transform(read_clean(spark, folder))
    model = DecisionTreeRegressor(featuresCol="features", labelCol="mpg", maxDepth=TREE_DEPTH, seed=42).fit(clean.where(~_is_test()))
    scored = model.transform(clean.where(_is_test()))
    return scored.select(
        "id", "mpg", F.col("prediction").alias("predicted"), F.lit(model.depth).alias("depth"), F.lit(model.numNodes).alias("n_nodes")
    )


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out MSE, RMSE, MAE, RMSLE and R squared of a least-squares line of mpg on weight."""
    clean = read_clean(spark, folder)
    fit = mo.ols(mo.moments(clean.where(~_is_test()), ["weight", "mpg"]), ["weight"], "mpg")
    test = clean.where(_is_test()).select("mpg", _linear(fit).alias("p"))
    err = F.col("mpg") - F.col("p")
    agg = test.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg((F.log1p("p") - F.log1p("mpg")) ** 2).alias("_msle"),
        F.min("p").alias("_pmin"),
        F.sum(err * err).alias("_sse"),
        F.var_pop("mpg").alias("_var"),
    )
    return agg.select(
        "n",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        F.when(F.col("_pmin") > -1, F.sqrt("_msle")).alias("rmsle"),
        (1 - F.col("_sse") / (F.col("_var") * F.col("n"))).alias("r2"),
    )


REGRESSION_METRICS_SQL = f"""
WITH c AS ({_CLEAN_SQL}),
f AS (SELECT regr_slope(mpg, weight) AS b, regr_intercept(mpg, weight) AS a FROM c WHERE id % {HOLDOUT_MOD} <> 0),
t AS (SELECT mpg, a + b * weight AS p FROM c, f WHERE id % {HOLDOUT_MOD} = 0)
SELECT COUNT(*) AS n, AVG((mpg - p) ** 2) AS mse, sqrt(AVG((mpg - p) ** 2)) AS rmse, AVG(abs(mpg - p)) AS mae,
  CASE WHEN MIN(p) > -1 THEN sqrt(AVG((ln(1 + p) - ln(1 + mpg)) ** 2)) END AS rmsle,
  1 - SUM((mpg - p) ** 2) / (var_pop(mpg) * COUNT(*)) AS r2
FROM t
"""


def fit_through_origin(clean: DataFrame, root: str) -> DataFrame:
    """Predict horsepower of test vehicles as a multiple of displacement, the multiple fitted on training vehicles.

    Exports the predictions below ``root``/predictions as delimited text with a header
    and writes their errors to ``root``/errors.
    """
    train = clean.where(~_is_test())
    slope = train.agg((F.sum(F.col("displacement") * F.col("horsepower")) / F.sum(F.col("displacement") ** 2))).first()[0]
    predicted = (F.lit(slope).cast("double") * F.col("displacement")).alias("predicted")
    found = clean.where(_is_test()).select("id", "displacement", F.col("horsepower").alias("actual"), predicted)
    write_delimited(found.drop("id"), f"{root}/predictions")
    miss = F.col("predicted") - F.col("actual")
    log_miss = F.log1p("predicted") - F.log1p("actual")
    errors = found.agg(F.avg(miss**2).alias("mse"), F.avg(F.abs(miss)).alias("mae"), F.sqrt(F.avg(log_miss**2)).alias("rmsle"))
    errors.write.mode("overwrite").parquet(f"{root}/errors")
    return found


def regression_through_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Horsepower of held-out vehicles from displacement by a line without intercept."""
    return fit_through_origin(read_clean(spark, folder), fresh_folder(spark, "through-origin"))


REGRESSION_THROUGH_ORIGIN_SQL = f"""
WITH c AS ({_CLEAN_SQL}),
s AS (SELECT SUM(displacement * horsepower) / SUM(displacement * displacement) AS slope FROM c WHERE id % {HOLDOUT_MOD} <> 0)
SELECT id, displacement, horsepower AS actual, slope * displacement AS predicted FROM c, s WHERE id % {HOLDOUT_MOD} = 0
"""

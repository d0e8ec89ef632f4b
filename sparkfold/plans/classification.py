"""Classification jobs over the clean vehicles: fuel efficiency (mpg above the median) and mpg bands.

Features are x = (weight / 1000, displacement / 100, horsepower / 100,
acceleration / 10); test rows have id % 4 = 0. Models whose fit is a small
system (centroids, discriminants, naive Bayes, least squares, logistic
regression) are fitted from grouped aggregates and scored as column
expressions. Nearest-neighbour rules use the exact kNN join. Trees and
forests are fitted by MLlib and read back as column expressions, so every
tree's vote is a column.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions.draws import poisson1, uniform
from sparkfold.operators import gaussian as ga
from sparkfold.operators import moments as mo
from sparkfold.operators import neighbours as nb
from sparkfold.operators import trees as tr
from sparkfold.operators.logistic import fit_logistic, normal_two_sided
from sparkfold.operators.stats import exact_quantiles
from sparkfold.plans.vehicles import _CLEAN_SQL, read_clean
from sparkfold.tables import small_frame

HOLDOUT_MOD = 4
FEATURES = ["x_weight", "x_displacement", "x_horsepower", "x_acceleration"]
_SCALES = {"x_weight": ("weight", 1000.0), "x_displacement": ("displacement", 100.0),
           "x_horsepower": ("horsepower", 100.0), "x_acceleration": ("acceleration", 10.0)}
BANDS = [0, 1, 2]


def median_mpg(clean: DataFrame) -> float:
    """Exact median of mpg (mean of the two middle values for even counts), by a distributed sort."""
    return exact_quantiles(clean, [], "mpg", [0.5], ["median"]).collect()[0]["median"]


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Clean vehicles with the efficiency label, the mpg band, the scaled features and the test flag."""
    clean = read_clean(spark, folder)
    median = median_mpg(clean)
    return clean.select(
        "id",
        "mpg",
        (F.col("mpg") > F.lit(median)).cast("int").alias("efficient"),
        F.when(F.col("mpg") < 20, 0).when(F.col("mpg") < 30, 1).otherwise(2).alias("band"),
        *[(F.col(src) / F.lit(scale)).alias(name) for name, (src, scale) in _SCALES.items()],
        (F.col("id") % HOLDOUT_MOD == 0).alias("is_test"),
    )


_LABELLED_SQL = f"""
SELECT id, mpg, CAST(mpg > (SELECT median(mpg) FROM ({_CLEAN_SQL})) AS INTEGER) AS efficient,
  CASE WHEN mpg < 20 THEN 0 WHEN mpg < 30 THEN 1 ELSE 2 END AS band,
  weight / 1000.0 AS x_weight, displacement / 100.0 AS x_displacement, horsepower / 100.0 AS x_horsepower,
  acceleration / 10.0 AS x_acceleration, id % {HOLDOUT_MOD} = 0 AS is_test
FROM ({_CLEAN_SQL})
"""

_DIST_SQL = " + ".join(f"(q.{f} - t.{f}) ** 2" for f in FEATURES)


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.where(~F.col("is_test")), df.where(F.col("is_test"))


def nearest_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out vehicles classified by the nearer training class mean; a tie goes to class 0."""
    train, test = _split(labelled(spark, folder))
    cent = {r["efficient"]: [r[f] for f in FEATURES] for r in train.groupBy("efficient").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()}

    def dist(c):
        return F.sqrt(sum(((F.col(f) - F.lit(cent[c][i])) ** 2 for i, f in enumerate(FEATURES)), F.lit(0.0)))

    return test.select("id", F.col("efficient").alias("actual"), F.when(dist(1) < dist(0), 1).otherwise(0).alias("predicted"))


NEAREST_CENTROID_SQL = f"""
WITH l AS ({_LABELLED_SQL}),
c AS (SELECT efficient, {", ".join(f"AVG({f}) AS {f}" for f in FEATURES)} FROM l WHERE NOT is_test GROUP BY efficient),
d AS (SELECT q.id, q.efficient, t.efficient AS cls, sqrt({_DIST_SQL}) AS dist FROM l q, c t WHERE q.is_test)
SELECT id, efficient AS actual,
  CASE WHEN MAX(CASE WHEN cls = 1 THEN dist END) < MAX(CASE WHEN cls = 0 THEN dist END) THEN 1 ELSE 0 END AS predicted
FROM d GROUP BY id, efficient
"""

KNN_KS = [1, 3, 5, 10, 25]


def knn_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Test error of k-nearest-neighbour classification for several k, from one exact kNN join at the largest k."""
    train, test = _split(labelled(spark, folder))
    near = nb.knn_join(test, train, FEATURES, max(KNN_KS), query_id="id", ref_id="id", ref_cols=["efficient"])
    votes = nb.vote(near, "qid", "r_efficient", KNN_KS)
    scored = votes.join(test.select(F.col("id").alias("qid"), "efficient"), "qid")
    return scored.groupBy("k").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg((F.col("predicted") != F.col("efficient")).cast("double")).alias("test_error")
    )


def _vote_sql(ks: list[int], pairs: str, keys: str) -> str:
    """SQL of the neighbour vote over ranked pairs (rk, y) for each k; an even split takes the nearest one's class."""
    kv = ", ".join(f"({k})" for k in ks)
    return f"""
v AS (SELECT {keys}, k, SUM(y) AS ones, COUNT(*) AS cnt, MAX(CASE WHEN rk = 1 THEN y END) AS first
      FROM {pairs}, (VALUES {kv}) kk(k) WHERE rk <= k GROUP BY {keys}, k),
p AS (SELECT *, CASE WHEN 2 * ones > cnt THEN 1 WHEN 2 * ones < cnt THEN 0 ELSE first END AS pred FROM v)"""


KNN_CLASSIFIER_SQL = f"""
WITH l AS ({_LABELLED_SQL}),
nn AS (SELECT q.id, q.efficient AS actual, t.efficient AS y,
         row_number() OVER (PARTITION BY q.id ORDER BY sqrt({_DIST_SQL}), t.id) AS rk
       FROM l q, l t WHERE q.is_test AND NOT t.is_test QUALIFY rk <= {max(KNN_KS)}),
{_vote_sql(KNN_KS, "nn", "id, actual")}
SELECT k, COUNT(*) AS n_test, AVG(CASE WHEN pred <> actual THEN 1.0 ELSE 0.0 END) AS test_error FROM p GROUP BY k
"""


def linear_threshold_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares on the 0/1 label over training rows, cut at the mean fitted training value."""
    train, test = _split(labelled(spark, folder))
    m = mo.moments(train, FEATURES + ["efficient"])
    fit = mo.ols(m, FEATURES, "efficient")
    score = F.lit(fit.intercept)
    for b, f in zip(fit.coef, FEATURES):
        score = score + F.lit(float(b)) * F.col(f)
    cut = fit.intercept + float(m.mean[:-1] @ fit.coef)  # mean of the fitted training values
    return test.select("id", F.col("efficient").alias("actual"), score.alias("score")).withColumn(
        "predicted", (F.col("score") > F.lit(cut)).cast("int")
    )


def _discriminant(spark: SparkSession, folder: str, kind: str, value_name: str) -> DataFrame:
    train, test = _split(labelled(spark, folder))
    parts = {k[0]: v for k, v in mo.moments_by(train, FEATURES, ["band"]).items()}
    scores = {d.label: ga.log_score(d, FEATURES) for d in ga.fit_gaussian(parts, kind)}
    scored = test.select("id", F.col("band").alias("actual"), *[s.alias(f"_s{c}") for c, s in scores.items()])
    label, best, posterior = ga.pick_class({c: F.col(f"_s{c}") for c in scores})
    value = posterior if value_name == "posterior" else best
    return scored.select("id", "actual", label.alias("predicted"), value.alias(value_name))


def linear_discriminant(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian linear discriminant (pooled covariance) for mpg bands of held-out vehicles."""
    return _discriminant(spark, folder, "lda", "posterior")


def quadratic_discriminant(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian quadratic discriminant (a covariance per band) for mpg bands of held-out vehicles."""
    return _discriminant(spark, folder, "qda", "posterior")


def naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian naive Bayes for mpg bands of held-out vehicles, with the log score of the chosen band."""
    return _discriminant(spark, folder, "nb", "log_score")


GRID_KS = [1, 3, 5, 9, 15, 25]
FOLDS = 5


def _with_folds(df: DataFrame) -> DataFrame:
    return df.withColumn("fold", (F.col("id") % FOLDS).cast("int")).withColumn("inner", (F.floor(F.col("id") / FOLDS) % FOLDS).cast("int"))


def _best_k(errors: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("cv_error", "k") if keys else Window.orderBy("cv_error", "k")
    return errors.withColumn("is_best", F.row_number().over(w) == 1)


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold cross-validated error of the neighbour rule for each k; the best k marked (ties to smaller k)."""
    rows = _with_folds(labelled(spark, folder))
    near = nb.knn_join(
        rows, rows, FEATURES, max(GRID_KS), query_id="id", ref_id="id", ref_cols=["efficient"], apart=[("fold", "fold")]
    )
    votes = nb.vote(near, "qid", "r_efficient", GRID_KS).join(rows.select(F.col("id").alias("qid"), "efficient"), "qid")
    errors = votes.groupBy("k").agg(F.avg((F.col("predicted") != F.col("efficient")).cast("double")).alias("cv_error"))
    # Six rows, one per k: the ranking window is tiny.
    return _best_k(errors, []).select("k", "cv_error", "is_best")


GRID_SEARCH_SQL = f"""
WITH l AS (SELECT *, id % {FOLDS} AS fold FROM ({_LABELLED_SQL})),
nn AS (SELECT q.id, q.efficient AS actual, t.efficient AS y,
         row_number() OVER (PARTITION BY q.id ORDER BY sqrt({_DIST_SQL}), t.id) AS rk
       FROM l q, l t WHERE q.fold <> t.fold QUALIFY rk <= {max(GRID_KS)}),
{_vote_sql(GRID_KS, "nn", "id, actual")},
e AS (SELECT k, AVG(CASE WHEN pred <> actual THEN 1.0 ELSE 0.0 END) AS cv_error FROM p GROUP BY k)
SELECT k, cv_error, row_number() OVER (ORDER BY cv_error, k) = 1 AS is_best FROM e
"""


def nested_cv(spark: SparkSession, folder: str) -> DataFrame:
    """k chosen by an inner five-fold grid on the rows outside each outer fold, then measured on that fold.

    Every (row, outer fold it is not in) pair is one query of a single kNN join
    whose candidates exclude the outer fold and the row's inner fold; a second
    join classifies each row from the rows outside its own outer fold.
    """
    rows = _with_folds(labelled(spark, folder))
    top = max(GRID_KS)
    queries = rows.select("*", F.explode(F.array(*[F.lit(o) for o in range(FOLDS)])).alias("outer")).where(
        F.col("outer") != F.col("fold")
    ).withColumn("qkey", F.col("id") * FOLDS + F.col("outer"))
    inner_near = nb.knn_join(
        queries, rows, FEATURES, top, query_id="qkey", ref_id="id", ref_cols=["efficient"],
        apart=[("outer", "fold"), ("inner", "inner")],
    )
    inner_votes = nb.vote(inner_near, "qid", "r_efficient", GRID_KS).join(
        queries.select(F.col("qkey").alias("qid"), "outer", "efficient"), "qid"
    )
    inner_err = inner_votes.groupBy("outer", "k").agg(F.avg((F.col("predicted") != F.col("efficient")).cast("double")).alias("cv_error"))
    chosen = _best_k(inner_err, ["outer"]).where("is_best").select("outer", F.col("k").alias("chosen_k"))
    outer_near = nb.knn_join(
        rows, rows, FEATURES, top, query_id="id", ref_id="id", ref_cols=["efficient"], apart=[("fold", "fold")]
    )
    outer_votes = nb.vote(outer_near, "qid", "r_efficient", GRID_KS).join(
        rows.select(F.col("id").alias("qid"), F.col("fold").alias("outer"), "efficient"), "qid"
    )
    picked = outer_votes.join(F.broadcast(chosen), "outer").where(F.col("k") == F.col("chosen_k"))
    return picked.groupBy(F.col("outer").alias("outer_fold"), "chosen_k").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("predicted") != F.col("efficient")).cast("double")).alias("outer_error")
    )


NESTED_CV_SQL = f"""
WITH l AS (SELECT *, id % {FOLDS} AS fold, (id // {FOLDS}) % {FOLDS} AS inner FROM ({_LABELLED_SQL})),
o AS (SELECT * FROM range(0, {FOLDS}) r(ofold)),
qi AS (SELECT l.*, o.ofold FROM l, o WHERE l.fold <> o.ofold),
nni AS (SELECT q.id, q.ofold, q.efficient AS actual, t.efficient AS y,
          row_number() OVER (PARTITION BY q.id, q.ofold ORDER BY sqrt({_DIST_SQL}), t.id) AS rk
        FROM qi q, l t WHERE t.fold <> q.ofold AND t.inner <> q.inner QUALIFY rk <= {max(GRID_KS)}),
{_vote_sql(GRID_KS, "nni", "id, ofold, actual")},
ie AS (SELECT ofold, k, AVG(CASE WHEN pred <> actual THEN 1.0 ELSE 0.0 END) AS e FROM p GROUP BY ofold, k),
ch AS (SELECT ofold, k AS chosen_k FROM ie QUALIFY row_number() OVER (PARTITION BY ofold ORDER BY e, k) = 1),
nno AS (SELECT q.id, q.fold AS ofold, q.efficient AS actual, t.efficient AS y,
          row_number() OVER (PARTITION BY q.id ORDER BY sqrt({_DIST_SQL}), t.id) AS rk
        FROM l q, l t WHERE q.fold <> t.fold QUALIFY rk <= {max(GRID_KS)}),
vo AS (SELECT n.id, n.ofold, n.actual, ch.chosen_k, SUM(y) AS ones, COUNT(*) AS cnt, MAX(CASE WHEN rk = 1 THEN y END) AS first
       FROM nno n JOIN ch USING (ofold) WHERE rk <= ch.chosen_k GROUP BY n.id, n.ofold, n.actual, ch.chosen_k),
po AS (SELECT *, CASE WHEN 2 * ones > cnt THEN 1 WHEN 2 * ones < cnt THEN 0 ELSE first END AS pred FROM vo)
SELECT ofold AS outer_fold, chosen_k, COUNT(*) AS n, AVG(CASE WHEN pred <> actual THEN 1.0 ELSE 0.0 END) AS outer_error
FROM po GROUP BY ofold, chosen_k
"""

LOGISTIC_L2 = 1.0


def _weighted_logistic(train: DataFrame):
    counts = {r["efficient"]: r["n"] for r in train.groupBy("efficient").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    weight = F.when(F.col("efficient") == 1, F.lit(n / (2.0 * counts.get(1, 1)))).otherwise(F.lit(n / (2.0 * counts.get(0, 1))))
    fit = fit_logistic(train.withColumn("_cw", weight), FEATURES, "efficient", weight="_cw", l2=LOGISTIC_L2)[()]
    return fit


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """L2-penalised, class-weighted logistic regression of efficiency; held-out probabilities and predictions."""
    train, test = _split(labelled(spark, folder))
    fit = _weighted_logistic(train)
    return test.select("id", F.col("efficient").alias("actual"), fit.probability().alias("prob")).withColumn(
        "predicted", (F.col("prob") >= 0.5).cast("int")
    )


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the weighted, penalised efficiency model with standard errors, z values and p-values."""
    train, _ = _split(labelled(spark, folder))
    fit = _weighted_logistic(train)
    se = fit.std_errors()
    rows = [
        (term, float(b), float(s), float(b / s), normal_two_sided(b / s))
        for term, b, s in zip(["intercept"] + FEATURES, fit.beta, se)
    ]
    return small_frame(spark, rows, "term string, estimate double, std_error double, z double, p_value double")


PAIRS = [(0, 1), (0, 2), (1, 2)]


def one_vs_one(spark: SparkSession, folder: str) -> DataFrame:
    """Band classifier from one logistic model per pair of bands, all fitted together, predicting by vote."""
    train, test = _split(labelled(spark, folder))
    pair_rows = train.select(
        "*", F.explode(F.array(*[F.struct(F.lit(i).alias("pair"), F.lit(a).alias("lo"), F.lit(b).alias("hi")) for i, (a, b) in enumerate(PAIRS)])).alias("_p")
    ).where(F.col("band").isin(F.col("_p.lo"), F.col("_p.hi")))
    pair_rows = pair_rows.select("*", F.col("_p.pair").alias("pair"), (F.col("band") == F.col("_p.hi")).cast("int").alias("_upper"))
    fits = fit_logistic(pair_rows, FEATURES, "_upper", keys=["pair"])
    votes = {b: F.lit(0) for b in BANDS}
    probs = {b: F.lit(0.0) for b in BANDS}
    scored = test.select("id", "band", *[fits[(i,)].probability().alias(f"_p{i}") for i in range(len(PAIRS))])
    for i, (a, b) in enumerate(PAIRS):
        p_hi = F.col(f"_p{i}")
        votes[b] = votes[b] + (p_hi >= 0.5).cast("int")
        votes[a] = votes[a] + (p_hi < 0.5).cast("int")
        probs[b] = probs[b] + p_hi
        probs[a] = probs[a] + (F.lit(1.0) - p_hi)
    # Most votes, then the higher summed probability, then the smaller band.
    best = F.greatest(*[F.struct(votes[b].alias("v"), probs[b].alias("s"), F.lit(-b).alias("nb"), F.lit(b).alias("band")) for b in BANDS])
    return scored.select("id", F.col("band").alias("actual"), best.alias("_best")).select(
        "id", "actual", F.col("_best.band").alias("predicted"), F.col("_best.v").alias("votes")
    )


def _assembled(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


TREE_DEPTH = 4


def _fit_tree(train: DataFrame) -> tr.Node:
    model = DecisionTreeClassifier(labelCol="efficient", maxDepth=TREE_DEPTH, impurity="gini", seed=42).fit(_assembled(train))
    return tr.read_trees(model.toDebugString)[0]


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """A Gini tree of depth at most four; held-out predictions with the leaf each row reaches."""
    train, test = _split(labelled(spark, folder))
    tree = _fit_tree(train)
    return test.select(
        "id",
        F.col("efficient").alias("actual"),
        tr.tree_column(tree, FEATURES).cast("int").alias("predicted"),
        tr.tree_column(tree, FEATURES, "leaf").cast("int").alias("leaf"),
    )


def decision_tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rules of the depth-four efficiency tree as text, one row per leaf."""
    train, _ = _split(labelled(spark, folder))
    rules = tr.leaf_rules(_fit_tree(train), FEATURES)
    return small_frame(spark, [(leaf, rule, int(pred)) for leaf, rule, pred in rules], "leaf int, rule string, predicted int")


BAGS = 50
BAG_DEPTH = 8


def _bag_weight(b: int) -> Column:
    return poisson1(uniform(f"bag{b}", "id"))


def _parallel(fn, items, workers: int = 8):
    """Run independent Spark fits from driver threads; Spark schedules their jobs side by side."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))


def bagged_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Majority vote of 50 bootstrap trees with a true out-of-bag error, beside the first tree alone.

    Bootstrap counts are Poisson(1) draws from a hash of (replicate, id), so a
    row's count in every replicate is known without storing samples; a tree is
    fitted on its rows with count > 0, weighted by the count, and a row is
    out of bag for it when its count is 0.
    """
    train, test = _split(labelled(spark, folder))
    base = _assembled(train).select("id", "efficient", "features").persist()

    def fit(b):
        sample = base.withColumn("_w", _bag_weight(b).cast("double")).where(F.col("_w") > 0)
        model = DecisionTreeClassifier(labelCol="efficient", weightCol="_w", maxDepth=BAG_DEPTH, seed=b).fit(sample)
        return tr.read_trees(model.toDebugString)[0]

    trees = _parallel(fit, range(BAGS))
    base.unpersist()
    votes = tr.forest_votes(trees, FEATURES)
    # Bootstrap count of the row in every replicate, recomputed from the same hash draws as the fits.
    counts = F.transform(F.sequence(F.lit(0), F.lit(BAGS - 1)), lambda b: poisson1(uniform(F.concat(F.lit("bag"), b.cast("string")), "id")))
    scored = train.select("efficient", votes.alias("_v"), counts.alias("_w"))
    oob = scored.select(
        "efficient",
        F.aggregate(F.zip_with("_v", "_w", lambda v, w: F.when(w == 0, v).otherwise(F.lit(0.0))), F.lit(0.0), lambda a, x: a + x).alias("_ones"),
        F.size(F.filter("_w", lambda w: w == 0)).alias("_trees"),
    ).where(F.col("_trees") > 0)
    oob_error = oob.agg(
        F.avg(((F.lit(2.0) * F.col("_ones") >= F.col("_trees")).cast("int") != F.col("efficient")).cast("double"))
    ).collect()[0][0]
    held = test.select("id", "efficient", votes.alias("_v"))
    return held.select(
        "id",
        F.col("efficient").alias("actual"),
        (F.lit(2.0) * F.aggregate("_v", F.lit(0.0), lambda a, x: a + x) >= F.lit(float(BAGS))).cast("int").alias("predicted"),
        F.get("_v", 0).cast("int").alias("single_tree"),
        F.lit(oob_error).alias("oob_error"),
    )


FOREST_TREES = 100


def _fit_forest(train: DataFrame):
    return RandomForestClassifier(
        labelCol="efficient", numTrees=FOREST_TREES, featureSubsetStrategy="2", seed=42
    ).fit(_assembled(train))


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """A 100-tree forest trying two features per split; prob is the share of trees voting efficient."""
    train, test = _split(labelled(spark, folder))
    trees = tr.read_trees(_fit_forest(train).toDebugString)
    votes = test.select("id", "efficient", tr.forest_votes(trees, FEATURES).alias("_v"))
    share = F.aggregate("_v", F.lit(0.0), lambda a, x: a + x) / F.lit(float(len(trees)))
    return votes.select("id", F.col("efficient").alias("actual"), share.alias("prob")).withColumn(
        "predicted", (F.col("prob") >= 0.5).cast("int")
    )


def forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity-based importance of each feature in the efficiency forest (non-negative, summing to 1)."""
    train, _ = _split(labelled(spark, folder))
    imp = _fit_forest(train).featureImportances.toArray()
    return small_frame(spark, [(f, float(v)) for f, v in zip(FEATURES, imp)], "feature string, importance double")


SVM_COST = 1.0


def _standardized(df: DataFrame, train: DataFrame) -> tuple[DataFrame, list[str]]:
    m = mo.moments(train, FEATURES)
    sd = m.sd(ddof=1)
    names = [f"z_{f}" for f in FEATURES]
    out = df.select("*", *[((F.col(f) - F.lit(float(m.mean[i]))) / F.lit(float(sd[i]))).alias(z) for i, (f, z) in enumerate(zip(FEATURES, names))])
    return out, names


def _svm_fit(train: DataFrame, cols: list[str]):
    """Hinge loss with cost C: LinearSVC's regParam is 1 / (C n) for the same minimiser."""
    n = train.count()
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(train)
    return LinearSVC(labelCol="efficient", regParam=1.0 / (SVM_COST * n), standardization=False, maxIter=100, tol=1e-6).fit(data)


def _decision(model, cols: list[str]) -> Column:
    coef = model.coefficients.toArray()
    return sum((F.lit(float(w)) * F.col(c) for w, c in zip(coef, cols)), F.lit(float(model.intercept)))


def linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Linear hinge-loss classifier (C = 1) on standardized features; training rows on or inside the margin flagged."""
    rows = labelled(spark, folder)
    train, _ = _split(rows)
    rows, cols = _standardized(rows, train)
    model = _svm_fit(rows.where(~F.col("is_test")), cols)
    score = _decision(model, cols)
    return rows.select(
        "id",
        F.when(F.col("is_test"), "test").otherwise("train").alias("part"),
        F.col("efficient").alias("actual"),
        score.alias("score"),
    ).select(
        "id", "part", "actual", "score", (F.col("score") > 0).cast("int").alias("predicted"),
        F.when(F.col("part") == "train", F.abs("score") <= 1).alias("in_margin"),
    )


RBF_GAMMA = 0.5
RBF_FEATURES = 100


def kernel_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Radial-kernel SVM (gamma 0.5, C = 1) through random Fourier features of the standardized inputs.

    cos(w . z + b) with w ~ N(0, 2 gamma I) and b ~ U(0, 2 pi), scaled by
    sqrt(2 / D), has inner products that approximate exp(-gamma |z - z'|^2);
    a linear hinge-loss fit on those D columns approximates the kernel machine.
    The random directions are a fixed-seed parameter of the model, not data.
    """
    rows = labelled(spark, folder)
    train, _ = _split(rows)
    rows, cols = _standardized(rows, train)
    rng = np.random.default_rng(42)
    w = rng.normal(0.0, math.sqrt(2 * RBF_GAMMA), size=(RBF_FEATURES, len(cols)))
    b = rng.uniform(0.0, 2 * math.pi, size=RBF_FEATURES)
    scale = math.sqrt(2.0 / RBF_FEATURES)
    feats = [
        (F.lit(scale) * F.cos(sum((F.lit(float(w[j, i])) * F.col(c) for i, c in enumerate(cols)), F.lit(float(b[j]))))).alias(f"_rff{j}")
        for j in range(RBF_FEATURES)
    ]
    mapped = rows.select("id", "efficient", "is_test", *feats)
    names = [f"_rff{j}" for j in range(RBF_FEATURES)]
    model = _svm_fit(mapped.where(~F.col("is_test")), names)
    return mapped.where(F.col("is_test")).select("id", F.col("efficient").alias("actual"), _decision(model, names).alias("score")).withColumn(
        "predicted", (F.col("score") > 0).cast("int")
    )


HIDDEN_WIDTHS = [1, 2, 5, 10]
# A fixed, modest number of quasi-Newton steps acts as early stopping for the wider networks.
NET_ITERATIONS = 50


def neural_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """One-hidden-layer networks of several widths: training and test cross-entropy and test accuracy."""
    rows = labelled(spark, folder)
    train, _ = _split(rows)
    rows, cols = _standardized(rows, train)
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(rows).select("efficient", "is_test", "features").persist()

    def fit(h):
        model = MultilayerPerceptronClassifier(labelCol="efficient", layers=[len(cols), h, 2], maxIter=NET_ITERATIONS, seed=42, tol=1e-6).fit(
            data.where(~F.col("is_test"))
        )
        p = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-15)), F.lit(1 - 1e-15))
        ce = -(F.col("efficient") * F.log(p) + (F.lit(1) - F.col("efficient")) * F.log(F.lit(1.0) - p))
        scored = model.transform(data).select("is_test", ce.alias("ce"), ((p >= 0.5).cast("int") == F.col("efficient")).cast("double").alias("hit"))
        out = {r["is_test"]: r for r in scored.groupBy("is_test").agg(F.avg("ce").alias("ce"), F.avg("hit").alias("acc")).collect()}
        return (h, out[False]["ce"], out[True]["ce"], out[True]["acc"])

    result = _parallel(fit, HIDDEN_WIDTHS, workers=len(HIDDEN_WIDTHS))
    data.unpersist()
    return small_frame(spark, result, "hidden int, train_ce double, test_ce double, test_accuracy double")


REPEATS = 2
COMPARE_MODELS = ["logistic", "lda", "qda", "naive_bayes", "knn5", "tree", "forest"]


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated five-fold comparison of seven classifiers: mean and standard deviation of the ten fold errors.

    fold = floor(5 u) with u the hash draw of (42-r, id). Discriminants come
    from one grouped moments pass, the logistic models from one batched Newton
    fit over all (repeat, fold) pairs, and the five-neighbour rule from one kNN
    join with a fold-aware candidate filter. Trees and forests are fitted per
    fold from driver threads.
    """
    base = labelled(spark, folder)
    reps = base.select("*", F.explode(F.array(*[F.lit(r) for r in range(REPEATS)])).alias("rep"))
    rows = reps.withColumn("fold", F.floor(F.lit(5.0) * uniform(F.concat(F.lit("42-"), F.col("rep").cast("string")), "id")).cast("int"))
    models = [(r, f) for r in range(REPEATS) for f in range(FOLDS)]
    which = [(F.col("rep") == r) & (F.col("fold") == f) for r, f in models]
    preds = []

    # Gaussian models: moments per (repeat, fold, class), combined over the other folds.
    parts = mo.moments_by(rows, FEATURES, ["rep", "fold", "efficient"])
    for kind, name in (("lda", "lda"), ("qda", "qda"), ("nb", "naive_bayes")):
        label = None
        for (r, f), cond in zip(models, which):
            per_class = {c: mo.combine([parts[(r, g, c)] for g in range(FOLDS) if g != f and (r, g, c) in parts]) for c in (0, 1)}
            dens = ga.fit_gaussian(per_class, kind)
            s = {d.label: ga.log_score(d, FEATURES) for d in dens}
            lab, _, _ = ga.pick_class(s)
            label = F.when(cond, lab) if label is None else label.when(cond, lab)
        preds.append(rows.select("rep", "fold", "efficient", F.lit(name).alias("model"), label.alias("predicted")))

    # Logistic: each row trains the models of the four folds it is not in.
    train_rows = rows.select("*", F.explode(F.array(*[F.lit(g) for g in range(FOLDS)])).alias("model_fold")).where(
        F.col("model_fold") != F.col("fold")
    )
    fits = fit_logistic(train_rows, FEATURES, "efficient", keys=["rep", "model_fold"], l2=LOGISTIC_L2)
    prob = None
    for (r, f), cond in zip(models, which):
        p = fits[(r, f)].probability()
        prob = F.when(cond, p) if prob is None else prob.when(cond, p)
    preds.append(rows.select("rep", "fold", "efficient", F.lit("logistic").alias("model"), (prob >= 0.5).cast("int").alias("predicted")))

    # Five nearest neighbours from the other folds of the same repeat.
    fold_cols = [F.floor(F.lit(5.0) * uniform(f"42-{r}", "id")).cast("int").alias(f"f{r}") for r in range(REPEATS)]
    refs = base.select("id", "efficient", *FEATURES, *fold_cols)
    # A query has its fold under its own repeat only; -1 is no row's fold.
    own_folds = [F.when(F.col("rep") == r, F.col("fold")).otherwise(-1).alias(f"f{r}") for r in range(REPEATS)]
    queries = rows.select("*", (F.col("id") * REPEATS + F.col("rep")).alias("qkey"), *own_folds)
    near = nb.knn_join(
        queries, refs, FEATURES, 5, query_id="qkey", ref_id="id", ref_cols=["efficient"], apart=[(f"f{r}", f"f{r}") for r in range(REPEATS)]
    )
    knn = nb.vote(near, "qid", "r_efficient", [5]).join(queries.select(F.col("qkey").alias("qid"), "rep", "fold", "efficient"), "qid")
    preds.append(knn.select("rep", "fold", "efficient", F.lit("knn5").alias("model"), "predicted"))

    # Trees and forests: one MLlib fit per (repeat, fold), run side by side.
    data = _assembled(rows).select("rep", "fold", "efficient", "features", *FEATURES).persist()

    def fit_pair(model_fold):
        (r, f), kind = model_fold
        part = data.where((F.col("rep") == r) & (F.col("fold") != f))
        if kind == "tree":
            m = DecisionTreeClassifier(labelCol="efficient", maxDepth=TREE_DEPTH, seed=42).fit(part)
        else:
            m = RandomForestClassifier(labelCol="efficient", numTrees=FOREST_TREES, featureSubsetStrategy="2", seed=42).fit(part)
        return (r, f, kind, m)

    fitted = _parallel(fit_pair, [(rf, kind) for kind in ("tree", "forest") for rf in models])
    for r, f, kind, m in fitted:
        held = data.where((F.col("rep") == r) & (F.col("fold") == f))
        preds.append(m.transform(held).select("rep", "fold", "efficient", F.lit(kind).alias("model"), F.col("prediction").cast("int").alias("predicted")))

    allp = preds[0]
    for p in preds[1:]:
        allp = allp.unionByName(p)
    fold_err = allp.groupBy("model", "rep", "fold").agg(F.avg((F.col("predicted") != F.col("efficient")).cast("double")).alias("err"))
    out = fold_err.groupBy("model").agg(F.avg("err").alias("mean_error"), F.stddev_samp("err").alias("sd_error")).collect()
    data.unpersist()
    return small_frame(spark, [(r["model"], r["mean_error"], r["sd_error"]) for r in out], "model string, mean_error double, sd_error double")

"""Vehicle data jobs over ``vehicles``: cleaning, descriptive statistics, tests, features and imputation.

``clean_vehicles`` gives the clean vehicles that the model jobs use: padded
text trimmed, NaN turned into null and incomplete rows dropped.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.operators import neighbours as nb
from sparkfold.operators import stats as st
from sparkfold.operators.moments import moments, ols
from sparkfold.session import fresh_folder
from sparkfold.tables import read_table

MEASURES = ["mpg", "horsepower", "weight", "displacement", "acceleration"]
VEHICLE_COLUMNS = [
    "id", "acceleration", "cylinders", "displacement", "horsepower", "manufacturer", "model", "model_year", "mpg", "origin", "weight",
]


def strip_blanks(c):
    """Remove leading and trailing whitespace of any kind (not only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN in every floating column by null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def clean_vehicles(vehicles: DataFrame) -> DataFrame:
    """Trimmed text, NaN as null, complete rows only."""
    trimmed = vehicles.withColumn("manufacturer", strip_blanks(F.col("manufacturer"))).withColumn(
        "model", strip_blanks(F.col("model"))
    )
    return nan_to_null(trimmed).dropna(how="any")


def read_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_vehicles(read_table(spark, folder, "vehicles"))


def vehicle_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The clean vehicles; the number of dropped rows is written beside them as a report."""
    raw = read_table(spark, folder, "vehicles")
    clean = clean_vehicles(raw)
    root = fresh_folder(spark, "vehicle-clean")
    clean.write.mode("overwrite").parquet(f"{root}/rows")
    stored = spark.read.parquet(f"{root}/rows")
    report = raw.agg(F.count(F.lit(1)).alias("n_in")).select(
        "n_in", stored.agg(F.count(F.lit(1))).scalar().alias("n_kept")
    ).withColumn("n_dropped", F.col("n_in") - F.col("n_kept"))
    report.write.mode("overwrite").parquet(f"{root}/report")
    return stored.select(*VEHICLE_COLUMNS)


_CLEAN_SQL = """
SELECT * FROM (
  SELECT id, CASE WHEN (CAST(acceleration AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE acceleration END AS acceleration, cylinders,
    CASE WHEN (CAST(displacement AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE displacement END AS displacement,
    CASE WHEN (CAST(horsepower AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE horsepower END AS horsepower,
    regexp_replace(manufacturer, '^\\s+|\\s+$', '', 'g') AS manufacturer, regexp_replace(model, '^\\s+|\\s+$', '', 'g') AS model,
    model_year, CASE WHEN (CAST(mpg AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE mpg END AS mpg, origin,
    CASE WHEN (CAST(weight AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE weight END AS weight
  FROM vehicles)
WHERE id IS NOT NULL AND acceleration IS NOT NULL AND cylinders IS NOT NULL AND displacement IS NOT NULL
  AND horsepower IS NOT NULL AND manufacturer IS NOT NULL AND model IS NOT NULL AND model_year IS NOT NULL
  AND mpg IS NOT NULL AND origin IS NOT NULL AND weight IS NOT NULL
"""
VEHICLE_CLEAN_SQL = _CLEAN_SQL


def _long_measures(vehicles: DataFrame, keys: list[str]) -> DataFrame:
    return nan_to_null(vehicles.select(*keys, *MEASURES)).unpivot(keys, MEASURES, "measure", "value")


def describe_by(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max, range, mean, median, sample deviation and variance of each measure per origin."""
    long = _long_measures(read_table(spark, folder, "vehicles"), ["origin"]).where(F.col("value").isNotNull())
    basic = long.groupBy("origin", "measure").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.var_samp("value").alias("variance"),
    )
    med = st.exact_quantiles(long, ["origin", "measure"], "value", [0.5], ["median"]).drop("n")
    both = basic.join(med, ["origin", "measure"], "left")
    return both.select(
        "origin", "measure", "n", "min", "max", (F.col("max") - F.col("min")).alias("range"), "mean", "median",
        F.when(F.col("n") >= 2, F.col("sd")).alias("sd"), F.when(F.col("n") >= 2, F.col("variance")).alias("variance"),
    )


_LONG_SQL = "SELECT origin, id, measure, CASE WHEN (CAST(value AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE value END AS value FROM (UNPIVOT (SELECT id, origin, mpg, horsepower, weight, displacement, acceleration FROM vehicles) ON mpg, horsepower, weight, displacement, acceleration INTO NAME measure VALUE value)"
DESCRIBE_BY_SQL = f"""
SELECT origin, measure, COUNT(value) AS n, MIN(value) AS min, MAX(value) AS max, MAX(value) - MIN(value) AS range,
  AVG(value) AS mean, median(value) AS median, CASE WHEN COUNT(value) >= 2 THEN stddev_samp(value) END AS sd,
  CASE WHEN COUNT(value) >= 2 THEN var_samp(value) END AS variance
FROM ({_LONG_SQL}) WHERE value IS NOT NULL GROUP BY origin, measure
"""


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count of mpg per cylinder count."""
    rows = nan_to_null(read_table(spark, folder, "vehicles").select("cylinders", "mpg")).where(F.col("mpg").isNotNull())
    q = st.exact_quantiles(rows, ["cylinders"], "mpg", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("cylinders", "n", "q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("_lf"), (F.col("q3") + 1.5 * iqr).alias("_uf"))
    joined = rows.join(fences.select("cylinders", "_lf", "_uf"), "cylinders")
    tails = joined.groupBy("cylinders").agg(
        F.min(F.when(F.col("mpg") >= F.col("_lf"), F.col("mpg"))).alias("lower_whisker"),
        F.max(F.when(F.col("mpg") <= F.col("_uf"), F.col("mpg"))).alias("upper_whisker"),
        F.count_if((F.col("mpg") < F.col("_lf")) | (F.col("mpg") > F.col("_uf"))).alias("n_outliers"),
    )
    return fences.join(tails, "cylinders").select(
        "cylinders", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )


BOX_STATS_SQL = """
WITH r AS (SELECT cylinders, mpg FROM vehicles WHERE mpg IS NOT NULL AND NOT (CAST(mpg AS VARCHAR) IN ('nan', '-nan'))),
q AS (SELECT cylinders, COUNT(*) AS n, quantile_cont(mpg, 0.25) AS q1, quantile_cont(mpg, 0.5) AS median,
        quantile_cont(mpg, 0.75) AS q3 FROM r GROUP BY cylinders)
SELECT q.cylinders, q.n, q.q1, q.median, q.q3,
  MIN(r.mpg) FILTER (WHERE r.mpg >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  MAX(r.mpg) FILTER (WHERE r.mpg <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  COUNT(*) FILTER (WHERE r.mpg < q.q1 - 1.5 * (q.q3 - q.q1) OR r.mpg > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN r USING (cylinders) GROUP BY q.cylinders, q.n, q.q1, q.median, q.q3
"""

PROFILE_BINS = 50


def binned_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-empty displacement bin: n, median displacement and min, mean, max mpg."""
    rows = nan_to_null(read_table(spark, folder, "vehicles").select("displacement", "mpg")).dropna()
    lo = rows.agg(F.min("displacement")).scalar()
    hi = rows.agg(F.max("displacement")).scalar()
    width = (hi - lo) / PROFILE_BINS
    b = F.when(F.col("displacement") >= hi, F.lit(PROFILE_BINS)).otherwise(F.floor((F.col("displacement") - lo) / width) + 1)
    binned = rows.withColumn("bin", b.cast("int"))
    ys = binned.groupBy("bin").agg(F.min("mpg").alias("min_y"), F.avg("mpg").alias("mean_y"), F.max("mpg").alias("max_y"))
    med = st.exact_quantiles(binned, ["bin"], "displacement", [0.5], ["median_x"])
    return med.join(ys, "bin").select("bin", "n", "median_x", "min_y", "mean_y", "max_y")


BINNED_PROFILE_SQL = f"""
WITH r AS (SELECT displacement, mpg FROM vehicles WHERE displacement IS NOT NULL AND mpg IS NOT NULL
           AND NOT (CAST(displacement AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(mpg AS VARCHAR) IN ('nan', '-nan'))),
m AS (SELECT MIN(displacement) AS lo, MAX(displacement) AS hi FROM r),
b AS (SELECT CAST(CASE WHEN displacement >= hi THEN {PROFILE_BINS} ELSE floor((displacement - lo) / ((hi - lo) / {PROFILE_BINS})) + 1 END
        AS INTEGER) AS bin, displacement, mpg FROM r, m)
SELECT bin, COUNT(*) AS n, median(displacement) AS median_x, MIN(mpg) AS min_y, AVG(mpg) AS mean_y, MAX(mpg) AS max_y
FROM b GROUP BY bin
"""


PROFILE_MEASURES = ["mean_y", "min_y", "max_y"]


def binned_profile_covariance(spark: SparkSession, folder: str) -> DataFrame:
    """Variances and covariance of the bins' median displacement and each fuel-economy measure; every bin counts once."""
    bins = binned_profile(spark, folder)
    # The profile has a fixed number of bins at most.
    long = bins.unpivot(["median_x"], PROFILE_MEASURES, "measure", "y")
    return long.groupBy("measure").agg(F.var_samp("median_x").alias("var_x"), F.covar_samp("median_x", "y").alias("covariance"), F.var_samp("y").alias("var_y"))


BINNED_PROFILE_COVARIANCE_SQL = f"""
WITH b AS ({BINNED_PROFILE_SQL}),
m AS (SELECT 'mean_y' AS measure, median_x, mean_y AS y FROM b UNION ALL SELECT 'min_y', median_x, min_y FROM b UNION ALL SELECT 'max_y', median_x, max_y FROM b)
SELECT measure, var_samp(median_x) AS var_x, covar_samp(median_x, y) AS covariance, var_samp(y) AS var_y FROM m GROUP BY measure
"""


def _pairs_frame(spark: SparkSession, names: list[str], matrix: np.ndarray, value: str) -> DataFrame:
    rows = [(a, b, float(matrix[i, j])) for i, a in enumerate(names) for j, b in enumerate(names)]
    return spark.createDataFrame(rows, f"a string, b string, {value} double")


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of measures, ranked against mpg."""
    m = moments(read_clean(spark, folder), MEASURES)
    sd = np.sqrt(np.diag(m.scatter))
    r = m.scatter / np.outer(sd, sd)
    np.fill_diagonal(r, 1.0)
    pairs = _pairs_frame(spark, MEASURES, r, "r")
    mpg_rows = pairs.where((F.col("a") == "mpg") & (F.col("b") != "mpg"))
    ranked = mpg_rows.withColumn("rank_vs_mpg", F.row_number().over(Window.orderBy(F.abs("r").desc(), F.col("b"))).cast("int"))
    return pairs.join(ranked.select("a", "b", "rank_vs_mpg"), ["a", "b"], "left")


_MEASURE_VALUES = ", ".join(f"('{c}')" for c in MEASURES)
CORRELATION_MATRIX_SQL = f"""
WITH c AS ({_CLEAN_SQL}),
l AS (UNPIVOT (SELECT id, mpg, horsepower, weight, displacement, acceleration FROM c)
      ON mpg, horsepower, weight, displacement, acceleration INTO NAME measure VALUE value),
p AS (SELECT x.measure AS a, y.measure AS b, CASE WHEN x.measure = y.measure THEN 1.0 ELSE corr(x.value, y.value) END AS r
      FROM l x JOIN l y USING (id) GROUP BY 1, 2)
SELECT a, b, r, CASE WHEN a = 'mpg' AND b <> 'mpg' THEN
  CAST(row_number() OVER (PARTITION BY (a = 'mpg' AND b <> 'mpg') ORDER BY abs(r) DESC, b) AS INTEGER) END AS rank_vs_mpg
FROM p
"""


def spearman_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman correlation of every ordered pair of measures: Pearson correlation of average ranks."""
    clean = read_clean(spark, folder).select("id", *MEASURES)
    ranked = clean.select("id")
    for c in MEASURES:
        ranked = ranked.join(st.average_ranks(clean, "id", c, f"rank_{c}"), "id")
    names = [f"rank_{c}" for c in MEASURES]
    m = moments(ranked, names)
    sd = np.sqrt(np.diag(m.scatter))
    rho = m.scatter / np.outer(sd, sd)
    np.fill_diagonal(rho, 1.0)
    return _pairs_frame(spark, MEASURES, rho, "rho")


SPEARMAN_MATRIX_SQL = f"""
WITH c AS ({_CLEAN_SQL}),
l AS (UNPIVOT (SELECT id, mpg, horsepower, weight, displacement, acceleration FROM c)
      ON mpg, horsepower, weight, displacement, acceleration INTO NAME measure VALUE value),
k AS (SELECT id, measure, rank() OVER (PARTITION BY measure ORDER BY value)
        + (COUNT(*) OVER (PARTITION BY measure, value) - 1) / 2.0 AS rk FROM l)
SELECT x.measure AS a, y.measure AS b, CASE WHEN x.measure = y.measure THEN 1.0 ELSE corr(x.rk, y.rk) END AS rho
FROM k x JOIN k y USING (id) GROUP BY 1, 2
"""


def welch_t_test(spark: SparkSession, folder: str) -> DataFrame:
    """Welch unequal-variance t test of mean mpg, US against Japan."""
    rows = nan_to_null(read_table(spark, folder, "vehicles").select("origin", "mpg")).where(
        F.col("mpg").isNotNull() & F.col("origin").isin("US", "Japan")
    )
    g = {r["origin"]: r for r in rows.groupBy("origin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("mpg").alias("m"), F.var_samp("mpg").alias("v")
    ).collect()}
    a, b = g["US"], g["Japan"]
    t, df, p = st.welch_test(a["m"], a["v"], a["n"], b["m"], b["v"], b["n"])
    return spark.createDataFrame(
        [(a["n"], b["n"], a["m"], b["m"], t, df, p)],
        "n1 bigint, n2 bigint, mean1 double, mean2 double, t double, df double, p_value double",
    )


def correlation_test(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of weight and mpg with its t statistic, p-value and 95% Fisher interval."""
    rows = nan_to_null(read_table(spark, folder, "vehicles").select("weight", "mpg")).dropna()
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.corr("weight", "mpg").alias("r")).collect()[0]
    res = st.correlation_test(agg["r"], agg["n"])
    return spark.createDataFrame(
        [(agg["n"], agg["r"], res["t"], res["df"], res["p_value"], res["ci_low"], res["ci_high"])],
        "n bigint, r double, t double, df bigint, p_value double, ci_low double, ci_high double",
    )


STANDARDIZED = ["weight", "displacement", "horsepower"]


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of weight, displacement and horsepower with sample standard deviations."""
    rows = nan_to_null(read_table(spark, folder, "vehicles").select("id", *STANDARDIZED))
    stats = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in STANDARDIZED], *[F.stddev_samp(c).alias(f"s_{c}") for c in STANDARDIZED])
    return rows.select(
        "id", *[((F.col(c) - stats.select(f"m_{c}").scalar()) / stats.select(f"s_{c}").scalar()).alias(f"z_{c}") for c in STANDARDIZED]
    )


STANDARDIZE_SQL = """
WITH r AS (SELECT id, CASE WHEN (CAST(weight AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE weight END AS weight,
             CASE WHEN (CAST(displacement AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE displacement END AS displacement,
             CASE WHEN (CAST(horsepower AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE horsepower END AS horsepower FROM vehicles)
SELECT id, (weight - AVG(weight) OVER ()) / stddev_samp(weight) OVER () AS z_weight,
  (displacement - AVG(displacement) OVER ()) / stddev_samp(displacement) OVER () AS z_displacement,
  (horsepower - AVG(horsepower) OVER ()) / stddev_samp(horsepower) OVER () AS z_horsepower
FROM r
"""


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Origin as an alphabetical index and as indicators without the first level, plus powers and a product."""
    clean = read_clean(spark, folder)
    indexer = StringIndexer(inputCol="origin", outputCol="_oi", stringOrderType="alphabetAsc").fit(clean)
    levels = list(indexer.labels)
    indexed = indexer.transform(clean)
    d, w = F.col("displacement"), F.col("weight")
    return indexed.select(
        "id",
        F.col("_oi").cast("int").alias("origin_index"),
        *[(F.col("origin") == lv).cast("int").alias(f"origin_{lv.lower()}") for lv in levels[1:]],
        d.alias("displacement"),
        (d * d).alias("displacement_sq"),
        w.alias("weight"),
        (w * w).alias("weight_sq"),
        (d * w).alias("displacement_weight"),
    )


DESIGN_MATRIX_SQL = f"""
WITH c AS ({_CLEAN_SQL}), o AS (SELECT origin, CAST(row_number() OVER (ORDER BY origin) - 1 AS INTEGER) AS origin_index
                              FROM (SELECT DISTINCT origin FROM c))
SELECT id, origin_index, CAST(origin = 'Japan' AS INTEGER) AS origin_japan, CAST(origin = 'US' AS INTEGER) AS origin_us,
  displacement, displacement * displacement AS displacement_sq, weight, weight * weight AS weight_sq,
  displacement * weight AS displacement_weight
FROM c JOIN o USING (origin)
"""


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Missing horsepower and mpg replaced by their column means, with flags."""
    rows = nan_to_null(read_table(spark, folder, "vehicles").select("id", "horsepower", "mpg"))
    means = rows.agg(F.avg("horsepower").alias("hp"), F.avg("mpg").alias("mpg"))
    return rows.select(
        "id",
        F.coalesce("horsepower", means.select("hp").scalar()).alias("horsepower"),
        F.coalesce("mpg", means.select("mpg").scalar()).alias("mpg"),
        F.col("horsepower").isNull().alias("hp_filled"),
        F.col("mpg").isNull().alias("mpg_filled"),
    )


FILL_MISSING_SQL = """
WITH r AS (SELECT id, CASE WHEN (CAST(horsepower AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE horsepower END AS horsepower,
             CASE WHEN (CAST(mpg AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE mpg END AS mpg FROM vehicles)
SELECT id, COALESCE(horsepower, (SELECT AVG(horsepower) FROM r)) AS horsepower, COALESCE(mpg, (SELECT AVG(mpg) FROM r)) AS mpg,
  horsepower IS NULL AS hp_filled, mpg IS NULL AS mpg_filled FROM r
"""


def string_features(spark: SparkSession, folder: str) -> DataFrame:
    """Name forms of each vehicle: trimmed, lower case, punctuation-free, a slice, length, last letter of the first word."""
    v = read_table(spark, folder, "vehicles")
    name = F.concat_ws(" ", strip_blanks(F.col("manufacturer")), strip_blanks(F.col("model")))
    named = v.select("id", name.alias("name"))
    clean = F.regexp_replace(F.lower("name"), r"[^\p{L}\p{Nd} ]", "")
    first = F.split("name", " ", 2).getItem(0)
    return named.select(
        "id",
        "name",
        F.lower("name").alias("lower"),
        clean.alias("clean"),
        F.substring(clean, 1, 3).alias("prefix"),
        F.length("name").cast("int").alias("length"),
        F.when(F.length(first) > 0, F.substring(first, -1, 1)).alias("last_of_first"),
    )


STRING_FEATURES_SQL = r"""
WITH n AS (SELECT id, concat_ws(' ', regexp_replace(manufacturer, '^\s+|\s+$', '', 'g'), regexp_replace(model, '^\s+|\s+$', '', 'g')) AS name
           FROM vehicles)
SELECT id, name, lower(name) AS lower, regexp_replace(lower(name), '[^\p{L}\p{Nd} ]', '', 'g') AS clean,
  substr(regexp_replace(lower(name), '[^\p{L}\p{Nd} ]', '', 'g'), 1, 3) AS prefix, CAST(length(name) AS INTEGER) AS length,
  CASE WHEN length(string_split(name, ' ')[1]) > 0 THEN right(string_split(name, ' ')[1], 1) END AS last_of_first
FROM n
"""


def three_significant(c):
    """Round half away from zero to three significant digits, exactly for integers with few digits."""
    mag = F.floor(F.log10(F.abs(c)))
    d = F.lit(2) - mag
    up = F.pow(F.lit(10.0), d)
    down = F.pow(F.lit(10.0), -d)
    r = F.when(d >= 0, F.floor(F.abs(c) * up + 0.5) / up).otherwise(F.floor(F.abs(c) / down + 0.5) * down)
    return F.when(c == 0, F.lit(0.0)).when(c.isNotNull(), F.signum(c) * r)


def math_features(spark: SparkSession, folder: str) -> DataFrame:
    """Log of one plus weight, log displacement, ceiling of mpg, Euclidean norm and three significant digits."""
    v = nan_to_null(read_table(spark, folder, "vehicles").select("id", "weight", "displacement", "horsepower", "mpg"))
    return v.select(
        "id",
        F.log1p("weight").alias("log1p_weight"),
        F.when(F.col("displacement") > 0, F.log("displacement")).alias("log_displacement"),
        F.ceil("mpg").cast("long").alias("ceil_mpg"),
        F.sqrt(F.col("weight") ** 2 + F.col("displacement") ** 2 + F.col("horsepower") ** 2).alias("norm"),
        three_significant(F.col("weight")).alias("weight_3sig"),
    )


MATH_FEATURES_SQL = """
WITH v AS (SELECT id, CASE WHEN (CAST(weight AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE weight END AS w,
             CASE WHEN (CAST(displacement AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE displacement END AS d,
             CASE WHEN (CAST(horsepower AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE horsepower END AS h, CASE WHEN (CAST(mpg AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE mpg END AS m
           FROM vehicles)
SELECT id, ln(1 + w) AS log1p_weight, CASE WHEN d > 0 THEN ln(d) END AS log_displacement, CAST(ceil(m) AS BIGINT) AS ceil_mpg,
  sqrt(w * w + d * d + h * h) AS norm,
  CASE WHEN w = 0 THEN 0.0 WHEN w IS NOT NULL THEN
    sign(w) * CASE WHEN 2 - floor(log10(abs(w))) >= 0 THEN floor(abs(w) * pow(10, 2 - floor(log10(abs(w)))) + 0.5) / pow(10, 2 - floor(log10(abs(w))))
              ELSE floor(abs(w) / pow(10, floor(log10(abs(w))) - 2) + 0.5) * pow(10, floor(log10(abs(w))) - 2) END END AS weight_3sig
FROM v
"""

MELT_MEASURES = ["acceleration", "displacement", "horsepower", "mpg", "weight"]


def melt(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle measures from wide to long: one row per vehicle and measure, nulls kept."""
    v = nan_to_null(read_table(spark, folder, "vehicles").select("id", *MELT_MEASURES))
    return v.unpivot(["id"], MELT_MEASURES, "measure", "value")


MELT_SQL = """
SELECT id, measure, CASE WHEN (CAST(value AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE value END AS value FROM (
  SELECT id, 'acceleration' AS measure, acceleration AS value FROM vehicles
  UNION ALL SELECT id, 'displacement' AS measure, displacement AS value FROM vehicles
  UNION ALL SELECT id, 'horsepower' AS measure, horsepower AS value FROM vehicles
  UNION ALL SELECT id, 'mpg' AS measure, mpg AS value FROM vehicles
  UNION ALL SELECT id, 'weight' AS measure, weight AS value FROM vehicles)
"""


def impute_by_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Missing mpg filled from a least-squares fit on weight and horsepower over complete rows."""
    v = nan_to_null(read_table(spark, folder, "vehicles").select("id", "mpg", "weight", "horsepower"))
    fit = ols(moments(v.dropna(), ["weight", "horsepower", "mpg"]), ["weight", "horsepower"], "mpg")
    pred = F.lit(fit.intercept) + F.lit(float(fit.coef[0])) * F.col("weight") + F.lit(float(fit.coef[1])) * F.col("horsepower")
    return v.select(
        "id", F.coalesce(F.col("mpg"), pred).alias("mpg"), (F.col("mpg").isNull() & pred.isNotNull()).alias("imputed")
    )


IMPUTE_BY_REGRESSION_SQL = """
WITH v AS (SELECT id, CASE WHEN (CAST(mpg AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE mpg END AS y, CASE WHEN (CAST(weight AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE weight END AS w,
             CASE WHEN (CAST(horsepower AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE horsepower END AS h FROM vehicles),
c AS (SELECT * FROM v WHERE y IS NOT NULL AND w IS NOT NULL AND h IS NOT NULL),
s AS (SELECT covar_pop(w, w) AS sww, covar_pop(h, h) AS shh, covar_pop(w, h) AS swh, covar_pop(w, y) AS swy,
        covar_pop(h, y) AS shy, AVG(w) AS mw, AVG(h) AS mh, AVG(y) AS my FROM c),
b AS (SELECT (swy * shh - shy * swh) / (sww * shh - swh * swh) AS bw, (shy * sww - swy * swh) / (sww * shh - swh * swh) AS bh, * FROM s)
SELECT id, COALESCE(y, my - bw * mw - bh * mh + bw * w + bh * h) AS mpg,
  (y IS NULL AND w IS NOT NULL AND h IS NOT NULL) AS imputed FROM v, b
"""

KNN_FILL_K = 5


def knn_space(df: DataFrame) -> DataFrame:
    """The neighbour space of the imputation and regression jobs: weight / 1000 and displacement / 100."""
    return df.withColumn("_f1", F.col("weight") / 1000.0).withColumn("_f2", F.col("displacement") / 100.0)


def impute_by_knn(spark: SparkSession, folder: str) -> DataFrame:
    """Missing mpg filled with the mean mpg of the five nearest complete vehicles."""
    v = knn_space(nan_to_null(read_table(spark, folder, "vehicles").select("id", "mpg", "weight", "displacement")))
    complete = v.where(F.col("mpg").isNotNull() & F.col("_f1").isNotNull() & F.col("_f2").isNotNull())
    wanted = v.where(F.col("mpg").isNull() & F.col("_f1").isNotNull() & F.col("_f2").isNotNull())
    near = nb.knn_join(wanted, complete, ["_f1", "_f2"], KNN_FILL_K, query_id="id", ref_id="id", ref_cols=["mpg"])
    filled = near.groupBy(F.col("qid").alias("id")).agg(F.avg("r_mpg").alias("_fill"))
    out = v.join(filled, "id", "left")
    return out.select("id", F.coalesce("mpg", "_fill").alias("mpg"), (F.col("mpg").isNull() & F.col("_fill").isNotNull()).alias("imputed"))


IMPUTE_BY_KNN_SQL = f"""
WITH v AS (SELECT id, CASE WHEN (CAST(mpg AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE mpg END AS y, weight / 1000.0 AS a, displacement / 100.0 AS b FROM vehicles
           WHERE TRUE),
v2 AS (SELECT id, y, CASE WHEN (CAST(a AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE a END AS a, CASE WHEN (CAST(b AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE b END AS b FROM v),
c AS (SELECT * FROM v2 WHERE y IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL),
q AS (SELECT * FROM v2 WHERE y IS NULL AND a IS NOT NULL AND b IS NOT NULL),
nn AS (SELECT q.id, c.y FROM q, c QUALIFY row_number() OVER (PARTITION BY q.id ORDER BY sqrt((q.a - c.a) ** 2 + (q.b - c.b) ** 2), c.id) <= {KNN_FILL_K}),
f AS (SELECT id, AVG(y) AS fill FROM nn GROUP BY id)
SELECT v2.id, COALESCE(v2.y, f.fill) AS mpg, (v2.y IS NULL AND f.fill IS NOT NULL) AS imputed FROM v2 LEFT JOIN f USING (id)
"""

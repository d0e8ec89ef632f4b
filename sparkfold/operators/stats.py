"""Exact order statistics and summary tests at scale.

Quantiles are exact: values are numbered within their group by a distributed
range sort (``number_rows``), and only the one or two rows at each needed
position are picked out and interpolated. No group is gathered into one task
and no value list is collected. Average ranks for rank correlation come from
running counts over distinct values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.functions.distributions import t_two_sided
from sparkfold.operators.ordering import number_rows, running_sums


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str]) -> DataFrame:
    """Per group: n and the quantile at each p, by linear interpolation at position (n - 1) p from 0.

    Null values are skipped. ``names`` names the output quantile columns.
    """
    vals = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    numbered = number_rows(vals, ["_v"], within=keys, name="_pos")
    counts = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    wanted = []
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(p)
        lo = F.floor(h)
        wanted.append(
            F.struct(
                F.lit(i).alias("_q"), (lo + 1).cast("long").alias("_lo"), (F.ceil(h) + 1).cast("long").alias("_hi"),
                (h - lo).alias("_frac"),
            )
        )
    targets = counts.select(*keys, "n", F.inline(F.array(*wanted)))
    # Only rows standing at a wanted position are joined: at most two per quantile and group.
    at = targets.select(*keys, "_q", F.col("_lo").alias("_pos"), F.lit("lo").alias("_side")).unionByName(
        targets.select(*keys, "_q", F.col("_hi").alias("_pos"), F.lit("hi").alias("_side"))
    )
    picked = numbered.join(at, [*keys, "_pos"])
    sides = picked.groupBy(*keys, "_q").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_vlo"), F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_vhi")
    )
    q = sides.join(targets.select(*keys, "n", "_q", "_frac"), [*keys, "_q"]).select(
        *keys, "n", "_q", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("_val")
    )
    wide = q.groupBy(*keys, "n").agg(*[F.max(F.when(F.col("_q") == i, F.col("_val"))).alias(nm) for i, nm in enumerate(names)])
    return wide


def average_ranks(df: DataFrame, id_col: str, value: str, out: str) -> DataFrame:
    """(id, rank) with ties sharing the mean of their ranks (1-based)."""
    counts = df.groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_sums(counts, ["_v"], ["_c"])
    ranks = cum.select("_v", (F.col("_c_before") + (F.col("_c") + 1) / 2.0).alias(out))
    return df.select(id_col, F.col(value).alias("_v")).join(ranks, "_v").select(id_col, out)


def welch_test(m1: float, v1: float, n1: int, m2: float, v2: float, n2: int) -> tuple[float, float, float]:
    """t statistic, Welch-Satterthwaite degrees of freedom and two-sided p-value."""
    a, b = v1 / n1, v2 / n2
    t = (m1 - m2) / math.sqrt(a + b)
    df = (a + b) ** 2 / (a * a / (n1 - 1) + b * b / (n2 - 1))
    return t, df, t_two_sided(t, df)


def correlation_test(r: float, n: int, z: float = 1.959964) -> dict:
    """t statistic, p-value and Fisher interval of a Pearson correlation."""
    t = r * math.sqrt((n - 2) / (1 - r * r)) if abs(r) < 1 else math.copysign(math.inf, r)
    half = z / math.sqrt(n - 3)
    fz = math.atanh(r) if abs(r) < 1 else math.copysign(math.inf, r)
    return {
        "t": t,
        "df": n - 2,
        "p_value": t_two_sided(t, n - 2) if math.isfinite(t) else 0.0,
        "ci_low": math.tanh(fz - half),
        "ci_high": math.tanh(fz + half),
    }

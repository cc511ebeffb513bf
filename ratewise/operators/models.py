"""Small statistical models fitted with grouped aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ar1_forecast(monthly: DataFrame, key: str, date: str, value: str, fallback_window: int = 12) -> DataFrame:
    """One-step forecast of a monthly series with a first-order autoregression.

    ``monthly`` holds at most one row per ``(key, month)``.  Pairs are
    ``(value of month m-1, value of month m)`` for consecutive calendar months.
    Output: ``key, last_fecha, forecast_fecha, n_pairs, slope, intercept,
    forecast_pct, method`` (``ar1`` or ``mean12``).
    """
    w = Window.partitionBy(key).orderBy(date)
    recent = w.rowsBetween(-(fallback_window - 1), Window.currentRow)
    prev_month = F.add_months(F.trunc(F.col(date), "month"), -1)
    rows = (
        monthly.withColumn("_prev_v", F.lag(value).over(w))
        .withColumn("_prev_d", F.lag(date).over(w))
        .withColumn("_mean_recent", F.avg(value).over(recent))
        .withColumn(
            "_pair",
            F.col("_prev_v").isNotNull() & (F.trunc(F.col("_prev_d"), "month") == prev_month),
        )
    )
    x = F.when(F.col("_pair"), F.col("_prev_v"))
    y = F.when(F.col("_pair"), F.col(value))
    fit = rows.groupBy(key).agg(
        F.max(date).alias("last_fecha"),
        F.max_by(value, date).alias("_last_v"),
        F.max_by("_mean_recent", date).alias("_mean12"),
        F.count(x).alias("n_pairs"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
    )
    usable = (F.col("n_pairs") >= 3) & F.col("slope").isNotNull()
    return fit.select(
        key,
        "last_fecha",
        F.last_day(F.add_months("last_fecha", 1)).alias("forecast_fecha"),
        "n_pairs",
        "slope",
        "intercept",
        F.when(usable, F.col("intercept") + F.col("slope") * F.col("_last_v")).otherwise(F.col("_mean12")).alias("forecast_pct"),
        F.when(usable, F.lit("ar1")).otherwise(F.lit("mean12")).alias("method"),
    )


def linear_fit(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares ``y = intercept + slope * x`` and the squared correlation.

    One row: ``n, slope, intercept, r2``; the fit is NULL with fewer than two
    pairs or a constant ``x``.  Every statistic is a mergeable aggregate.
    """
    fit = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.covar_pop(x, y).alias("_xy"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    return fit.select(
        F.col("n").cast("long").alias("n"),
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, F.try_divide(F.col("_xy") * F.col("_xy"), F.col("_vx") * F.col("_vy"))).alias("r2"),
    )

"""Time series models of daily active repositories per language.

The inputs are the daily fact tables. All languages are fitted at once using windows partitioned by
language, so partition size is bounded by the number of calendar days.
"""

from datetime import date, timedelta
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    datediff,
    first,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    unix_date,
    var_pop,
    weekday,
    when,
)

from devpulse.functions.columns import all_not_null
from devpulse.functions.dates import is_weekend
from devpulse.operators.calendars import build_calendar, fill_missing_days_by_key
from devpulse.operators.ranking import top_k_per_group
from devpulse.sources.workspace import materialize

# Fitted values within this tolerance of 0 are treated as floating-point error.
_EPSILON = 1e-9

_TERMS = ("trend", "weekend_effect", "level_shift")
_UPPER_TRIANGLE_INDICES = list(combinations_with_replacement(range(3), 2))


def build_observed_series(
    language_fact: DataFrame, activity_fact: DataFrame
) -> DataFrame:
    """Return zero-filled `repos` counts by language_name and report_date for days with events.

    Days with no events at all are excluded because they are archive gaps, not zero activity.
    """
    counts = materialize(language_fact.filter(all_not_null("report_date")))
    series = fill_missing_days_by_key(
        counts, "language_name", activity_fact.select("report_date")
    )
    return series.withColumnRenamed("active_repos_number", "repos")


def fit_level_shifts(series: DataFrame, origin: date, split_date: date) -> DataFrame:
    """Fit by OLS: repos = intercept + trend * days since `origin` + weekend + level shift.

    Returns each language's coefficients and the standard error of the shift at `split_date`. All
    are null if there are fewer than five days or the design matrix is rank deficient.
    """
    by_language = Window.partitionBy("language_name")
    day, y = col("report_date"), col("repos")
    regressors = [datediff(day, lit(origin)), is_weekend(day), day >= split_date]
    x = [col(f"x{i}") for i in range(3)]
    moments = series.withColumns(
        {f"x{i}": regressor.cast("double") for i, regressor in enumerate(regressors)}
    ).withColumns(
        {
            **{
                f"c{i}{j}": covar_pop(x[i], x[j]).over(by_language)
                for i, j in _UPPER_TRIANGLE_INDICES
            },
            **{f"cy{i}": covar_pop(x[i], y).over(by_language) for i in range(3)},
        }
    )

    # The centred normal equations are 3 by 3, small enough for Cramer's rule.
    determinant = sum(col(f"c0{j}") * _cofactor(0, j) for j in range(3))
    is_full_rank = determinant > _EPSILON * col("c00") * col("c11") * col("c22")
    solved = moments.withColumn(
        "determinant", when(is_full_rank, determinant)
    ).withColumns(
        {
            term: sum(_cofactor(i, j) * col(f"cy{j}") for j in range(3))
            / col("determinant")
            for i, term in enumerate(_TERMS)
        }
    )

    uncentred_residual = y - sum(col(term) * x[i] for i, term in enumerate(_TERMS))
    variance_factor = first(_cofactor(2, 2) / col("determinant"))
    residual_dof = count("*") - 4
    estimates = {
        "intercept": avg(uncentred_residual),
        **{term: first(term) for term in _TERMS},
        "shift_std_error": sqrt(
            try_divide(var_pop(uncentred_residual) * variance_factor, residual_dof)
        ),
    }
    return solved.groupBy("language_name").agg(
        *(
            when(
                residual_dof > 0, when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)
            ).alias(name)
            for name, value in estimates.items()
        )
    )


def detect_change_points(series: DataFrame, min_days: int = 28) -> DataFrame:
    """Find the best mean-shift change point per series, with at least `min_days` days per segment.

    Minimising squared error is equivalent to maximising (n * s1 - n1 * s)^2 / (n1 * n2), where all
    n days sum to s, the first n1 sum to s1, and n2 = n - n1. Scores are compared by quotient and
    remainder to preserve exact ties, which are broken by the earliest date.
    """
    by_language = Window.partitionBy("language_name")
    preceding_days = by_language.orderBy("report_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n, s, n1, s1 = map(col, ("n", "s", "n1", "s1"))
    splits = series.withColumns(
        {
            "n": count("*").over(by_language),
            "s": F.sum("repos").over(by_language),
            "n1": count("*").over(preceding_days),
            "s1": F.sum("repos").over(preceding_days),
        }
    ).filter((n1 >= min_days) & (n - n1 >= min_days))

    contrast = (n * s1 - n1 * s).cast("decimal(18, 0)")
    square = contrast * contrast
    divisor = n1 * (n - n1)
    quotient = (square - square % divisor) / divisor
    fraction = (square % divisor).cast("double") / divisor
    order_by = [quotient.desc(), fraction.desc(), asc("report_date")]
    return top_k_per_group(splits, ["language_name"], order_by, 1, "merit").select(
        "language_name",
        col("report_date").alias("change_date"),
        (s1 / n1).alias("mean_before"),
        ((s - s1) / (n - n1)).alias("mean_after"),
    )


def forecast_baseline(
    language_fact: DataFrame,
    train_start: date,
    forecast_start: date,
    forecast_end: date,
    split_date: date,
    backtest_days: int = 56,
) -> DataFrame:
    """Return forecasts and actuals for the forecast period, training on data from `train_start`.

    The forecast is the language's day-of-week mean plus a damped linear trend. The damping factor,
    from 0 to 1, is estimated by backtesting on the last training days. Days before `split_date`
    form the `check` phase, which measures forecast accuracy under normal conditions.
    """
    day = col("report_date")
    by_language = Window.partitionBy("language_name")
    calendar = build_calendar(
        language_fact.sparkSession, train_start, forecast_end, "report_date"
    )
    counts = materialize(language_fact.filter(day.between(train_start, forecast_end)))
    series = fill_missing_days_by_key(counts, "language_name", calendar)
    series = series.withColumnRenamed("active_repos_number", "repos")
    series = series.withColumn(
        "peak", F.max(when(day < forecast_start, col("repos"))).over(by_language)
    )

    backtest_start = forecast_start - timedelta(days=backtest_days)
    backtest = _with_weekday_and_trend(series.filter(col("peak") > 0), backtest_start)
    drift = when((day >= backtest_start) & (day < forecast_start), col("drift"))
    damping = try_divide(
        F.sum(drift * (col("repos") - col("level"))).over(by_language),
        F.sum(drift * drift).over(by_language),
    )
    with_damping = backtest.withColumn(
        "trust", least(greatest(damping, lit(0.0)), lit(1.0))
    )

    expected = greatest(col("level") + col("trust") * col("drift"), lit(0.0))
    forecast = _with_weekday_and_trend(with_damping, forecast_start).filter(
        day >= forecast_start
    )
    return forecast.select(
        "language_name",
        "report_date",
        when(day < split_date, "check").otherwise("after").alias("phase"),
        col("repos").alias("actual_repos"),
        expected.alias("expected_repos"),
    )


def _with_weekday_and_trend(series: DataFrame, cutoff_date: date) -> DataFrame:
    """Add the day-of-week mean (`level`) and trend (`drift`), fitted on days before the cutoff."""
    by_language = Window.partitionBy("language_name")
    by_weekday = Window.partitionBy("language_name", weekday("report_date"))

    def training_mean(value: Column, window: WindowSpec) -> Column:
        ordered_window = window.orderBy("report_date")
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return avg(when(col("report_date") < cutoff_date, value)).over(full_window)

    epoch_day = unix_date("report_date")
    offset = col("offset")
    centred = series.withColumns(
        {
            "level": training_mean(col("repos"), by_weekday),
            "offset": epoch_day - training_mean(epoch_day, by_weekday),
        }
    )
    slope = try_divide(
        training_mean(offset * (col("repos") - col("level")), by_language),
        training_mean(offset * offset, by_language),
    )
    return centred.withColumn("drift", coalesce(slope * offset, lit(0.0)))


def _cofactor(i: int, j: int) -> Column:
    """Return a cofactor of the symmetric matrix whose upper triangle is in columns c00 to c22."""

    def get_element(row: int, column: int) -> Column:
        return col("c{}{}".format(*sorted((row % 3, column % 3))))

    return get_element(i + 1, j + 1) * get_element(i + 2, j + 2) - get_element(
        i + 1, j + 2
    ) * get_element(i + 2, j + 1)

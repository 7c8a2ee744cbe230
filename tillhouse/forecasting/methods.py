"""Classical univariate forecasting methods.

Each method is a column expression that maps an array of revenues to an array of forecasts. Array
size is bounded by the number of calendar periods, so any number of series can be fitted in
parallel.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tillhouse.forecasting.series import Grain

ForecastMethod = Callable[[Column, int, int], Column]

# Holt-Winters smoothing factors for level (alpha), trend (beta) and seasonality (gamma).
_LEVEL_WEIGHT = 0.3
_TREND_WEIGHT = 0.05
_SEASON_WEIGHT = 0.2
_ZERO_TOLERANCE = 1e-6


def seasonal_naive(history: Column, horizon: int, season_length: int) -> Column:
    """Repeat the last full season, or the last value of a shorter series. Amounts stay exact."""
    length = size(history)
    cycle = when(length >= season_length, season_length).otherwise(1)
    return transform(
        _forecast_steps(horizon),
        lambda step: history[length - cycle + (step - 1) % cycle],
    )


def trend_seasonal(history: Column, horizon: int, season_length: int) -> Column:
    """Extrapolate a least-squares linear trend and add the mean residual per seasonal position."""
    length = size(history).cast("double")
    t_mean = (length - 1) / 2
    t_sum_squares = length * (length * length - 1) / 12
    sum_products = _array_sum(
        transform(history, lambda revenue, t: (t - t_mean) * revenue)
    )
    trend_fit = struct(
        _array_mean(history).alias("mean"),
        coalesce(try_divide(sum_products, t_sum_squares), lit(0.0)).alias("slope"),
    )

    def build_forecasts(coefficients: Column) -> Column:
        def predict_trend(t: Column) -> Column:
            return coefficients["mean"] + coefficients["slope"] * (t - t_mean)

        def predict(t: Column) -> Column:
            same_season_indices = F.filter(
                sequence(t % season_length, t, lit(season_length)), lambda i: i < length
            )
            residuals = transform(
                same_season_indices, lambda i: history[i] - predict_trend(i)
            )
            return snap_to_zero(
                predict_trend(t) + coalesce(_array_mean(residuals), lit(0.0))
            )

        return transform(
            _forecast_steps(horizon), lambda step: predict(size(history) - 1 + step)
        )

    return _let(trend_fit, build_forecasts)


def holt_winters(history: Column, horizon: int, season_length: int) -> Column:
    """Forecast with additive Holt-Winters. Returns null for series shorter than two seasons."""
    first_season = F.slice(history, 1, season_length)
    level = _array_mean(first_season)
    initial_state = _state_struct(
        level=level,
        trend=(_array_mean(F.slice(history, season_length + 1, season_length)) - level)
        / season_length,
        seasonals=transform(first_season, lambda revenue: revenue - level),
    )

    def update_state(state: Column, revenue: Column) -> Column:
        prev_seasonal = state["seasonals"][0]
        level = exponential_smoothing_step(
            state["level"] + state["trend"], revenue - prev_seasonal, _LEVEL_WEIGHT
        )
        seasonal = exponential_smoothing_step(
            prev_seasonal, revenue - level, _SEASON_WEIGHT
        )
        return _state_struct(
            level=level,
            trend=exponential_smoothing_step(
                state["trend"], level - state["level"], _TREND_WEIGHT
            ),
            seasonals=concat(
                F.slice(state["seasonals"], 2, season_length - 1), array(seasonal)
            ),
        )

    def build_forecasts(state: Column) -> Column:
        def predict(step: Column) -> Column:
            return (
                state["level"]
                + step * state["trend"]
                + state["seasonals"][(step - 1) % season_length]
            )

        return transform(
            _forecast_steps(horizon), lambda step: snap_to_zero(predict(step))
        )

    remaining = F.slice(history, season_length + 1, size(history))
    return when(
        size(history) >= 2 * season_length,
        aggregate(remaining, initial_state, update_state, build_forecasts),
    )


FORECAST_METHODS: dict[str, ForecastMethod] = {
    "seasonal_naive": seasonal_naive,
    "trend_seasonal": trend_seasonal,
    "holt_winters": holt_winters,
}


def forecast_series(
    series: DataFrame,
    by: Sequence[str] = (),
    method: str = "trend_seasonal",
    horizon: int = 12,
    season_length: int = 12,
    grain: Grain = Grain.MONTH,
) -> DataFrame:
    """Forecast each series, returning ``by``, ``period_start``, ``step`` and ``forecast``."""
    forecasts = FORECAST_METHODS[method](col("history"), horizon, season_length)
    step = col("ahead") + 1
    return (
        build_histories(series, by)
        .select(*by, "last_period", posexplode(forecasts).alias("ahead", "forecast"))
        .select(
            *by,
            grain.shift(col("last_period"), step).alias("period_start"),
            step.alias("step"),
            "forecast",
        )
    )


def backtest(
    series: DataFrame,
    by: Sequence[str] = (),
    methods: Sequence[str] = ("seasonal_naive", "trend_seasonal"),
    num_folds: int = 4,
    test_size: int = 3,
    season_length: int = 12,
) -> DataFrame:
    """Run an expanding-window backtest of each method on the last folds of monthly series.

    Folds with less than one season of training data are skipped. Errors are forecast minus actual.
    """
    history = col("history")
    train_size = col("known")
    error = col("error")
    origins = array(
        *(size(history) - test_size * fold for fold in range(1, num_folds + 1))
    )

    def evaluate_method(method: str) -> Column:
        forecasts = FORECAST_METHODS[method](col("training"), test_size, season_length)
        errors = zip_with(
            forecasts, "actuals", lambda pred, actual: (pred - actual).cast("double")
        )
        return struct(lit(method).alias("method"), errors.alias("errors"))

    return (
        build_histories(series, by)
        .withColumn("known", explode(origins))
        .filter(train_size >= season_length)
        .withColumn("training", F.slice(history, 1, train_size))
        .withColumn("actuals", F.slice(history, train_size + 1, test_size))
        .select(*by, inline(array(*map(evaluate_method, methods))))
        .withColumn("error", explode("errors"))
        .groupBy(*by, "method")
        .agg(
            count("*").cast("int").alias("months"),
            snap_to_zero(avg(F.abs(error))).alias("mae"),
            snap_to_zero(sqrt(avg(error * error))).alias("rmse"),
            snap_to_zero(avg(error)).alias("bias"),
        )
    )


def build_histories(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per series with its time-ordered revenue ``history`` and ``last_period``."""
    sorted_periods = sort_array(collect_list(struct("t", "revenue")))
    return series.groupBy(lit("all").alias("_series"), *by).agg(
        sorted_periods["revenue"].alias("history"),
        F.max("period_start").alias("last_period"),
    )


def exponential_smoothing_step(
    estimate: Column, observed: Column, alpha: float
) -> Column:
    """Update an estimate with a new observation, using smoothing factor ``alpha``."""
    return alpha * observed + (1 - alpha) * estimate


def snap_to_zero(value: Column) -> Column:
    """Replace a value with 0 if it is within floating-point tolerance of zero."""
    return _let(value, lambda x: when(F.abs(x) < _ZERO_TOLERANCE, 0.0).otherwise(x))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated only once, however often ``body`` references it."""
    return transform(array(value), body)[0]


def _forecast_steps(horizon: int) -> Column:
    return sequence(lit(1), lit(horizon))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _array_mean(values: Column) -> Column:
    return try_divide(_array_sum(values), size(values))


def _state_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))

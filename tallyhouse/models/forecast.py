"""A four-week forecast of daily sales per region, backtested on the latest four weeks.

Trend, weekday and annual seasonality are fitted by Poisson regression on sales pooled across regions,
which gives much more stable estimates than any single region. The curve is then scaled to each region's level.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest, lit

from tallyhouse.functions.numbers import money_total
from tallyhouse.models.common import fit_linear_predictor
from tallyhouse.operators.layout import coalesce_summary
from tallyhouse.session import materialize
from tallyhouse.sources.tables import read_table

TEST_DAYS = 28
BASELINE_DAYS = 56
# Regularization strength in equivalent days of data. Shrinks coefficients that a short history cannot support.
_PENALTY_DAYS = 7
# Half-life of the exponential decay weights used to estimate each region's level.
_LEVEL_HALF_LIFE_DAYS = 42

# ``day`` is the offset from the first test day, so it is negative in the training period.
_WEEKDAY_FEATURES = tuple(f"pmod(day, 7) = {weekday}" for weekday in range(1, 7))
_TREND_SEASONALITY_FEATURES = (
    "day / 365.25D",
    *(
        f"{trig_fn}(2 * pi() * {harmonic} * day / 365.25D)"
        for harmonic in (1, 2, 3)
        for trig_fn in ("sin", "cos")
    ),
)


def daily_series(facts: DataFrame) -> DataFrame:
    """Return daily net sales for each region with sales before the test period, filling missing dates with 0."""
    daily_sales = facts.groupBy(
        "region", expr("date(transaction_date) AS sold_on")
    ).agg(money_total("net_amount").alias("sales"))
    spans = coalesce_summary(daily_sales, facts).selectExpr(
        "*",
        "min(sold_on) OVER () AS first_day",
        "max(sold_on) OVER () AS last_day",
        "min(sold_on) OVER (PARTITION BY region) AS opened",
        "lead(sold_on) OVER (PARTITION BY region ORDER BY sold_on) AS next_sold_on",
    )
    # Fill gaps by expanding each date with sales to cover the adjacent missing dates.
    date_range = "sequence(IF(sold_on = opened, first_day, sold_on), coalesce(next_sold_on - 1, last_day))"
    filled = spans.filter(f"opened <= last_day - {TEST_DAYS}").selectExpr(
        "*", f"explode({date_range}) AS sales_date"
    )
    return filled.selectExpr(
        "region",
        "sales_date",
        f"datediff(sales_date, last_day) + {TEST_DAYS - 1} AS day",
        "IF(sales_date = sold_on, sales, 0) AS sales",
    )


def forecast_daily_sales(facts: DataFrame) -> DataFrame:
    """Return actual sales, a same-weekday mean baseline and the forecast for each region and test day."""
    series = materialize(daily_series(facts), "daily_series")
    with_curve = series.selectExpr(
        "*", f"exp({_fit_trend_and_seasonality(series)}) AS shape"
    )
    weight = f"IF(day < 0, pow(0.5, -day / {_LEVEL_HALF_LIFE_DAYS}), 0)"
    region_window = "OVER (PARTITION BY region)"
    level = f"greatest(sum({weight} * sales) {region_window}, 0) / sum({weight} * shape) {region_window}"
    weekday_total = f"sum(IF(day BETWEEN -{BASELINE_DAYS} AND -1, sales, 0)) OVER (PARTITION BY region, pmod(day, 7))"
    forecast = with_curve.selectExpr(
        "region",
        "sales_date",
        "day",
        "sales AS actual_sales",
        f"{weekday_total} / {BASELINE_DAYS // 7} AS baseline_sales",
        f"round(shape * {level}, 2) AS forecast_sales",
    )
    return forecast.filter("day >= 0").drop("day")


def _fit_trend_and_seasonality(series: DataFrame) -> str:
    """Fit pooled sales against ``day`` and return the log-scale predictor as SQL, or "0" if there are no sales."""
    pooled = (
        series.filter("day < 0")
        .groupBy("day")
        .agg(greatest(money_total("sales"), lit(0)).alias("sales"))
    )
    pooled = coalesce_summary(pooled, series).orderBy("day")
    num_days, mean_sales = pooled.selectExpr("count(*)", "avg(sales)").first()
    if not mean_sales:
        return "0"
    features = _WEEKDAY_FEATURES + _TREND_SEASONALITY_FEATURES
    return fit_linear_predictor(
        pooled, f"sales / {mean_sales}D", features, "poisson", _PENALTY_DAYS / num_days
    )


def daily_sales_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Forecast the store's latest four weeks, training only on earlier sales."""
    return forecast_daily_sales(read_table(spark, location, "fact_sales"))

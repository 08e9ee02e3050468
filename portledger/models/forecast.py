"""Top-down, year-ahead forecast of monthly import value, with a backtest.

Most individual series are too sparse to estimate trend or seasonality. Both are therefore fitted
to the market total, and that forecast is allocated to each group by its recent share.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger.functions.periods import REPORTING_PERIOD, Period, month_key
from portledger.operators.series import monthly_series
from portledger.workspace import materialize

HORIZON = 12
_SHARE_HALF_LIFE_MONTHS = 12
# Damping factors: how much of the observed growth and seasonality is expected to recur.
_GROWTH_DAMPING = 0.5
_SEASON_DAMPING = 0.7


def forecast_imports(
    lines: DataFrame, group_col: str = "pais_origen", period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return `actual_usd` and `forecast_usd` for the period's last 12 months and the next 12.

    The first 12 months are the backtest and are forecast using only earlier data.
    """
    if len(period.months) < 2 * HORIZON:
        raise ValueError("a back-tested forecast needs a period of at least two years")
    series = materialize(monthly_series(lines, group_col, period), "series")
    month = F.col("month")
    value = F.greatest(F.col("fob_usd").cast("double"), F.lit(0.0))
    totals_by_month = dict(series.groupBy("month").agg(F.sum(value)).collect())
    market_totals = np.array(
        [totals_by_month.get(month_index, 0.0) for month_index in period.months]
    )

    def build_forecasts(n_train: int) -> Column:
        """Aggregate a group's series into forecasts for the year after its first `n_train` months."""
        age = period.months[n_train - 1] - month
        weight = F.when(age >= 0, F.pow(0.5, age / _SHARE_HALF_LIFE_MONTHS))
        market_weights = 0.5 ** (np.arange(n_train)[::-1] / _SHARE_HALF_LIFE_MONTHS)
        share = F.sum(value * weight) / (
            float(market_totals[:n_train] @ market_weights) or 1.0
        )
        return F.array(
            *(
                share * float(total)
                for total in _forecast_market_totals(market_totals[:n_train])
            )
        )

    n_months = len(period.months)
    forecasts = F.concat(build_forecasts(n_months - HORIZON), build_forecasts(n_months))
    actuals_by_month = F.map_from_entries(F.collect_list(F.struct("month", "fob_usd")))
    target_month = F.col("step") + F.lit(period.months[-HORIZON]).cast("bigint")
    return (
        series.groupBy(group_col)
        .agg(forecasts.alias("forecasts"), actuals_by_month.alias("actuals"))
        .select(
            group_col,
            "actuals",
            F.posexplode("forecasts").alias("step", "forecast_usd"),
        )
        .select(
            group_col,
            month_key(target_month).alias("fecha"),
            F.try_element_at("actuals", target_month)
            .cast("double")
            .alias("actual_usd"),
            "forecast_usd",
        )
    )


def _forecast_market_totals(history: np.ndarray) -> np.ndarray:
    """Forecast the next 12 monthly totals from last year's level, damping growth and seasonality."""
    earlier_total = history[:-HORIZON].sum()
    later_total = history[HORIZON:].sum()
    growth = np.clip(later_total / earlier_total, 0.25, 4.0) if earlier_total else 1.0
    detrended = history / growth ** (np.arange(len(history)) / HORIZON)
    month_offsets = (len(history) + np.arange(HORIZON)) % HORIZON
    seasonality = np.array(
        [detrended[offset::HORIZON].mean() for offset in month_offsets]
    )
    seasonality = 1 + _SEASON_DAMPING * (seasonality / (seasonality.mean() or 1.0) - 1)
    return history[-HORIZON:].mean() * growth**_GROWTH_DAMPING * seasonality

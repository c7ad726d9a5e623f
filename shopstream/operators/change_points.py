"""Dates on which a category's daily revenue moved to a new level, apart from its weekly rhythm."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions import money_sum

CRITICAL = 1.36  # of the largest cumulative deviation of a steady series, at 5%
LEAST_DAYS, LEAST_SPREAD = 14, 0.001


def level_periods(values: np.ndarray, weekdays: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, last) day of each period with one level, in order.

    A series is divided after the day on which the running sum of its deviations from its
    weekdays' means is largest, if that is more than chance allows; both parts are
    tested again.
    """
    waiting = [(0, len(values))]
    while waiting:
        begin, end = waiting.pop()
        own, day, n = values[begin:end], weekdays[begin:end], end - begin
        means = np.bincount(day, own, 7) / np.maximum(np.bincount(day, minlength=7), 1)
        rest = own - means[day]
        spread, sums = np.sqrt(np.mean(rest ** 2)), np.abs(np.cumsum(rest))
        if n < LEAST_DAYS or spread < LEAST_SPREAD or sums.max() <= CRITICAL * spread * np.sqrt(n):
            yield begin, end - 1
        else:
            cut = begin + int(np.argmax(np.round(sums, 6))) + 1
            waiting += [(cut, end), (begin, cut)]


def revenue_change_points(fct: DataFrame) -> DataFrame:
    """(category, start_date, end_date, mean_revenue) of each category's periods.

    Orders are summed by category and date first, so a task gets one number for each date.
    """
    first, last = fct.agg(F.min("order_date"), F.max("order_date")).first()
    daily = fct.groupBy("category", "order_date").agg(money_sum("revenue").alias("revenue"))
    fields = "category string, start_date date, end_date date, mean_revenue double"

    def periods(days: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros((last - first).days + 1)
        values[[(d - first).days for d in days["order_date"]]] = days["revenue"].fillna(0)
        weekdays = (np.arange(len(values)) + first.weekday()) % 7
        date = lambda k: first + _dt.timedelta(days=k)
        return pd.DataFrame([(days["category"].iloc[0], date(a), date(b), values[a:b + 1].mean()) for a, b in level_periods(values, weekdays)],
                            columns=["category", "start_date", "end_date", "mean_revenue"])

    return daily.where("order_date is not null").groupBy("category").applyInPandas(periods, fields)

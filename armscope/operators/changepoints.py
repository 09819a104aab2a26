"""Days on which a series jumps to a new level.

A series is cut into runs of days so that the squared deviations from the runs'
own means, in units of the series' day-to-day noise, plus a price for each cut
are as small as possible.  The best cuts are found exactly, by extending the
best cuts of every shorter part of the series.  A series is first reduced to one
value a day, so the task that cuts it holds as many numbers as there are days.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A cut costs this many times the logarithm of the number of days.
PRICE = 3.0
#: Costs this close, relative to the largest involved, are equal.
EQUAL = 1e-9
#: Run ends whose deviations are worked out together.
ENDS = 64


def cut_places(values: np.ndarray, price: float = PRICE) -> list[int]:
    """Positions at which new runs begin; of equally good cuts the fewest, then the earliest."""
    n = len(values)
    # Half the mean squared difference of successive values: noise, hardly touched by a few jumps.
    noise = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    if noise <= 0 or not math.isfinite(noise):
        return []
    x = (values - values.mean()) / math.sqrt(noise)
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    each = price * math.log(n)
    scale = EQUAL * (1 + squares[-1])
    # What the best cuts of the first days cost, with one more cut behind them; the first run has none to pay for.
    costs, cuts = np.zeros(n + 1), [()] * (n + 1)
    places = np.arange(n + 1)
    for first in range(1, n + 1, ENDS):
        ends = places[first:first + ENDS, None]
        starts = places[:ends[-1, 0]]
        # Of the runs from every start to each of these ends; those that would start at their end or later aren't used.
        deviations = squares[ends] - squares[starts] - (sums[ends] - sums[starts]) ** 2 / np.maximum(ends - starts, 1)
        for end, own in enumerate(np.maximum(deviations, 0), first):
            whole = costs[:end] + own[:end]
            least = whole.min()
            near = np.flatnonzero(whole <= least + scale).tolist()
            cuts[end] = min([(*cuts[i], i) if i else () for i in near], key=lambda c: (len(c), c))
            costs[end] = least + each
    return list(cuts[n])


def changepoints(observations: DataFrame, by, day: str = "day", value: str = "ratio", price: float = PRICE) -> DataFrame:
    """One row for each jump of each series: ``by``, the first day of the new run, before_mean and after_mean.

    Several observations of a day count as the mean of the distinct ones; days
    without any are skipped, so runs are successive days that have a value.
    Constant series and those of one day have no jumps.
    """
    by = list(by)
    daily = (observations.where(F.col(value).isNotNull() & F.col(day).isNotNull()).select(*by, day, value).distinct()
             .groupBy(*by, day).agg(F.avg(value).alias("_value")))

    kinds = T.StructType([f for f in daily.schema if f.name != "_value"]).add("before_mean", "double").add("after_mean", "double")
    columns = to_arrow_schema(kinds)

    # Most series are short, so turning each into a pandas frame and back would cost more than cutting it.
    def jumps(series: pa.Table) -> pa.Table:
        series = series.sort_by(day)
        values = series["_value"].to_numpy().astype(float)
        cuts = cut_places(values, price)
        if not cuts:
            return columns.empty_table()
        means = pa.array([float(part.mean()) for part in np.split(values, cuts)])
        found = series.select([*by, day]).take(cuts)
        return found.append_column("before_mean", means[:-1]).append_column("after_mean", means[1:]).cast(columns)

    return daily.groupBy(*by).applyInArrow(jumps, kinds)

"""Split overlapping periods into disjoint date slices so that each row is aggregated only once."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, sequence

from cardtally.operators.calendars import Period
from cardtally.operators.shaping import create_local_df
from cardtally.schemas import DATE, INT, record

ONE_DAY = dt.timedelta(days=1)


class DaySlices:
    """Disjoint date ranges formed by splitting at every period boundary."""

    def __init__(self, periods: Iterable[Period]) -> None:
        self._cuts = sorted(
            {boundary for start, end in periods for boundary in (start, end + ONE_DAY)}
        )

    def __len__(self) -> int:
        return max(len(self._cuts) - 1, 0)

    def covering(self, start: dt.date, end: dt.date) -> tuple[int, int]:
        """Return the first and last slice numbers for one of the input periods."""
        return (
            bisect_left(self._cuts, start),
            bisect_left(self._cuts, end + ONE_DAY) - 1,
        )

    def assign(self, txns: DataFrame) -> DataFrame:
        """Return the rows whose txn_date falls in a slice, adding ``slice_no``, ``first_day`` and ``last_day``.

        The broadcast lookup has one row per day, like the calendar that the periods come from.
        """
        bounds = [
            (slice_no, start, next_start - ONE_DAY)
            for slice_no, (start, next_start) in enumerate(pairwise(self._cuts))
        ]
        slices = create_local_df(
            txns.sparkSession,
            bounds,
            record(slice_no=INT, first_day=DATE, last_day=DATE),
        )
        date_lookup = slices.coalesce(1).withColumn(
            "txn_date", explode(sequence("first_day", "last_day"))
        )
        return txns.join(broadcast(date_lookup), "txn_date")

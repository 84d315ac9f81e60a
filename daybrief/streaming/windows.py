"""Incremental aggregation of the three traffic metrics over sliding multi-day windows."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, explode, isnull, lit

from daybrief.days import shift_days
from daybrief.operators.skew import prefilter_by_keys
from daybrief.storage.files import Location
from daybrief.storage.loads import DailyLoadTable
from daybrief.storage.scratch import cached

# Windows slide by one day, so this is also the number of windows each event falls into.
WINDOW_DAYS = 4

_VALUE_KEYS = ["site_id", "day", "metric", "label"]
_VALUES_SCHEMA = "site_id bigint, day date, metric string, label string, value bigint"
_VISITOR_KEYS = ["site_id", "label", "visitor"]
_VISITS_SCHEMA = (
    "site_id bigint, day date, label string, visitor string, batch_id bigint"
)


class WindowMetrics:
    """Stores the `value` for each site, metric and label in the window that starts on `day`.

    Event counts are additive, but a visitor must be counted only once per country and window. A second
    table tracks each visitor's active days for deduplication, and a batch looks up only its own visitors.
    """

    def __init__(self, values: Location, visits_location: Location) -> None:
        self._values = DailyLoadTable(
            values, _VALUES_SCHEMA, _sum_values, lookup_by=["site_id"]
        )
        self._visits = DailyLoadTable(
            visits_location, _VISITS_SCHEMA, lookup_by=_VISITOR_KEYS
        )

    def add(self, daily_counts: DataFrame, batch_id: int) -> None:
        """Add a batch's `daily_counts` to the windows. Only affected keys are written, and replays are idempotent."""
        with cached(daily_counts):
            visits = daily_counts.dropna(subset="visitor").select(*_VISITOR_KEYS, "day")
            visits = visits.withColumn("batch_id", lit(batch_id).cast("long"))
            lookup_days = shift_days(
                self._visits.add(visits, batch_id), range(1 - WINDOW_DAYS, WINDOW_DAYS)
            )
            prior_visits = prefilter_by_keys(
                self._visits.look_up(lookup_days, visits, before=batch_id),
                visits,
                _VISITOR_KEYS,
            )
            new_visitors = (
                explode_windows(visits.unionByName(prior_visits))
                .groupBy(*_VISITOR_KEYS, "day")
                .agg(F.min("batch_id").alias("first_seen"))
                .filter(col("first_seen") == batch_id)
                .withColumns({"metric": lit("countries"), "value": lit(1)})
            )
            event_counts = explode_windows(
                daily_counts.filter(isnull("visitor"))
            ).withColumnRenamed("n", "value")
            self._values.add(
                _sum_values(
                    event_counts.unionByName(new_visitors, allowMissingColumns=True)
                ),
                batch_id,
            )

    def read(self, start_dates: Iterable[date] | None = None) -> DataFrame:
        """Read the windows that start on `start_dates`, or all windows if it is None."""
        return self._values.read(start_dates)

    def of_sites(self, start_dates: Iterable[date], sites: DataFrame) -> DataFrame:
        """Like `read`, but with best-effort pruning to `sites`. The result may still include other sites."""
        return self._values.look_up(start_dates, sites)


def explode_windows(df: DataFrame) -> DataFrame:
    """Explode each row into one row per window containing its `day`, replacing `day` with the window start date."""
    return df.withColumn(
        "day",
        explode(array(*(date_sub("day", offset) for offset in range(WINDOW_DAYS)))),
    )


def _sum_values(values: DataFrame) -> DataFrame:
    return values.groupBy(*_VALUE_KEYS).agg(F.sum("value").alias("value"))

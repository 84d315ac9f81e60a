"""Event storage with one shard (partition) per event_date, so a report scans only the dates it needs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from daybrief.days import DayRange
from daybrief.sources.schemas import check_schema, input_schema
from daybrief.storage.daily import DailyTable
from daybrief.storage.files import Location


def write_event_shards(events: DataFrame, location: Location) -> None:
    """Write `events` unchanged to evenly sized files, overwriting the shards for the dates they cover."""
    shards = _shards_table(location)
    check_schema("web_events", shards.schema, events.schema)
    shards.write(events)


def scan_event_range(location: Location, days: DayRange) -> DataFrame:
    """Read the events for `days` from batch-loaded or streamed shards. Missing shards are treated as empty."""
    if not location.exists():
        raise FileNotFoundError(f"there are no event shards at {location.path}")
    shards = _shards_table(location)
    if (location / "_spark_metadata").exists():
        # Only the file sink's metadata log distinguishes committed files from those left by a failed attempt.
        committed_events = location.spark.read.schema(shards.schema).parquet(
            location.path
        )
        return committed_events.filter(days.holds(col("event_date"))).selectExpr(
            *shards.schema.names
        )
    return shards.read(days)


def _shards_table(location: Location) -> DailyTable:
    return DailyTable(location, input_schema("web_events"), "event_date")

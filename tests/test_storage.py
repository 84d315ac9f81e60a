"""Tests for input schema validation and for idempotent, crash-safe table writes."""

from datetime import date
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, raise_error, when

from daybrief.sources.inputs import InputTables
from daybrief.sources.schemas import SchemaMismatchError
from daybrief.storage.batches import BatchLog, KeyedTable, last_write_wins
from daybrief.storage.daily import DailyTable
from daybrief.storage.files import Location
from daybrief.storage.loads import DailyLoadTable
from daybrief.storage.scratch import materialize, scratch_folder
from tests.support import list_data_files, read_stored_rows, collect_tuples

SCHEMA = "day date, key int, value string"
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))
JOB_FAILURE_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


@pytest.fixture
def location(spark, tmp_path):
    return Location(spark, tmp_path)


def fail_on_key_2(df):
    return df.withColumn(
        "value", when(col("key") == 2, raise_error("stopped")).otherwise(col("value"))
    )


def test_rerun_overwrites_only_target_partitions(location, frame, tmp_path):
    table = DailyTable(location, SCHEMA, "day")
    table.write(frame((MONDAY, 1, "old"), (TUESDAY, 2, "old"), (WEDNESDAY, 3, "old")))
    monday_files = list_data_files(tmp_path / "day=2024-01-01")
    table.write(frame((TUESDAY, 4, "new")), [TUESDAY, WEDNESDAY])
    assert collect_tuples(table.read(), "key", "value") == [(1, "old"), (4, "new")]
    assert list_data_files(tmp_path / "day=2024-01-01") == monday_files


def test_range_read_prunes_partitions_and_skips_missing_dates(location, frame):
    table = DailyTable(location, SCHEMA, "day")
    assert table.read([MONDAY]).isEmpty()
    table.write(frame((MONDAY, 1, "a"), (TUESDAY, 2, "b")))
    assert [
        file.split("/")[-2] for file in table.read([TUESDAY, WEDNESDAY]).inputFiles()
    ] == ["day=2024-01-02"]


def test_failed_write_leaves_partitions_unchanged(location, frame):
    table = DailyTable(location, SCHEMA, "day")
    table.write(frame((MONDAY, 1, "old")))
    with pytest.raises(JOB_FAILURE_ERRORS):
        table.write(
            fail_on_key_2(frame((MONDAY, 1, "new"), (MONDAY, 2, "new"))),
            [MONDAY],
            rebalance=False,
        )
    assert collect_tuples(table.read(), "value") == [("old",)]


def test_batch_append_is_atomic_and_idempotent(location, frame):
    log = BatchLog(location, SCHEMA)
    batch_df = frame((MONDAY, 1, "a"), (MONDAY, 2, "b"))
    with pytest.raises(JOB_FAILURE_ERRORS):
        log.append(fail_on_key_2(batch_df), 0)
    assert log.read().isEmpty()
    log.append(batch_df, 0)
    log.append(batch_df, 0)
    log.append_new(frame((MONDAY, 2, "again"), (MONDAY, 3, "c")), ["key"])
    assert collect_tuples(log.read(), "value") == [("a",), ("b",), ("c",)]


def test_upserts_are_consistent_before_and_after_snapshot(location, frame, tmp_path):
    table = KeyedTable(location, SCHEMA, last_write_wins("key"), snapshot_every=3)
    table.seed(frame((MONDAY, 0, "seed"), (MONDAY, 9, "seed")))
    expected = {0: "seed", 9: "seed"}
    for batch_id in range(4):
        table.upsert(frame((MONDAY, batch_id % 2, str(batch_id))), batch_id)
        table.upsert(frame((MONDAY, 0, "replayed")), batch_id)
        table.seed(frame((MONDAY, 7, "second seed")))
        expected[batch_id % 2] = str(batch_id)
        assert collect_tuples(table.read(), "key", "value") == sorted(expected.items())
    assert len(read_stored_rows(tmp_path / "snapshots" / "batch=2")) == 3
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }


def test_upsert_resumes_from_snapshot_after_change_log_expires(location, frame):
    BatchLog(location / "snapshots", SCHEMA).append(
        frame((MONDAY, 1, "old")), batch_id=15
    )
    table = KeyedTable(location, SCHEMA, last_write_wins("key"))
    table.upsert(frame((MONDAY, 1, "new")))
    assert collect_tuples(table.read(), "value") == [("new",)]


def test_loads_are_compacted_and_idempotent(spark, location):
    schema = "day date, key int, n bigint"
    table = DailyLoadTable(
        location,
        schema,
        lambda df: df.groupBy("day", "key").agg(F.sum("n").alias("n")),
        ["key"],
        3,
    )
    for load_id in (0, 1, 2, 2, 3, 4, 1, 5):
        days = table.add(
            spark.createDataFrame(
                [(MONDAY, load_id % 2, 1), (TUESDAY, 7, load_id)], schema
            ),
            load_id,
        )
        assert days == [MONDAY, TUESDAY]
    assert collect_tuples(table.read(), "*") == [
        (MONDAY, 0, 3),
        (MONDAY, 1, 3),
        (TUESDAY, 7, 15),
    ]
    assert {file.split("/")[-2] for file in table.read([MONDAY]).inputFiles()} == {
        "loads=0_4",
        "loads=5_5",
    }
    keys_df = spark.createDataFrame([(1,)], "key int")
    assert collect_tuples(table.look_up([MONDAY, WEDNESDAY], keys_df), "*") == [
        (MONDAY, 1, 3)
    ]


def test_replacing_load_removes_its_rows_from_stale_partitions(location, frame):
    table = DailyLoadTable(location, SCHEMA)
    table.replace(frame((MONDAY, 1, "other load")), 0)
    table.replace(frame((MONDAY, 2, "old"), (TUESDAY, 3, "old")), 1)
    assert table.replace(frame((TUESDAY, 4, "new")), 1) == [MONDAY, TUESDAY]
    assert collect_tuples(table.read(), "key") == [(1,), (4,)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_session(master):
        context = SimpleNamespace(
            master=master, applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    assert scratch_folder(make_session("local[2]")).path.startswith("file:")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch_folder(make_session(master))


@pytest.mark.parametrize(
    ("column", "replacement", "message"),
    [
        (
            "site_id",
            "cast(site_id as string)",
            "web_events.site_id is string, not bigint",
        ),
        ("geo", "named_struct('nation', 'x')", "web_events.geo.country is missing"),
        ("event_params", "get(event_params, 0)", "web_events.event_params is struct"),
    ],
)
def test_input_with_schema_mismatch_is_rejected(
    spark, awkward, tmp_path, column, replacement, message
):
    events = InputTables(spark, awkward.folder).read("web_events")
    events.withColumn(column, expr(replacement)).write.parquet(
        str(tmp_path / "web_events.parquet")
    )
    for read in (InputTables.read, InputTables.stream):
        with pytest.raises(SchemaMismatchError, match=message):
            read(InputTables(spark, tmp_path), "web_events")


def test_partitioned_input_with_extra_fields_is_accepted(spark, awkward, tmp_path):
    events = InputTables(spark, awkward.folder).read("web_events")
    extended_df = events.withColumn("device", lit("phone")).withColumn(
        "geo", col("geo").withField("city", lit("Bath"))
    )
    extended_df.write.partitionBy("event_date").parquet(
        str(tmp_path / "web_events.parquet")
    )
    result_df = InputTables(spark, tmp_path).read("web_events")
    assert result_df.schema == events.schema
    assert result_df.count() == events.count()


def test_only_messages_and_settings_inputs_are_optional(spark, tmp_path):
    inputs = InputTables(spark, tmp_path)
    assert inputs.read("raw_messages").isEmpty()
    assert inputs.read("cadence_settings").isEmpty()
    with pytest.raises(AnalysisException):
        inputs.read("allowed_senders")

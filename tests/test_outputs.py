"""Tests for versioned tables, batch folders, session configuration and Kafka topics."""

import time
from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, floor, unix_seconds

from gaugeworks.session import SHARED_FOLDER_SETTING, clone_session, get_shared_folder
from gaugeworks.sources import tables
from gaugeworks.sources.outputs import RETAINED_VERSIONS, BatchFolder, VersionedTable
from gaugeworks.sources.topics import KafkaTopic, from_kafka
from tests.builders import NOON

KAFKA_SOURCE_SCHEMA = "value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def open_id_table(spark, path) -> VersionedTable:
    return VersionedTable(spark, str(path), "id bigint", floor(col("id") / 10))


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    """Return a DataFrame whose last partition fails after the others have been written."""
    return spark.range(0, 40, 1, 4).filter(assert_true(col("id") < 39).isNull())


def test_only_specified_partitions_are_overwritten(spark, tmp_path):
    table = open_id_table(spark, tmp_path)
    assert ids(table.read()) == []
    table.replace(spark.range(-5, 30, 5), source="first")
    unchanged_folders = table.folders(["0"])
    table.append(spark.range(12, 13), replacing=["1", "2"])
    reopened = open_id_table(spark, tmp_path)
    assert ids(reopened.read()) == [-5, 0, 5, 12]
    assert reopened.folders(["0"]) == unchanged_folders
    assert reopened.version.notes == {"source": "first"}


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    open_id_table(spark, tmp_path).replace(spark.range(3))
    with pytest.raises(PySparkException):
        open_id_table(spark, tmp_path).replace(make_failing_df(spark))
    assert ids(open_id_table(spark, tmp_path).read()) == [0, 1, 2]


def test_insert_new_skips_duplicates(spark, tmp_path):
    table = open_id_table(spark, tmp_path)
    for start in (0, 8, 8):
        table.insert_new(spark.range(start, start + 10).union(spark.range(9, 10)))
    assert ids(table.read()) == list(range(18))


def test_partition_is_compacted_after_many_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gaugeworks.sources.outputs.FOLDERS_PER_PARTITION", 3)
    table = open_id_table(spark, tmp_path)
    for i in range(5):
        table.append(spark.range(i, i + 1))
    assert ids(table.read()) == list(range(5))
    assert len(table.folders()) == 2


def test_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = open_id_table(spark, tmp_path)
    second_writer = open_id_table(spark, tmp_path)
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))


def test_writer_removes_only_its_own_superseded_files(spark, tmp_path):
    previous_writer = open_id_table(spark, tmp_path)
    previous_writer.replace(spark.range(1))
    table = open_id_table(spark, tmp_path)
    for size in range(2, 8):
        table.replace(spark.range(size))
    assert ids(previous_writer.read()) == [0]
    assert len(list((tmp_path / "data").iterdir())) == 1 + RETAINED_VERSIONS


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path / "out"))
    with pytest.raises(PySparkException):
        folder.add(make_failing_df(spark), "a")
    assert ids(folder.read("id bigint")) == []
    for batch_id in ("a", "a", "b"):
        folder.add(spark.range(2), batch_id)
    assert ids(folder.read("id bigint")) == [0, 0, 1, 1]


def test_expired_days_are_archived_and_excluded_from_reads(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path))
    for day in (1, 2, 3):
        folder.add(spark.range(day, day + 1), f"b{day}", f"2025-06-0{day}")
    folder.retire(keep_days=2)
    assert ids(folder.read("id bigint")) == [2, 3]
    assert any(tmp_path.glob("_retired/day-2025-06-01/*/batch-b1/part-*"))


def test_clone_session_leaves_parent_config_unchanged(spark):
    spark.builder.config("spark.executor.cores", "1").getOrCreate()
    clone = clone_session(spark, {"spark.sql.shuffle.partitions": "2"})
    assert [
        session.conf.get("spark.sql.shuffle.partitions") for session in (clone, spark)
    ] == ["2", "8"]
    assert clone.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"


def test_shared_folder_setting_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={SHARED_FOLDER_SETTING: "hdfs:///work/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_kafka_reads_start_from_latest_offsets_or_timestamp():
    topic = KafkaTopic.parse("kafka://a:9092,b:9092/lines")
    latest_options = topic.read_options(None, 500)
    timestamp_options = topic.read_options(NOON, None)
    assert latest_options == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "lines",
        "maxOffsetsPerTrigger": "500",
        "maxRecordsPerPartition": "200000",
        "failOnDataLoss": "false",
        "startingOffsets": "latest",
    }
    assert timestamp_options["startingTimestamp"] == "1748779200000"
    overrides = {"failOnDataLoss": "true", "kafka.security.protocol": "SSL"}
    assert (
        KafkaTopic.parse("kafka://a/lines", overrides).read_options(None, None).items()
        >= overrides.items()
    )
    with pytest.raises(ValueError):
        KafkaTopic.parse("kafka://a:9092")


def test_kafka_rows_are_mapped_to_table_schema(spark):
    kafka_df = spark.createDataFrame(
        [(b"{}", "lines", partition, 7, NOON, 1) for partition in (0, 1)],
        KAFKA_SOURCE_SCHEMA,
    )
    records_df = from_kafka(kafka_df, tables.METRIC_RECORDS_SCHEMA)
    assert ", ".join(map(" ".join, records_df.dtypes)) == tables.METRIC_RECORDS_SCHEMA
    assert records_df.select("record_id", "msg_offset", "payload").collect() == [
        (7, 7, "{}"),
        (2**48 + 7, 7, "{}"),
    ]
    with pytest.raises(ValueError, match="reading"):
        from_kafka(kafka_df, tables.METRIC_HISTORY_SCHEMA)


def test_only_broker_timestamps_may_be_in_the_future(spark):
    now = datetime.now(timezone.utc)
    cases = [(1, 0), (1, 1), (-1, 0), (-9000, 0)]
    rows = [
        (b"", "t", 0, 0, now + timedelta(days), timestamp_type)
        for days, timestamp_type in cases
    ]
    messages_df = from_kafka(
        spark.createDataFrame(rows, KAFKA_SOURCE_SCHEMA), tables.RAW_MESSAGES_SCHEMA
    )
    arrivals = messages_df.select(unix_seconds("arrived_at")).collect()
    assert [
        round((epoch_seconds - time.time()) / 86_400) for (epoch_seconds,) in arrivals
    ] == [0, 1, -1, 0]

"""Sources and sinks: CSV drops read as text, single-file reports, Kafka and JDBC options."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from lendlake.plans import applications as apps_plans
from lendlake.plans.inputs import raw_applications, raw_calls
from lendlake.sources import jdbc, kafka
from lendlake.sources.tables import read_csv_inferred, read_raw_csv, write_csv, write_csv_single, write_parquet
from lendlake.schemas import APPLICATION_COLUMNS
from tests.compare import normalized


def test_csv_drop_gives_the_same_results_as_parquet(spark, sf0001, scratch_dir):
    raw = raw_applications(spark, sf0001)
    root = os.path.join(scratch_dir, "root")
    write_csv(raw, os.path.join(root, "loan_applications.csv"))
    back = read_raw_csv(spark, os.path.join(root, "loan_applications.csv"), APPLICATION_COLUMNS)
    assert normalized(back.collect()) == normalized(raw.collect())
    assert normalized(apps_plans.dm_region(spark, root).collect()) == normalized(
        apps_plans.dm_region(spark, sf0001).collect()
    )


def test_inferred_csv_types_numbers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "small.csv")
    spark.createDataFrame([("a", "1", "2.5", "true")], "s string, i string, d string, b string").coalesce(1).write.option(
        "header", True
    ).csv(path)
    df = read_csv_inferred(spark, path)
    assert dict(df.dtypes) == {"s": "string", "i": "int", "d": "double", "b": "boolean"}


def test_single_file_report_and_overwrite(spark, sf0001, scratch_dir):
    report = apps_plans.applications_quality_report(spark, sf0001)
    out = os.path.join(scratch_dir, "report")
    write_csv_single(report, out)
    write_csv_single(report, out)
    assert len(glob.glob(os.path.join(out, "part-*.csv"))) == 1
    back = spark.read.option("header", True).csv(out)
    assert back.count() == 9


def test_parquet_overwrite_replaces_output(spark, sf0001, scratch_dir):
    calls = raw_calls(spark, sf0001)
    out = os.path.join(scratch_dir, "t")
    write_parquet(calls, out)
    write_parquet(calls.limit(5), out)
    assert spark.read.parquet(out).count() == 5


def test_kafka_options_carry_credentials_only_in_the_jaas_setting():
    # Made-up credentials for the test.
    auth = kafka.KafkaAuth(username="etl_user", password="not-a-real-secret")
    opts = kafka.read_options("broker:9091", "topic-a", auth, starting={0: 5, 1: -2})
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert opts["kafka.sasl.mechanism"] == "SCRAM-SHA-512"
    assert 'username="etl_user"' in opts["kafka.sasl.jaas.config"]
    assert opts["startingOffsets"] == '{"topic-a": {"0": 5, "1": -2}}'
    assert opts["endingOffsets"] == "latest"
    assert "not-a-real-secret" not in repr(auth)
    assert kafka.write_options("broker:9091", "topic-a")["topic"] == "topic-a"


def test_topic_file_path_matches_only_that_file(sf0001):
    pattern = kafka.topic_files_path(os.path.join(sf0001, "loan_messages.parquet"))
    assert glob.glob(pattern) == [os.path.join(sf0001, "loan_messages.parquet")]


def test_jdbc_predicates_cover_every_key_once(spark):
    keys = [f"call_{i}" for i in range(25)] + ["call_x", None]
    df = spark.createDataFrame([(k,) for k in keys], "call_id string")
    hits = 0
    for pred in jdbc.prefix_predicates("call_id"):
        sql_pred = pred.replace("SUBSTR", "substr").replace("LENGTH", "length")
        hits += df.where(F.expr(sql_pred)).count()
    assert hits == len(keys)
    assert "createTableColumnTypes" in jdbc.write_options()


def test_load_times_from_csv_are_compared_as_times(spark, scratch_dir):
    from lendlake.plans.inputs import with_load_time
    from lendlake.sources.tables import read_table, write_csv

    path = f"{scratch_dir}/reloads.csv"
    write_csv(spark.createDataFrame([("early", "2026-05-31 9:00:00"), ("late", "2026-05-31 10:00:00")], "file_name string, loaded_at string"), path)
    newest = with_load_time(read_table(spark, path, ["file_name", "loaded_at"])).orderBy("loaded_at", ascending=False).first()
    assert newest.file_name == "late"

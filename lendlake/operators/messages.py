"""Loan-application messages read from a Kafka topic.

A record's ``value`` holds one UTF-8 JSON document.  It is parsed once with
``from_json`` against the fixed message schema: a leaf of the wrong type
becomes NULL while its siblings survive, and text that is not a JSON object
parses to NULL fields, so no record can fail a job.  The flat layer has one
row per element of ``documents``; an application with two documents, or
republished twice, therefore counts twice in everything built on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions.parsing import parse_iso_z_timestamp, whole_seconds_between
from lendlake.schemas import DOCUMENT_FIELDS, FLAT_MESSAGE_FIELDS, MESSAGE_SCHEMA
from lendlake.session import keep_last_of_repeated_keys

NOT_JSON = "not_json"
NO_DOCUMENTS = "no_documents"
EMPTY_DOCUMENTS = "empty_documents"

# Top-level fields of a message; any other name is drift.
EXPECTED_FIELDS = [
    "application_id",
    "customer",
    "loan",
    "scoring",
    "documents",
    "decision_status",
    "submitted_at",
]
OBJECT_FIELDS = ["customer", "loan", "scoring"]
ARRAY_FIELDS = ["documents"]
STRING_FIELDS = [
    "application_id",
    "decision_status",
    "submitted_at",
    "customer.customer_id",
    "customer.region",
    "scoring.risk_level",
]
WHOLE_NUMBER_FIELDS = ["loan.amount", "loan.term_months", "scoring.score"]

VERIFIED = "verified"
PASSPORT = "passport"
INCOME_PROOFS = ["payslip", "income_statement"]

# Record columns kept next to the parsed message.
RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp"]

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
ID_SCHEMA = T.StructType([T.StructField("application_id", T.StringType())])


def decode_values(records: DataFrame) -> DataFrame:
    """Kafka bytes -> UTF-8 text in ``json_value``; keeps the record's position and time."""
    keep = [c for c in RECORD_COLUMNS if c in records.columns]
    return records.select(*keep, F.col("value").cast("string").alias("json_value"))


def with_json_object(frame: DataFrame, text: str, schema: T.StructType, name: str) -> DataFrame:
    """Adds column ``name``: the JSON object that ``text`` holds, NULL when the text is not exactly one object.

    A parser that expects an object stops at its end and passes over
    whatever follows. The text is therefore read as the first of two elements
    of an array, the second being an object with the text's own hash: text
    that ends the array early, or brings elements of its own, never has that
    second element. ``schema`` must have a text field ``application_id``.

    The parsed value is produced by a one-element ``explode``: the optimizer
    prunes and copies a ``from_json`` into every expression that reads one
    of its fields, which would parse a message once per field used; behind a
    generator it is one value that all later expressions share.
    """
    keep_last_of_repeated_keys(frame.sparkSession)
    end = F.xxhash64(text).cast("string")
    array = F.concat(F.lit("["), text, F.lit(',{"application_id":"'), end, F.lit('"}]'))
    values = F.from_json(array, T.ArrayType(schema), STRICT_JSON)
    parsed = frame.select("*", F.explode(F.array(F.struct(values.alias("values"), end.alias("end")))).alias(name))
    whole = (F.size(f"{name}.values") == 2) & (F.col(f"{name}.values")[1]["application_id"] == F.col(f"{name}.end"))
    return parsed.withColumn(name, F.when(whole, F.col(f"{name}.values")[0]))


def parse_messages(records: DataFrame) -> DataFrame:
    """Decoded records with the message parsed into ``msg``, NULL when the value is not one JSON object."""
    return with_json_object(decode_values(records), "json_value", MESSAGE_SCHEMA, "msg")


def parsed_documents() -> Column:
    """Type and status of the elements of ``msg.documents``; an element that is no object, text included, has NULL fields."""

    def fields(document: Column) -> Column:
        is_object = F.schema_of_variant(document).startswith("OBJECT")
        return F.struct(*(F.when(is_object, F.try_variant_get(document, f"$.{name}", "string")).alias(name) for name in DOCUMENT_FIELDS))

    return F.transform("msg.documents", fields)


def flatten_messages(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``documents`` with the message's 11 leaves.

    A missing, NULL, non-array or empty ``documents`` gives no row; ``[null]``
    gives one row with NULL document fields.  ``keep`` lists record columns
    (such as ``partition`` and ``offset``) to carry onto every row.
    ``posexplode_outer`` with a non-NULL position keeps exactly the rows of
    ``explode`` while the plan parses each message only once.
    """
    keep = keep or []
    exploded = parsed.select(
        *keep, "msg", F.posexplode_outer(parsed_documents()).alias("document_pos", "document")
    ).where(F.col("document_pos").isNotNull())
    return exploded.select(*keep, *[F.col(path).alias(name) for name, path in FLAT_MESSAGE_FIELDS.items()])


def exploded_records(parsed: DataFrame) -> DataFrame:
    """Flat rows and the records that give none, from one pass over parsed records.

    ``is_flat`` tells the two apart.  Flat rows carry the record's partition
    and offset and the 11 flat columns; the other rows carry the reason and
    the raw value, which only they keep, so the pass stores no raw text for
    records that flatten.
    """
    exploded = parsed.select(
        "partition", "offset", "json_value", "msg", F.posexplode_outer(parsed_documents()).alias("document_pos", "document")
    )
    is_flat = F.col("document_pos").isNotNull()
    docs = F.col("msg.documents")
    reason = (
        F.when(is_flat, F.lit(None).cast("string"))
        .when(F.col("msg").isNull(), F.lit(NOT_JSON))
        .when(docs.isNull(), F.lit(NO_DOCUMENTS))
        .otherwise(F.lit(EMPTY_DOCUMENTS))
    )
    return exploded.select(
        is_flat.alias("is_flat"),
        "partition",
        "offset",
        *[F.col(path).alias(name) for name, path in FLAT_MESSAGE_FIELDS.items()],
        reason.alias("reason"),
        F.when(~is_flat, F.col("json_value")).alias("json_value"),
    )


def flat_from_exploded(exploded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The flat layer out of :func:`exploded_records`."""
    return exploded.where(F.col("is_flat")).select(*(keep or []), *FLAT_MESSAGE_FIELDS)


def quarantine_from_exploded(exploded: DataFrame) -> DataFrame:
    """The quarantined records out of :func:`exploded_records`."""
    return exploded.where(~F.col("is_flat")).select("partition", "offset", "reason", "application_id", "json_value")


def flat_layer(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Topic records -> the flat message layer."""
    return flatten_messages(parse_messages(records), keep)


def message_analytics(flat: DataFrame) -> DataFrame:
    """Mart of the flat layer per region, risk level and decision (counts flat rows)."""
    return flat.groupBy("region_code", "risk_level", "decision_status").agg(
        F.count(F.lit(1)).alias("applications_count"),
        F.round(F.avg("amount"), 2).alias("avg_amount"),
        F.sum("amount").cast("bigint").alias("total_amount"),
        F.round(F.avg("score"), 2).alias("avg_score"),
        F.round(F.avg("term_months"), 2).alias("avg_term_months"),
    )


def document_status_summary(flat: DataFrame) -> DataFrame:
    """Attached documents per type and status, and how many distinct applications carry each."""
    return flat.groupBy("document_type", "document_status").agg(
        F.count(F.lit(1)).alias("documents_count"),
        F.count_distinct("application_id").alias("applications_count"),
    )


def parse_quarantine(parsed: DataFrame) -> DataFrame:
    """Records that give no flat row, with the reason and the raw value.

    ``not_json`` when the value is not a JSON object, ``no_documents`` when
    ``documents`` is missing, NULL or not an array, ``empty_documents`` when
    it is empty.
    """
    return quarantine_from_exploded(exploded_records(parsed))


def _variant_type(path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(v, '$.{path}'))")


def _is_whole_number_literal(path: str) -> Column:
    kind = _variant_type(path)
    text = F.get_json_object(F.col("json_value"), f"$.{path}")
    return (kind == "BIGINT") | (kind.rlike(r"^DECIMAL\([0-9]+,0\)$") & text.rlike(r"^-?[0-9]+$"))


def schema_drift(records: DataFrame) -> DataFrame:
    """Unknown top-level fields and fields of the wrong JSON type, counted per field path.

    Each object value is parsed once into a VARIANT; field types are read
    from it without re-parsing.  Findings are counted with the least
    (partition, offset) as an example, in one aggregation.
    """
    decoded = with_json_object(decode_values(records), "json_value", ID_SCHEMA, "msg").where(F.col("msg").isNotNull())
    keyed = decoded.select(
        "partition",
        "offset",
        "json_value",
        F.json_object_keys("json_value").alias("keys"),
        F.expr("try_parse_json(json_value)").alias("v"),
    )
    expected = F.array(*[F.lit(f) for f in EXPECTED_FIELDS])

    def finding(kind: str, path: str, when: Column) -> Column:
        return F.when(when, F.struct(F.lit(kind).alias("finding"), F.lit(path).alias("field_path")))

    def present(path: str) -> Column:
        return _variant_type(path).isNotNull() & (_variant_type(path) != "VOID")

    wrong = []
    for path in OBJECT_FIELDS:
        wrong.append(finding("wrong_type", path, present(path) & ~_variant_type(path).startswith("OBJECT")))
    for path in ARRAY_FIELDS:
        wrong.append(finding("wrong_type", path, present(path) & ~_variant_type(path).startswith("ARRAY")))
    for path in STRING_FIELDS:
        wrong.append(finding("wrong_type", path, present(path) & (_variant_type(path) != "STRING")))
    for path in WHOLE_NUMBER_FIELDS:
        wrong.append(finding("wrong_type", path, present(path) & ~_is_whole_number_literal(path)))
    unknown = F.transform(
        F.array_distinct(F.array_except(F.col("keys"), expected)),
        lambda k: F.struct(F.lit("unknown_field").alias("finding"), k.alias("field_path")),
    )
    findings = F.concat(unknown, F.filter(F.array(*wrong), lambda f: f.isNotNull()))
    return (
        keyed.select("partition", "offset", F.explode(findings).alias("f"))
        .groupBy("f.finding", "f.field_path")
        .agg(F.count(F.lit(1)).alias("records_count"), F.min(F.struct("partition", "offset")).alias("ex"))
        .select(
            "finding",
            "field_path",
            "records_count",
            F.col("ex.partition").alias("example_partition"),
            F.col("ex.offset").alias("example_offset"),
        )
    )


def latest_per_application(records: DataFrame) -> DataFrame:
    """Current message per application id: the latest append time, ties to partition then offset."""
    parsed = parse_messages(records).where(F.col("msg.application_id").isNotNull())
    docs = F.col("msg.documents")
    latest = F.max(
        F.struct(
            "timestamp",
            "partition",
            "offset",
            F.col("msg.decision_status").alias("decision_status"),
            F.col("msg.customer.customer_id").alias("customer_id"),
            F.col("msg.loan.amount").alias("amount"),
            F.col("msg.scoring.score").alias("score"),
            F.when(docs.isNotNull(), F.size(docs)).alias("documents_count"),
        )
    )
    return (
        parsed.groupBy(F.col("msg.application_id").alias("application_id"))
        .agg(latest.alias("m"), F.count(F.lit(1)).alias("messages_count"))
        .select(
            "application_id",
            "m.partition",
            "m.offset",
            "m.timestamp",
            "m.decision_status",
            "m.customer_id",
            "m.amount",
            "m.score",
            "m.documents_count",
            "messages_count",
        )
    )


def document_completeness(parsed: DataFrame) -> DataFrame:
    """Whether the latest message of each application carries a verified passport and a verified proof of income."""

    def has_verified(*kinds: str) -> Column:
        found = F.exists(parsed_documents(), lambda d: F.coalesce(d["type"].isin(*kinds) & (d["status"] == VERIFIED), F.lit(False)))
        return F.coalesce(found, F.lit(False))

    latest = F.max(
        F.struct(
            "timestamp",
            "partition",
            "offset",
            F.col("msg.decision_status").alias("decision_status"),
            has_verified(PASSPORT).alias("has_verified_passport"),
            has_verified(*INCOME_PROOFS).alias("has_verified_income"),
        )
    )
    return (
        parsed.where(F.col("msg.application_id").isNotNull())
        .groupBy(F.col("msg.application_id").alias("application_id"))
        .agg(latest.alias("m"))
        .select("application_id", "m.*")
        .drop("timestamp")
        .withColumn("is_complete", F.col("has_verified_passport") & F.col("has_verified_income"))
    )


def first_per_application(parsed: DataFrame) -> DataFrame:
    """First message per application id: the least append time, ties to partition then offset."""
    first = F.min(
        F.struct("timestamp", "partition", "offset", F.col("msg.decision_status").alias("decision_status"))
    )
    return (
        parsed.where(F.col("msg.application_id").isNotNull())
        .groupBy(F.col("msg.application_id").alias("application_id"))
        .agg(first.alias("m"))
        .select("application_id", "m.partition", "m.offset", "m.timestamp", "m.decision_status")
    )


def decision_changes(records: DataFrame) -> DataFrame:
    """Applications whose decision differs between their messages, with first and latest decision."""
    parsed = parse_messages(records).where(F.col("msg.application_id").isNotNull())
    decision = F.col("msg.decision_status")
    order = F.struct("timestamp", "partition", "offset", decision.alias("d"))
    per_app = parsed.groupBy(F.col("msg.application_id").alias("application_id")).agg(
        F.min(order).alias("first"),
        F.max(order).alias("last"),
        F.count(F.lit(1)).alias("records_count"),
        (F.count_distinct(decision) + F.max(F.when(decision.isNull(), 1).otherwise(0))).cast("bigint").alias(
            "decisions_count"
        ),
    )
    return per_app.where(F.col("decisions_count") >= 2).select(
        "application_id",
        F.col("first.d").alias("first_decision"),
        F.col("last.d").alias("last_decision"),
        "records_count",
        "decisions_count",
    )


def customer_region_conflicts(records: DataFrame) -> DataFrame:
    """Customers whose messages name two or more regions."""
    parsed = parse_messages(records).where(F.col("msg.customer.customer_id").isNotNull())
    region = F.col("msg.customer.region")
    return (
        parsed.groupBy(F.col("msg.customer.customer_id").alias("customer_id"))
        .agg(
            F.count_distinct(region).alias("regions_count"),
            F.count(F.lit(1)).alias("records_count"),
            F.min(region).alias("first_region"),
        )
        .where(F.col("regions_count") >= 2)
    )


def republished_copies(records: DataFrame) -> DataFrame:
    """Values published in two or more records with identical bytes.

    Records are grouped on the SHA-256 of their bytes, so the shuffle moves
    64-character digests and ids, never the (possibly large) values.
    """
    values = records.select(F.sha2("value", 256).alias("value_sha256"), "timestamp", F.col("value").cast("string").alias("json_value"))
    parsed = with_json_object(values, "json_value", ID_SCHEMA, "msg")
    keyed = parsed.select("value_sha256", "timestamp", F.col("msg.application_id").alias("application_id"))
    return (
        keyed.groupBy("value_sha256")
        .agg(
            F.count(F.lit(1)).alias("copies_count"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.max("application_id").alias("application_id"),
        )
        .where(F.col("copies_count") >= 2)
        .select("application_id", "copies_count", "first_timestamp", "last_timestamp", "value_sha256")
    )


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, next offset to resume from, gaps and time bounds."""
    return (
        records.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records_count"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("min_timestamp"),
            F.max("timestamp").alias("max_timestamp"),
        )
        .select(
            "topic",
            "partition",
            "records_count",
            "min_offset",
            "max_offset",
            (F.col("max_offset") + 1).alias("next_offset"),
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records_count")).alias("gaps_count"),
            "min_timestamp",
            "max_timestamp",
        )
    )


def from_offsets(records: DataFrame, start_offsets: dict[int, int] | None) -> DataFrame:
    """Records at or after their partition's stored start offset (all records of other partitions).

    The condition is a plain disjunction on ``partition`` and ``offset``, so
    it is pushed down to the scan.
    """
    start_offsets = start_offsets or {}
    cond = None
    for partition, start in sorted(start_offsets.items()):
        term = (F.col("partition") == partition) & (F.col("offset") >= start)
        cond = term if cond is None else cond | term
    if start_offsets:
        others = ~F.col("partition").isin(list(start_offsets))
        cond = cond | others
        records = records.where(cond)
    return records.select(
        "partition", "offset", "timestamp", F.col("value").cast("string").alias("json_value")
    )


def with_submitted_ts(parsed: DataFrame) -> DataFrame:
    """Adds ``submitted_ts`` (submitted_at read exactly as ``yyyy-MM-ddTHH:mm:ssZ``) and ``delay_sec``."""
    return parsed.withColumn("submitted_ts", parse_iso_z_timestamp("msg.submitted_at")).withColumn(
        "delay_sec", whole_seconds_between("timestamp", "submitted_ts")
    )


def late_arrivals(records: DataFrame, threshold_sec: int = 3600) -> DataFrame:
    """Records appended more than ``threshold_sec`` after their submission time."""
    timed = with_submitted_ts(parse_messages(records)).where(F.col("submitted_ts").isNotNull())
    return timed.where(F.col("delay_sec") > threshold_sec).select(
        "partition",
        "offset",
        F.col("msg.application_id").alias("application_id"),
        "submitted_ts",
        "timestamp",
        "delay_sec",
    )


def ingest_lag_quantiles(records: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of append delay per region."""
    timed = with_submitted_ts(parse_messages(records)).where(F.col("submitted_ts").isNotNull())
    q = F.percentile_approx("delay_sec", [0.5, 0.9, 0.99], accuracy)
    return (
        timed.groupBy(F.col("msg.customer.region").alias("region_code"))
        .agg(F.count(F.lit(1)).alias("records_count"), q.alias("q"))
        .select(
            "region_code",
            "records_count",
            F.col("q")[0].cast("double").alias("p50_delay_sec"),
            F.col("q")[1].cast("double").alias("p90_delay_sec"),
            F.col("q")[2].cast("double").alias("p99_delay_sec"),
        )
    )


def hourly_decisions(parsed: DataFrame) -> DataFrame:
    """Messages per submission hour and decision (records without a readable time are left out)."""
    timed = parsed.withColumn("submitted_ts", parse_iso_z_timestamp("msg.submitted_at")).where(
        F.col("submitted_ts").isNotNull()
    )
    return (
        timed.groupBy(F.window("submitted_ts", "1 hour").alias("w"), F.col("msg.decision_status").alias("decision_status"))
        .agg(F.count(F.lit(1)).alias("messages_count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "decision_status",
            "messages_count",
        )
    )


def encode_messages(typed: DataFrame) -> DataFrame:
    """Typed application lines -> one JSON loan message per line (``application_id``, ``value``).

    NULL fields are left out of the JSON; nested objects are always
    present, possibly empty; non-ASCII text is written unescaped.  The one
    document is a passport whose status follows the decision.
    """
    status = (
        F.when(F.col("is_approved") == 1, F.lit("verified"))
        .when(F.col("is_rejected") == 1, F.lit("rejected"))
        .otherwise(F.lit("pending"))
    )
    message = F.struct(
        F.col("application_id"),
        F.struct(F.col("customer_id"), F.col("region_code").alias("region")).alias("customer"),
        F.struct(
            F.col("requested_amount").try_cast("bigint").alias("amount"),
            F.col("term_months"),
        ).alias("loan"),
        F.struct(F.col("credit_score").alias("score"), F.col("risk_level")).alias("scoring"),
        F.array(F.struct(F.lit("passport").alias("type"), status.alias("status"))).alias("documents"),
        F.col("decision_status"),
        F.date_format("event_ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("submitted_at"),
    )
    return typed.select("application_id", F.to_json(message).alias("value"))

"""Column layouts and schemas of the raw inputs and the layers built from them."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of one line of the loan-applications CSV, in file order.
APPLICATION_COLUMNS = [
    "application_id",
    "event_time",
    "customer_id",
    "region_code",
    "product_type",
    "requested_amount",
    "term_months",
    "credit_score",
    "risk_level",
    "decision_status",
    "approved_amount",
    "channel",
    "employee_review_flag",
    "processing_time_sec",
]

# Columns of one line of the calls CSV (the keyed call table), in file order.
CALL_COLUMNS = [
    "call_id",
    "call_time",
    "client_id",
    "region_code",
    "campaign_type",
    "call_status",
    "client_response",
    "duration_sec",
    "follow_up_required",
]

# Kafka record columns as a topic hands them out.
KAFKA_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def text_schema(columns: list[str]) -> T.StructType:
    """All-text schema for a raw file, so reading never infers or rejects a value."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


APPLICATION_TEXT_SCHEMA = text_schema(APPLICATION_COLUMNS)
CALL_TEXT_SCHEMA = text_schema(CALL_COLUMNS)

# Fixed schema of a loan-application message.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("application_id", T.StringType()),
        T.StructField(
            "customer",
            T.StructType([T.StructField("customer_id", T.StringType()), T.StructField("region", T.StringType())]),
        ),
        T.StructField(
            "loan",
            T.StructType([T.StructField("amount", T.IntegerType()), T.StructField("term_months", T.IntegerType())]),
        ),
        T.StructField(
            "scoring",
            T.StructType([T.StructField("score", T.IntegerType()), T.StructField("risk_level", T.StringType())]),
        ),
        T.StructField(
            "documents",
            # Elements may be anything: one odd element must not cost the others.
            T.ArrayType(T.VariantType()),
        ),
        T.StructField("decision_status", T.StringType()),
        T.StructField("submitted_at", T.StringType()),
    ]
)

# Fields of an element of ``documents``.
DOCUMENT_FIELDS = ["type", "status"]

# Leaves of a message and their names in the flat layer.
FLAT_MESSAGE_FIELDS = {
    "application_id": "msg.application_id",
    "customer_id": "msg.customer.customer_id",
    "region_code": "msg.customer.region",
    "amount": "msg.loan.amount",
    "term_months": "msg.loan.term_months",
    "score": "msg.scoring.score",
    "risk_level": "msg.scoring.risk_level",
    "document_type": "document.type",
    "document_status": "document.status",
    "decision_status": "msg.decision_status",
    "submitted_at": "msg.submitted_at",
}
FLAT_MESSAGE_COLUMNS = list(FLAT_MESSAGE_FIELDS)

"""Explicit schemas for the stored tables and their embedded JSON."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
TIMESTAMP = TimestampType()


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def make_string_struct(*names: str) -> StructType:
    """Build a struct whose fields are all strings."""
    return make_struct(**dict.fromkeys(names, STRING))


RESPONSE_PAGES = make_struct(
    page_id=LongType(),
    form_id=STRING,
    run_date=DateType(),
    page_no=IntegerType(),
    fetched_at=TIMESTAMP,
    http_status=IntegerType(),
    body=STRING,
)
FORM_DEFINITIONS = make_struct(
    fetch_id=LongType(),
    form_id=STRING,
    run_date=DateType(),
    fetched_at=TIMESTAMP,
    http_status=IntegerType(),
    body=STRING,
)

BRONZE_RESPONSES = make_string_struct(
    "landing_id", "landed_at", "submitted_at", "ingested_at", "metadata", "answers"
)
BRONZE_QUESTIONS = make_string_struct(
    "question_id",
    "question_title",
    "question_ref",
    "question_properties",
    "question_required",
    "question_type",
)

SILVER_ANSWERS = make_string_struct(
    "landing_id", "question_id", "question_ref", "answer_type", "answer_value"
)
SILVER_SUBMISSIONS = make_struct(
    landing_id=STRING,
    landed_at_ts=TIMESTAMP,
    submitted_at_ts=TIMESTAMP,
    ingested_at_ts=TIMESTAMP,
    form_source=STRING,
    utm_source=STRING,
    utm_medium=STRING,
    utm_campaign=STRING,
)
SILVER_QUESTIONS = make_string_struct(
    "question_id",
    "question_ref",
    "question_title",
    "question_required",
    "question_type",
    "question_description",
    "question_title_short",
)

CALL_BOOKINGS = make_struct(
    booking_id=LongType(),
    invitee_email=STRING,
    booked_at=TIMESTAMP,
    call_at=TIMESTAMP,
    status=STRING,
    updated_at=TIMESTAMP,
)
AD_SPEND = make_struct(
    ad_id=LongType(),
    spend_date=DateType(),
    utm_source=STRING,
    utm_campaign=STRING,
    impressions=LongType(),
    link_clicks=LongType(),
    spend=DecimalType(12, 2),
    reported_at=TIMESTAMP,
)

TABLES = {
    "response_pages": RESPONSE_PAGES,
    "form_definitions": FORM_DEFINITIONS,
    "bronze_responses": BRONZE_RESPONSES,
    "bronze_questions": BRONZE_QUESTIONS,
    "form_answers": SILVER_ANSWERS,
    "form_submissions": SILVER_SUBMISSIONS,
    "call_bookings": CALL_BOOKINGS,
    "ad_spend": AD_SPEND,
}

# Schemas for the raw API payloads. Nested values declared as strings are kept as raw JSON.
PAGE_HEADER = make_struct(total_items=DoubleType())
PAGE_ITEM = make_string_struct(
    "landing_id", "landed_at", "submitted_at", "metadata", "answers"
)
FORM_FIELD = make_struct(
    id=STRING,
    title=STRING,
    ref=STRING,
    type=STRING,
    properties=STRING,
    validations=make_struct(required=BooleanType()),
)

# Schemas for the JSON string columns in the bronze tables.
ANSWER = make_struct(
    field=make_string_struct("id", "type", "ref"),
    type=STRING,
    text=STRING,
    email=STRING,
    number=DoubleType(),
    boolean=BooleanType(),
    date=STRING,
    phone_number=STRING,
    file_url=STRING,
    choice=make_string_struct("label", "other"),
)
MULTI_CHOICE_ANSWER = make_struct(
    field=make_string_struct("ref"),
    type=STRING,
    choices=make_struct(labels=ArrayType(STRING), other=STRING),
)
METADATA = make_string_struct(
    "user_agent", "platform", "referer", "network_id", "browser"
)
CHOICE_OPTION = make_string_struct("id", "ref", "label")

"""Declared schemas of the inputs and of the tables shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
BOOLEAN = BooleanType()
SHORT = ShortType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)

# Maximum length, in characters, of each string column in an extract.
COLUMN_WIDTHS = {
    "txn_id": 36,
    "txn_date": 10,
    "post_date": 10,
    "txn_desc": 100,
    "cust_key": 16,
}


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def require_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Return ``df`` if its column names, types and order match ``expected``; otherwise raise ``ValueError``."""
    if df.schema.simpleString() != expected.simpleString():
        raise ValueError(
            f"the source is {df.schema.simpleString()} but was declared as {expected.simpleString()}"
        )
    return df


RAW_TXN = record(
    txn_id=STRING,
    txn_date=STRING,
    post_date=STRING,
    txn_amt=AMOUNT,
    txn_desc=STRING,
    cust_key=STRING,
)
MESSAGE = record(
    record(
        msg_id=LONG, msg_kind=STRING, sent_at=TIMESTAMP_NTZ, received_at=TIMESTAMP_NTZ
    ),
    RAW_TXN,
)
CSV_LINE = record(file_id=LONG, line_no=INT, line_text=STRING)
MERCHANT_LABEL = record(txn_desc=STRING, category=STRING, labelled_on=DATE)
RAW_RULE = record(rule_name=STRING, priority=INT, regex=STRING)
ERASURE_REQUEST = record(request_id=LONG, cust_key=STRING, requested_on=DATE)
HOLIDAY_NOTICE = record(holiday_date=DATE, holiday_name=STRING)

CALENDAR_FLAGS = record(cal_day=DATE, is_nonworking=STRING)
CALENDAR_ORDINALS = record(cal_day=DATE, seq=INT, wk_seq=INT)
CALENDAR = record(CALENDAR_FLAGS, seq=INT, wk_seq=INT)
RULE = record(record(rule_no=INT), RAW_RULE)

BRONZE = record(
    txn_id=STRING,
    txn_date=DATE,
    post_date=DATE,
    txn_amt=AMOUNT,
    txn_desc=STRING,
    cust_key=STRING,
)
MONTHLY_BRONZE = record(BRONZE, txn_month=STRING)
DELIVERED_BRONZE = record(record(file_id=LONG), BRONZE)
SILVER = record(
    txn_id=STRING,
    txn_date=DATE,
    post_date=DATE,
    txn_amt=AMOUNT,
    desc_cleaned=STRING,
    cust_key=STRING,
)
GOLD = record(
    txn_id=STRING,
    txn_date=DATE,
    post_date=DATE,
    delay=INT,
    txn_amt=AMOUNT,
    txn_desc=STRING,
    cust_key=STRING,
)
LIVE_GOLD = record(GOLD, last_msg_id=LONG, last_msg_kind=STRING)
PANEL = record(
    cust_key=STRING,
    n=SHORT,
    last_day_of_curr_wk=DATE,
    total_spent_amt=TOTAL,
    total_active_days=INT,
    total_txn_cnt=INT,
)
TXN_HISTORY = record(
    record(txn_id=STRING, version_no=INT, msg_id=LONG, msg_kind=STRING),
    BRONZE[1:],
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
    is_current=BOOLEAN,
)

REJECTED_TXN = record(RAW_TXN, reject_reason=STRING)
REJECTED_SILVER = record(SILVER, reject_reason=STRING)
REJECTED_RULE = record(RAW_RULE, reject_reason=STRING)
REJECTED_LINE = record(
    file_id=LONG, file_path=STRING, line_text=STRING, reject_reason=STRING
)
REJECTED_MESSAGE = record(MESSAGE, reject_reason=STRING)

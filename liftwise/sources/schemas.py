"""Input table schemas. The first column of each table is its ID column."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


_PROFILE_FIELDS = _fields(
    signup_date=DateType(),
    ab_group=StringType(),
    channel=StringType(),
    platform=StringType(),
    region=StringType(),
    age_group=StringType(),
)
_ARRIVAL_FIELDS = _fields(received_at=TimestampNTZType())

USERS = StructType(_fields(user_id=LongType()) + _PROFILE_FIELDS)

EVENTS = StructType(
    _fields(
        event_id=LongType(),
        user_id=LongType(),
        event_time=TimestampNTZType(),
        event_name=StringType(),
    )
)

PAYMENTS = StructType(
    _fields(
        transaction_id=LongType(),
        user_id=LongType(),
        payment_date=DateType(),
        amount=DecimalType(18, 2),
        product_type=StringType(),
    )
)

# Schemas of the three analysis inputs, keyed by CSV file or folder name.
ANALYSIS_INPUTS = {"users": USERS, "events": EVENTS, "payments": PAYMENTS}

# Warehouse fact tables also include an arrival timestamp.
DELIVERED_EVENTS = StructType(EVENTS.fields + _ARRIVAL_FIELDS)
DELIVERED_PAYMENTS = StructType(PAYMENTS.fields + _ARRIVAL_FIELDS)

USER_UPDATES = StructType(
    _fields(
        update_id=LongType(),
        user_id=LongType(),
        updated_at=TimestampNTZType(),
        is_deleted=BooleanType(),
    )
    + _PROFILE_FIELDS
)

SHOP_ORDERS = StructType(
    _fields(
        order_id=LongType(),
        user_id=LongType(),
        order_date=DateType(),
        amount=DecimalType(18, 2),
    )
)

RAW_LINES = StructType(
    _fields(
        line_id=LongType(),
        file_name=StringType(),
        line_no=LongType(),
        line_text=StringType(),
    )
)

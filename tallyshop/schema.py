"""Schemas, grains and value lists shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Columns of the hour-partitioned raw event archive, in the archive's order.
RAW_EVENTS = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("minutes", T.IntegerType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("visit_origin", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("shipment_type", T.StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_EVENTS.fields]
ARCHIVE_PARTITION = ["year", "month", "day", "hour"]

# A topic record as a stream reader receives it.
TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("message_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]

# The 13 fields of a wire message, in wire order, with their decoded types.
MESSAGE_FIELDS: list[tuple[str, str]] = [
    ("messageId", "bigint"),
    ("timestamp", "bigint"),
    ("visitOrigin", "string"),
    ("deviceType", "string"),
    ("os", "string"),
    ("location", "string"),
    ("department", "string"),
    ("productId", "bigint"),
    ("quantity", "int"),
    ("action", "string"),
    ("transactionId", "bigint"),
    ("paymentType", "string"),
    ("shipmentType", "string"),
]

# Wire field -> archive column.
WIRE_TO_ARCHIVE = {
    "messageId": "message_id",
    "timestamp": "timestamp",
    "visitOrigin": "visit_origin",
    "deviceType": "device_type",
    "os": "os",
    "location": "location",
    "department": "department",
    "productId": "product_id",
    "quantity": "quantity",
    "action": "action",
    "transactionId": "transaction_id",
    "paymentType": "payment_type",
    "shipmentType": "shipment_type",
}

# Rows written into the stored aggregate views: one per key per batch write.
VIEW_WRITES = T.StructType(
    [
        T.StructField("view", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)
VIEW_WRITE_COLUMNS = [f.name for f in VIEW_WRITES.fields]
VIEW_KEYS = ["year", "month", "day", "hour", "location"]
VIEW_STORE_PARTITION = ["view"]


@dataclass(frozen=True)
class Grain:
    """One stored quantity view: its name, its keys, and its grouping id.

    The grouping id is the 5-bit number Spark's ``grouping_id()`` gives over
    ``VIEW_KEYS`` when this grain's keys are kept and the others rolled up.
    """

    view: str
    keys: tuple[str, ...]

    @property
    def gid(self) -> int:
        bits = 0
        for col in VIEW_KEYS:
            bits = (bits << 1) | (0 if col in self.keys else 1)
        return bits


# The nine grains the stores maintain, finest first.
GRAINS: list[Grain] = [
    Grain("events_per_location_per_hour", ("year", "month", "day", "hour", "location")),
    Grain("events_per_location_per_day", ("year", "month", "day", "location")),
    Grain("events_per_location_per_month", ("year", "month", "location")),
    Grain("events_per_location_per_year", ("year", "location")),
    Grain("events_per_location", ("location",)),
    Grain("events_per_year", ("year",)),
    Grain("events_per_month", ("year", "month")),
    Grain("events_per_day", ("year", "month", "day")),
    Grain("events_per_hour", ("year", "month", "day", "hour")),
]
GRAIN_BY_VIEW = {g.view: g for g in GRAINS}
SPEED_SUFFIX = "_speed"
COUNTER_VIEWS = [g.view for g in GRAINS]
SPEED_VIEWS = [g.view + SPEED_SUFFIX for g in GRAINS]

# The three per-location batch views derived from the hourly batch view.
BATCH_VIEWS = ["events_per_location_per_day", "events_per_location_per_month", "events_per_location_per_year"]

# Products of department i have ids from max(1, 5000 * i) to that base plus this span.
PRODUCT_ID_SPAN = 4997

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

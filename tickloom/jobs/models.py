"""Record models and input schemas used by the jobs."""

from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tickloom.model import Model, column, embedded

READING_EXTRA = (
    StructType()
    .add("fw", StringType())
    .add("retries", LongType())
    .add("flags", ArrayType(StringType()))
)
USER_JSON = StructType().add("abc", LongType()).add("xyz", StringType())

READING = Model(
    "Reading",
    (
        column("reading_id", "long", keep_zero=True),
        column("device", "symbol", indexed=True),
        column("site", "symbol", indexed=True),
        column("ts", "timestamp", designated=True),
        column("temperature", "double", keep_zero=True),
        column("humidity", "float"),
        column("pulses", "long", keep_zero=True),
        column("rpm", "int"),
        column("battery", "short"),
        column("rssi", "byte"),
        column("grade", "char"),
        column("alarm", "boolean"),
        column("note", "string"),
        column("calibrated", "date"),
        column("booted", "timestamp"),
        column("frame", "binary"),
        column("extra", "json", shape=READING_EXTRA),
        column("trace", "uuid"),
    ),
    partition_by="DAY",
)

DEVICE_STATUS = Model(
    "DeviceStatus",
    (
        column("report_id", "long", keep_zero=True),
        column("device", "symbol"),
        column("mode", "symbol"),
        column("temp_offset", "double"),
        column("uptime", "long", "uptime_s"),
        column("built_ms", "date", "built"),
        *embedded(
            "net",
            "net_",
            (
                column("carrier", "symbol"),
                column("drops", "int", keep_zero=True),
                *embedded(
                    "peer",
                    "peer_",
                    (column("address", "string"), column("port", "int")),
                ),
            ),
        ),
        column("tags", "json", shape=ArrayType(StringType())),
    ),
    partition_by="DAY",
)

USER = Model(
    "User",
    (
        column("record_id", "long", keep_zero=True),
        column("name", "string"),
        column("email", "symbol"),
        column("email_me_2", "string"),
        column("age", "short"),
        column("long_number", "long", "long_num"),
        column("birthday", "timestamp"),
        column("ts", "timestamp", designated=True),
        column("body", "binary"),
        *embedded(
            "options",
            "opts_",
            (column("max_age", "long"), column("length_max", "string")),
        ),
        column("json_field", "json", shape=USER_JSON),
    ),
    partition_by="DAY",
    max_uncommitted_rows=40_000,
    commit_lag="240s",
)

HTTP_REQUEST = Model(
    "HTTPRequest",
    (
        column("row_id", "long", keep_zero=True),
        column("host", "symbol"),
        column("route", "symbol"),
        column("status", "short"),
        column("bytes_out", "long", keep_zero=True),
        column("latency_ms", "double"),
        column("cached", "boolean", keep_zero=True),
        column("retries", "byte"),
        column("tier", "char"),
        column("trace", "uuid"),
        column("ts", "timestamp", designated=True),
    ),
    partition_by="DAY",
)

APP_LOG = Model(
    "AppLog",
    (
        column("host", "symbol"),
        column("level", "symbol"),
        column("job", "symbol"),
        column("message", "string"),
        column("code", "long"),
    ),
    partition_by="DAY",
)

EVENT = Model(
    "Event",
    (
        column("event_id", "long", keep_zero=True),
        column("ts", "timestamp", designated=True),
        column("user_id", "long", keep_zero=True),
        column("event_type", "symbol"),
        column("value", "double"),
        column("props", "string"),
    ),
    partition_by="DAY",
)

DOCUMENT = Model(
    "Document",
    (
        column("doc_id", "long", keep_zero=True),
        column("lang", "symbol"),
        column("source", "symbol"),
        column("text", "string"),
        column("n_chars", "long"),
    ),
)

# Models for the declared tables in the raw feed.
FEED_MODELS = (READING, HTTP_REQUEST)
# Sort keys that order the raw feed lines by arrival.
ARRIVAL_ORDER = ("received_at", "line_id")

# Streaming inputs need explicit schemas because a stream may start before there is a file to infer one from.
STREAM_SCHEMAS = {
    "sensor_readings": """
        reading_id bigint, received_at timestamp_ntz, device string, site string, ts timestamp_ntz,
        temperature double, humidity float, pulses bigint, rpm smallint, battery tinyint, rssi tinyint, grade int,
        alarm boolean, note string, calibrated timestamp_ntz, booted timestamp_ntz, frame binary,
        extra struct<fw string, retries bigint, flags array<string>>, trace string
    """,
    "status_reports": """
        report_id bigint, received_at timestamp_ntz, device string, mode string, temp_offset double, uptime int,
        built_ms bigint, net struct<carrier string, drops smallint, peer struct<address string, port int>>,
        tags array<string>, debug string
    """,
    "user_records": """
        record_id bigint, received_at timestamp_ntz, ignored_field string, name string, email string,
        email_me_2 string, age smallint, long_number bigint, birthday timestamp_ntz, ts timestamp_ntz, body binary,
        options struct<max_age bigint, length_max string>, json_field struct<abc bigint, xyz string>
    """,
    "feed_lines": "line_id bigint, received_at timestamp_ntz, sender string, line string",
    "spool_chunks": "chunk_id bigint, conn_id bigint, content string",
    "batch_records": """
        record_id bigint, batch_id bigint, received_at timestamp_ntz, type_name string, overrides array<string>,
        cells array<struct<path string, value string>>
    """,
}

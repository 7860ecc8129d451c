"""Declared schemas of the inputs and outputs.  Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

LINE_SOURCE = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

USER_MESSAGES = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("user_id", T.StringType(), False),
        T.StructField("message", T.StringType(), True),
        T.StructField("event_ms", T.LongType(), False),
    ]
)

# The 35 columns of the asset inventory row, all strings, in table order.
INVENTORY_COLUMNS = [
    "asset_id", "name", "ips", "ip_address", "mac", "type", "os_info", "physical_address",
    "attribution_group", "collection_time", "engine_room", "engine_box", "manufacturers", "sn",
    "model", "business_system", "responsible_person", "telephone", "asset_desc",
    "confidentiality", "integrality", "usability", "importance", "is_permitted",
    "backup_field_1", "backup_field_2", "backup_field_3", "asset_ip", "longitude", "latitude",
    "responsible_unit", "responsible_department", "responsible_group", "asset_source_time",
    "access",
]

INVENTORY = T.StructType([T.StructField(c, T.StringType(), True) for c in INVENTORY_COLUMNS])

# Columns of the inventory that the alarm rules and the upsert touch.
INVENTORY_RULE_COLUMNS = [
    "asset_id", "ips", "ip_address", "os_info", "collection_time", "type",
    "attribution_group", "responsible_person", "is_permitted",
]

SCAN_TASKS = T.StructType(
    [
        T.StructField("task_id", T.StringType(), False),
        T.StructField("task_name", T.StringType(), True),
        T.StructField("task_state", T.IntegerType(), True),
        T.StructField("create_time", T.StringType(), True),
        T.StructField("finish_time", T.StringType(), True),
    ]
)

IP_RANGES = T.StructType(
    [
        T.StructField("ip_start", T.LongType(), False),
        T.StructField("country", T.StringType(), True),
        T.StructField("area", T.StringType(), True),
    ]
)

LABEL_DEFS = T.StructType(
    [
        T.StructField("id", T.IntegerType(), False),
        T.StructField("label_1", T.StringType(), False),
        T.StructField("label_2", T.StringType(), True),
    ]
)

LABEL_KEYWORDS = T.StructType(
    [
        T.StructField("label_id", T.IntegerType(), False),
        T.StructField("keyword", T.StringType(), True),
    ]
)

IP_BLACKLIST = T.StructType([T.StructField("ip", T.StringType(), False)])

COMPONENT = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("port", T.StringType(), True),
        T.StructField("version", T.StringType(), True),
    ]
)
COMPONENTS = T.ArrayType(COMPONENT, True)

# Scan message envelope: every field is read as text so that ResourceInfo can
# be an object or a string holding JSON, and TaskID a number or a string.
SCAN_ENVELOPE = T.StructType(
    [
        T.StructField("ResourceName", T.StringType(), True),
        T.StructField("TaskID", T.StringType(), True),
        T.StructField("ScanTime", T.StringType(), True),
        T.StructField("ResourceInfo", T.StringType(), True),
    ]
)

SCAN_PAYLOAD = T.StructType(
    [
        T.StructField("DeviceIPAddress", T.StringType(), True),
        T.StructField("IPAddressOwnership", T.StringType(), True),
        T.StructField("DeviceType", T.StringType(), True),
        T.StructField("OSInfo", T.StringType(), True),
        T.StructField("SystemFingerprintInfo", T.StringType(), True),
        T.StructField("Running", T.StringType(), True),
        T.StructField("OpenServiceOfPort", T.StringType(), True),
        T.StructField("MessageOrientedMiddleware", T.StringType(), True),
        T.StructField("DataBaseInfo", T.StringType(), True),
    ]
)

RAW_COMPONENTS = T.ArrayType(
    T.StructType(
        [
            T.StructField("Name", T.StringType(), True),
            T.StructField("Port", T.StringType(), True),
            T.StructField("Version", T.StringType(), True),
        ]
    ),
    True,
)

PARSED_SCAN_COLUMNS = [
    "seq", "resource_name", "task_id", "scan_time", "ip", "ip_address_ownership", "device_type",
    "os_info", "system_fingerprint_info", "running", "open_services", "middleware", "databases",
]

# Change-capture envelope.  Images stay text so one reader serves any table.
CHANGE_SOURCE = T.StructType(
    [
        T.StructField("version", T.StringType(), True),
        T.StructField("connector", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("ts_ms", T.LongType(), True),
        T.StructField("db", T.StringType(), True),
        T.StructField("table", T.StringType(), True),
        T.StructField("server_id", T.LongType(), True),
        T.StructField("file", T.StringType(), True),
        T.StructField("pos", T.LongType(), True),
        T.StructField("row", T.IntegerType(), True),
        T.StructField("thread", T.LongType(), True),
    ]
)

CHANGE_ENVELOPE = T.StructType(
    [
        T.StructField("before", T.StringType(), True),
        T.StructField("after", T.StringType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("ts_ms", T.LongType(), True),
        T.StructField("source", CHANGE_SOURCE, True),
    ]
)

USER_ROW = T.StructType(
    [T.StructField("id", T.IntegerType(), True), T.StructField("name", T.StringType(), True)]
)

TABLE_SCHEMAS = {
    "scan_messages": LINE_SOURCE,
    "change_log": LINE_SOURCE,
    "traffic_logs": LINE_SOURCE,
    "name_lines": LINE_SOURCE,
    "user_messages": USER_MESSAGES,
    "asset_inventory": INVENTORY,
    "scan_tasks": SCAN_TASKS,
    "ip_ranges": IP_RANGES,
    "label_defs": LABEL_DEFS,
    "label_keywords": LABEL_KEYWORDS,
    "ip_blacklist": IP_BLACKLIST,
}

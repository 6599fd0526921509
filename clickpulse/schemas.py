"""Table schemas and column constraints of the click-stream store.

Every job declares its input with these schemas instead of inferring one, so a
renamed or retyped column fails at read time rather than deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Character limits of the stored text columns (method, URL, user agent).
METHOD_MAX_CHARS = 3
URL_MAX_CHARS = 127
AGENT_MAX_CHARS = 142

# Raw click as the ingest job receives it: strings not yet encoded to ids.
RAW_CLICK_SCHEMA = T.StructType(
    [
        T.StructField("src", T.IntegerType()),
        T.StructField("dest", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("referral", T.StringType()),
        T.StructField("agent", T.StringType()),
    ]
)
RAW_CLICK_COLUMNS = [f.name for f in RAW_CLICK_SCHEMA.fields]

# Reasons to reject a click that a larger dictionary can mend.
UNKNOWN_TEXT = ["unknown_dest", "unknown_referral", "unknown_agent"]

# Stored event: ids instead of strings, plus the segment label given at ingest.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("src", T.IntegerType()),
        T.StructField("dest", T.IntegerType()),
        T.StructField("method", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("referral", T.IntegerType()),
        T.StructField("agent", T.IntegerType()),
        T.StructField("cluster", T.IntegerType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# Primary key of a stored event and the columns that break ties between rows
# sharing it (null cluster sorts first, which is Spark's ascending default).
EVENT_KEY = ["ts", "key", "src"]
EVENT_TIEBREAK = ["dest", "method", "size", "referral", "agent", "cluster"]

# Archived event: the export generation and partition directory names first.
ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("gen_dir", T.StringType()), T.StructField("part_dir", T.StringType())]
    + list(EVENT_SCHEMA.fields)
)
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE_SCHEMA.fields]

# The four clustering features, in the order the model uses them.
FEATURE_COLUMNS = ["src", "dest", "referral", "agent"]

# Published segment centres, one row per centre per model version.
CENTRE_VERSION_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("src", T.IntegerType()),
        T.StructField("dest", T.IntegerType()),
        T.StructField("referral", T.IntegerType()),
        T.StructField("agent", T.IntegerType()),
        T.StructField("staged_at", T.TimestampType()),
        T.StructField("promoted_at", T.TimestampType()),
    ]
)
MODEL_COLUMNS = ["version", "id", "src", "dest", "referral", "agent"]

LINE_FILE_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

COUNTER_SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("sample_ms", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("total", T.LongType()),
    ]
)

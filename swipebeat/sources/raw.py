"""Schemas and readers for the raw inputs, stored as a directory of ``<name>.parquet`` tables."""

from pyspark.sql import DataFrame, SparkSession

# By default, the file stream source silently skips files over a week older than the newest one it
# has seen, which can affect moved or restored files. Every file stream must set this option.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

# Fields of the headerless CSV inputs, in file order.
TRANSACTION_FIELDS = (
    "card_id string, member_id string, amount double, postcode string, pos_id string, "
    "transaction_dt string, status string"
)
POSTCODE_FIELDS = "postcode string, lat double, lon double, city string, state_name string, pos_id string"
ACTIVITY_FIELDS = "userid string, played_ts string, songid string, date_orig string"
SONG_ARTIST_FIELDS = "songid string, artistid string"
CLICK_FIELDS = "notificationid string, userid string, date_orig string"
NOTIFICATION_ARTIST_FIELDS = "notificationid string, artistid string"

# Live feed message schema: offset in arrival order, arrival timestamp and JSON payload.
MESSAGE_FIELDS = "msg_offset bigint, received_at timestamp, payload string"

SCHEMAS = {
    "card_transactions": f"line_no bigint, {TRANSACTION_FIELDS}",
    "card_member": (
        "card_id string, member_id string, member_joining_dt timestamp, card_purchase_dt string, "
        "country string, city string"
    ),
    "member_score": "member_id string, score int",
    "pos_messages": MESSAGE_FIELDS,
    "postcode_geo": f"line_no bigint, {POSTCODE_FIELDS}",
    "play_log": "line_no bigint, raw_line string",
    "listen_activity": ACTIVITY_FIELDS,
    "song_artists": SONG_ARTIST_FIELDS,
    "notification_clicks": CLICK_FIELDS,
    "notification_artists": NOTIFICATION_ARTIST_FIELDS,
    "social_profiles": (
        "profile_id bigint, golden boolean, gender string, gender_confidence double, "
        "gender_gold string, description string, sidebar_color string, link_color string, "
        "tweet_text string, tweet_location string, user_timezone string"
    ),
    "profile_upload": "line_no bigint, raw_line string",
}


def read_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_raw_stream(
    spark: SparkSession, data_dir: str, table_name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read a raw table as a stream. File order is not guaranteed."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    # The file stream source accepts a single-file table only if its path is a glob pattern.
    return reader.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{{{table_name}}}.parquet"
    )

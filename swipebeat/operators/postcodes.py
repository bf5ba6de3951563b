"""Build the postcode lookup table and compute distances between postcodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from swipebeat.functions.geo import great_circle_km
from swipebeat.operators.columns import select_and_rename
from swipebeat.operators.keyed import latest_per_key
from swipebeat.operators.validation import filter_accepted


def validate_postcode_records(records: DataFrame) -> DataFrame:
    """Add a ``reject_reason`` to records with no postcode or invalid coordinates."""
    has_valid_coordinates = col("lat").between(-90, 90) & col("lon").between(-180, 180)
    reason = (
        when(col("postcode").isNull(), "no_postcode")
        .when(has_valid_coordinates, None)
        .otherwise("bad_coordinates")
    )
    return records.withColumn("reject_reason", reason)


def build_postcode_directory(records: DataFrame) -> DataFrame:
    """Deduplicate by postcode, keeping the last valid record."""
    valid_records = filter_accepted(validate_postcode_records(records))
    return latest_per_key(valid_records, ["postcode"], "line_no").drop("line_no")


def join_postcode_pair(
    df: DataFrame, directory: DataFrame, other_prefix: str
) -> DataFrame:
    """Add coordinates for ``postcode`` and ``<other_prefix>_postcode``; null if unknown."""
    for prefix in ("", f"{other_prefix}_"):
        coordinates = select_and_rename(
            directory, {c: prefix + c for c in ("postcode", "lat", "lon")}
        )
        df = df.join(coordinates, f"{prefix}postcode", "left")
    return df


def with_distance(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the distance ``km`` from ``prev_postcode`` to ``postcode``, and the coordinates of both."""
    km = great_circle_km(col("prev_lat"), col("prev_lon"), col("lat"), col("lon"))
    return join_postcode_pair(df, directory, "prev").withColumn("km", km)

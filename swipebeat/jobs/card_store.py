"""Tables shared by the card jobs and the scoring stream."""

from pyspark.sql import SparkSession

from swipebeat.operators.history import HISTORY_KEY
from swipebeat.sources.tables import DelimitedTable, KeyedTable, SnapshotTable


class CardStore:
    """The card tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.history = KeyedTable(spark, f"{root}/history", HISTORY_KEY)
        self.members = KeyedTable(spark, f"{root}/members", ["card_id"])
        self.scores = DelimitedTable(spark, f"{root}/scores")
        self.postcodes = SnapshotTable(spark, f"{root}/postcodes")
        self.profiles = SnapshotTable(spark, f"{root}/profiles", sort_by=["card_id"])
        self.recent = SnapshotTable(spark, f"{root}/recent")
        self.limit_inputs = SnapshotTable(spark, f"{root}/limit_inputs")
        self.details = DelimitedTable(spark, f"{root}/details")

    def quarantine(self, name: str) -> SnapshotTable:
        """Return the quarantine table for an input's rejected records; each load adds a version."""
        return SnapshotTable(self.spark, f"{self.root}/quarantine/{name}")

    def obsolete_folders(self) -> list[str]:
        """List the directories a retention policy can delete once active readers have finished."""
        tables = (
            self.members,
            self.scores,
            self.postcodes,
            self.profiles,
            self.recent,
            self.details,
        )
        tables += (self.limit_inputs,)
        profiles_version = self.profiles.current()
        history_checkpoint = (
            profiles_version.notes.get("history_change") if profiles_version else None
        )
        other_folders = [
            folder for table in tables for folder in table.obsolete_folders()
        ]
        return (
            self.history.obsolete_folders(needed_from=history_checkpoint)
            + other_folders
        )

"""Shared inputs for the card and fraud queries, derived from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from swipebeat.jobs.card_loads import import_scores
from swipebeat.jobs.card_store import CardStore
from swipebeat.operators.card_profiles import build_card_holders, build_card_profiles
from swipebeat.operators.history import history_from_records
from swipebeat.operators.messages import parse_valid_transactions
from swipebeat.operators.postcodes import build_postcode_directory
from swipebeat.operators.scoring import in_arrival_order, score_transactions
from swipebeat.scratch import materialize, create_scratch_dir
from swipebeat.session import run_concurrently
from swipebeat.sources.raw import read_raw_table


class CardInputs:
    """Views of the raw card tables in ``data_dir``.

    The postcode directory and the profiles are materialized before use, as in production. Spark
    can then tell whether they are small enough to broadcast, and can otherwise split skewed joins.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def records(self) -> DataFrame:
        """Read the unvalidated transaction history records."""
        return read_raw_table(self.spark, self.data_dir, "card_transactions")

    def members(self) -> DataFrame:
        """Read the card-to-member mapping."""
        return read_raw_table(self.spark, self.data_dir, "card_member")

    def scores(self) -> DataFrame:
        """Read the credit score of each member."""
        return read_raw_table(self.spark, self.data_dir, "member_score")

    def messages(self) -> DataFrame:
        """Read the unparsed messages from the point-of-sale feed."""
        return read_raw_table(self.spark, self.data_dir, "pos_messages")

    def postcode_records(self) -> DataFrame:
        """Read the unvalidated postcode records."""
        return read_raw_table(self.spark, self.data_dir, "postcode_geo")

    def directory(self) -> DataFrame:
        """Build and materialize the lookup table of coordinates and state by postcode."""
        return materialize(build_postcode_directory(self.postcode_records()))

    def history(self) -> DataFrame:
        """Return the transaction history, deduplicated to one row per card and second."""
        return history_from_records(self.records())

    def stored_history(self) -> DataFrame:
        """Materialize ``history`` to match production, where it is a stored table."""
        return materialize(self.history())

    def holders(self) -> DataFrame:
        """Return the member and credit score for each card."""
        return build_card_holders(self.members(), self.scores())

    def transactions(self) -> DataFrame:
        """Parse the valid messages into typed transactions."""
        return parse_valid_transactions(self.messages())

    def stored_transactions(self) -> DataFrame:
        """Materialize ``transactions`` so that repeated reads do not reparse the messages."""
        return materialize(self.transactions())

    def profiles(self, history: DataFrame | None = None) -> DataFrame:
        """Build and materialize card profiles from ``history`` (default: ``self.history()``)."""
        history = self.history() if history is None else history
        return materialize(build_card_profiles(history, self.members(), self.scores()))

    def lookups(self, history: DataFrame | None = None) -> list[DataFrame]:
        """Build the scoring lookup tables concurrently: the profiles and the postcode directory."""
        return run_concurrently(
            self.spark, lambda: self.profiles(history), self.directory
        )

    def verdicts(self, profiles: DataFrame, directory: DataFrame) -> DataFrame:
        """Score the transactions in arrival order, reproducing the streaming job's verdicts."""
        return score_transactions(
            in_arrival_order(self.stored_transactions()), profiles, directory
        )

    def empty_store(self) -> CardStore:
        """Create an empty temporary store that lasts until the application exits."""
        return CardStore(self.spark, create_scratch_dir(self.spark, "cards"))

    def loaded_store(self) -> CardStore:
        """Create a store loaded with the history, the postcodes and all members and scores."""
        store = self.empty_store()
        run_concurrently(
            self.spark,
            lambda: store.history.upsert(self.history()),
            lambda: store.postcodes.replace(
                build_postcode_directory(self.postcode_records())
            ),
            lambda: store.members.upsert(
                self.members().withColumn("import_run", lit(0))
            ),
            lambda: import_scores(store, self.scores()),
        )
        return store

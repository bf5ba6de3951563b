"""Encode word rows as feature vectors for tree models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    sort_array,
    struct,
)

from swipebeat.models.training import assemble_features
from swipebeat.operators.categories import (
    apply_index,
    get_dictionary_sizes,
    index_to_string,
    build_string_index,
)
from swipebeat.operators.social import FEATURES
from swipebeat.scratch import materialize

INDEX_COLUMNS = {
    "word": "word_ind",
    "sidebar_color": "sbcolor_ind",
    "link_color": "lnkcolor_ind",
}

# Including the out-of-vocabulary category, a feature has fewer than 3,000 categories. This bound
# makes the dictionaries safe to broadcast.
MAX_CATEGORIES = 2998


def encode_word_features(
    words: DataFrame, max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Add index columns for the label, word and colours, and a ``features`` vector.

    Null and rare values get the index ``max_categories``. ``decoded_label`` is ``label_ind`` mapped
    back to its string value.
    """
    string_index = build_string_index(words, ["label", *FEATURES], keep=max_categories)
    dictionary = broadcast(materialize(string_index))
    output_cols = {"label": "label_ind", **INDEX_COLUMNS}
    indexed = apply_index(
        words, dictionary, output_cols, dict.fromkeys(FEATURES, max_categories)
    )
    indexed = index_to_string(
        indexed, dictionary, "label", "label_ind", "decoded_label"
    )
    indexed = indexed.withColumns(
        {name: col(name).cast("int") for name in output_cols.values()}
    )
    return assemble_features(indexed, list(INDEX_COLUMNS.values()))


@dataclass(frozen=True)
class WordEncoding:
    """A categorical encoding of each feature, fitted on the training data.

    Attributes:
        labels: The labels seen, most frequent first.
        categories: The most frequent values of each ``feature``, with their ``category_index``.
        sizes: The number of indexed values per feature, also used as the index for null and
            out-of-vocabulary values.
    """

    labels: list[str]
    categories: DataFrame
    sizes: dict[str, int]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str] = FEATURES,
        max_categories: int = MAX_CATEGORIES,
    ) -> "WordEncoding":
        """Fit the encoding of the ``features`` columns on materialized word rows."""
        label_counts = train_df.groupBy("label").count().collect()
        label_counts.sort(key=lambda row: (-row["count"], row["label"]))
        categories = materialize(
            build_string_index(train_df, features, keep=max_categories)
        )
        sizes = dict.fromkeys(features, 0) | get_dictionary_sizes(categories)
        return cls([label for label, _ in label_counts], categories, sizes)

    def category_names(self) -> DataFrame:
        """Return the category ``names`` of each ``feature``, ordered by index."""
        sorted_categories = sort_array(
            collect_list(struct("category_index", "category"))
        )
        return self.categories.groupBy("feature").agg(
            sorted_categories["category"].alias("names")
        )

    def encode(self, words: DataFrame) -> DataFrame:
        """Add a ``categories`` array column with the category index of each feature."""
        output_cols = {feature: f"{feature}_ind" for feature in self.sizes}
        indexed = apply_index(
            words, broadcast(self.categories), output_cols, other=self.sizes
        )
        categories = array(*output_cols.values()).cast("array<int>")
        return indexed.select(*words.columns, categories.alias("categories"))

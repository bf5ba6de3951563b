"""Quality filtering by weak supervision, with no labels and no Python UDFs.

Each rule votes good or bad on a document, or abstains. Expectation-maximisation uses the agreement
between rules to estimate each rule's accuracy on good and bad documents (Dawid and Skene, 1979). A
document is kept if its posterior probability of being good meets a threshold, so a single
unreliable rule cannot reject it.
"""

import math
import string
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    col,
    concat_ws,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    right,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from swipebeat.llm.text import WORD_PATTERN, text_or_empty, words
from swipebeat.operators.columns import bind_once
from swipebeat.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
WINDOW_WORDS = 5
# Fitting collects one count per vote pattern to the driver, up to 3 ** MAX_RULES rows.
MAX_RULES = 12


@dataclass(frozen=True)
class QualityRule:
    """A pair of SQL predicates over the output of ``compute_text_signals``.

    ``bad`` takes precedence over ``good``. The rule abstains if neither is true.
    """

    name: str
    bad: str
    good: str


RULES = (
    QualityRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    QualityRule(
        "letters", "n_letters < 0.75 * word_chars", "n_letters >= 0.93 * word_chars"
    ),
    QualityRule(
        "plain_words",
        "n_plain_words < 0.7 * n_words",
        "n_plain_words >= 0.85 * n_words",
    ),
    QualityRule(
        "capitals", "n_capitals > 0.5 * n_letters", "n_capitals <= 0.15 * n_letters"
    ),
    QualityRule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars BETWEEN 4 * n_words AND 7 * n_words",
    ),
    QualityRule(
        "line_ends", "n_ended_lines < 0.5 * n_lines", "n_ended_lines >= 0.9 * n_lines"
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines <= 0.1 * n_lines"
    ),
    QualityRule(
        "repeated_passages",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words <= 0.05 * n_words",
    ),
    QualityRule("echoes", "n_echoes > 0.2 * n_words", "n_echoes <= 0.05 * n_words"),
    QualityRule(
        "vocabulary",
        "n_distinct_words < pow(n_words, 0.7)",
        "n_distinct_words >= pow(n_words, 0.8)",
    ),
)

# Documents matching this condition are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    base_failure_condition: str = BASE_FAILURE_CONDITION,
) -> DataFrame:
    """Return each document's text signals plus ``votes, quality_probability, base_failed, kept``.

    Rule accuracies are estimated from all documents. There is one output row per input row,
    including duplicate rows and null ids, and other input columns are ignored. A null or empty text
    has no words and fails the default base check. Empty input produces empty output.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    votes = [
        when(expr(rule.bad), BAD).when(expr(rule.good), GOOD).otherwise(ABSTAIN)
        for rule in rules
    ]
    all_abstain = array_repeat(lit(ABSTAIN), len(rules))
    with_votes = materialize(compute_text_signals(documents)).withColumn(
        "votes", when(col("n_words") > 0, array(*votes)).otherwise(all_abstain)
    )
    pattern_counts = with_votes.groupBy("votes").count().collect()
    model = VoteModel.fit(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )
    meets_threshold = col("quality_probability") >= min_probability
    return (
        with_votes.withColumn("quality_probability", model.posterior(col("votes")))
        .withColumn("base_failed", expr(base_failure_condition))
        .withColumn("kept", meets_threshold & ~col("base_failed"))
    )


def compute_text_signals(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the full-text statistics used by the quality rules.

    - ``n_words``, ``n_distinct_words``: total and distinct word counts.
    - ``word_chars``: code points in words.
    - ``n_plain_words``: alphabetic words with at most an initial capital and standard punctuation.
    - ``n_echoes``: words identical to the previous word.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    - ``n_letters``, ``n_capitals``: letters and uppercase letters.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_lines``: lines containing at least one word.
    - ``n_ended_lines``: lines ending in terminal punctuation.
    - ``n_dup_lines``: lines that duplicate an earlier line.
    """
    text = text_or_empty()
    tokens = col("tokens")
    hashes = col("hashes")
    lines = col("lines")
    parsed = documents.select(
        "doc_id",
        words(text).alias("tokens"),
        # Strip all-lowercase words: they are most of the text and match none of the patterns below.
        regexp_replace(text, r"(?<= )(?:\p{Ll}++ )++", "").alias("remarkable"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    ).withColumn("hashes", transform(tokens, lambda word: xxhash64(word)))

    def count_matches(pattern: str) -> Column:
        return regexp_count("remarkable", lit(pattern))

    def has_terminal_punctuation(line: Column) -> Column:
        last_char = right(rtrim(line, lit(string.whitespace)), lit(1))
        return last_char.rlike(r'[.!?"…。！？\p{Pf}]')

    word_chars = length(concat_ws("", tokens))
    plain_word = (
        r"""["'(¿¡\p{Pi}]*+\p{L}[a-z\p{Ll}\p{Lo}\p{M}'’-]*+[.,;:!?"')\p{Pf}]*+(?!\S)"""
    )
    signals = {
        "n_words": size(tokens),
        "word_chars": word_chars,
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(tokens, hashes),
        "n_distinct_words": size(array_distinct(hashes)),
        "n_plain_words": size(tokens) - count_matches(rf"(?<!\S)(?!{plain_word})\S"),
        "n_echoes": size(F.filter(hashes, lambda word, i: word == get(hashes, i - 1))),
        "n_letters": word_chars - count_matches(r"[^\p{L}\p{M}\s]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_lines": size(lines),
        "n_ended_lines": size(F.filter(lines, has_terminal_punctuation)),
    }
    return parsed.select(
        "doc_id", *(n.cast("long").alias(name) for name, n in signals.items())
    )


def _count_repeated_words(tokens: Column, hashes: Column) -> Column:
    """Count the words covered by a repeated n-gram, in O(n log n) time.

    Each n-gram is packed into a long, with a partial hash in the high bits and its start index in
    the low bits. Sorting these finds the few candidate duplicates, and only those are built as
    strings and compared exactly.
    """

    def filter_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda entry, i: (key(entry) == key(get(sorted_entries, i - 1)))
                | (key(entry) == key(get(sorted_entries, i + 1))),
            )

        return bind_once(sort_array(entries), filter_adjacent_duplicates)

    def pack_ngram(first_hash: Column, start: Column) -> Column:
        partial_hash = xxhash64(
            first_hash, hashes[start + WINDOW_WORDS // 2], hashes[start + last_offset]
        )
        return shiftleft(partial_hash, 32) + start

    def unpack_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        phrase = concat_ws(
            " ", *(tokens[start + offset] for offset in range(WINDOW_WORDS))
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    last_offset = WINDOW_WORDS - 1
    ngrams = transform(F.slice(hashes, 1, size(hashes) - last_offset), pack_ngram)
    candidates = filter_duplicates(ngrams, lambda entry: shiftright(entry, 32))
    duplicates = filter_duplicates(
        transform(candidates, unpack_ngram), lambda entry: entry["phrase"]
    )
    num_covered = bind_once(sort_array(duplicates["start"]), count_covered_words)
    return when(size(tokens) > WINDOW_WORDS, num_covered).otherwise(0)


@dataclass(frozen=True)
class VoteModel:
    """Label model holding the fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    # Priors for the fields above, and their strength as a pseudo-count of documents. Each rule
    # detects one kind of defect, so it passes many bad documents but rejects few good ones.
    ASSUMED = (0.7, 0.97, 0.4)
    ASSUMED_DOCUMENTS = 20
    # Without this lower bound, the two classes could converge to two kinds of bad document.
    LEAST_RIGHT_ON_GOOD = 0.9

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[tuple[int, ...], int],
        num_rules: int,
        max_iterations: int = 200,
        tolerance: float = 1e-9,
    ) -> "VoteModel":
        """Fit the model with EM, given the number of documents with each vote pattern."""
        prior_share, prior_on_good, prior_on_bad = cls.ASSUMED
        model = cls(
            prior_share, (prior_on_good,) * num_rules, (prior_on_bad,) * num_rules
        )
        sorted_counts = sorted(pattern_counts.items())
        for _ in range(max_iterations):
            previous = model
            model = model._improved(sorted_counts)
            if math.dist(previous._values(), model._values()) < tolerance:
                break
        return model

    def weights(self) -> list[dict[int, float]]:
        """Return, per rule, each vote's contribution to the log odds that a document is good."""
        return [
            {
                GOOD: math.log(good / (1 - bad)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - good) / bad),
            }
            for good, bad in zip(self.right_on_good, self.right_on_bad, strict=True)
        ]

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = lit(self._prior_log_odds())
        for rule, weight in enumerate(self.weights()):
            log_odds += lit([weight[BAD], weight[ABSTAIN], weight[GOOD]])[
                votes[rule] - BAD
            ]
        return 1 / (1 + exp(-log_odds))

    def _improved(
        self, pattern_counts: Sequence[tuple[tuple[int, ...], int]]
    ) -> "VoteModel":
        """Run one EM iteration: compute expected class counts, then re-estimate the parameters."""
        weights = self.weights()
        prior_log_odds = self._prior_log_odds()
        good_counts = [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in weights]
        bad_counts = [dict(counts) for counts in good_counts]
        for votes, num_docs in pattern_counts:
            log_odds = prior_log_odds + sum(
                weights[rule][vote] for rule, vote in enumerate(votes)
            )
            expected_good = num_docs / (1 + math.exp(-log_odds))
            for rule, vote in enumerate(votes):
                good_counts[rule][vote] += expected_good
                bad_counts[rule][vote] += num_docs - expected_good

        def smoothed_rate(hits: float, misses: float, prior: float) -> float:
            pseudo_count = self.ASSUMED_DOCUMENTS
            return (hits + prior * pseudo_count) / (hits + misses + pseudo_count)

        prior_share, prior_on_good, prior_on_bad = self.ASSUMED
        accuracy_on_good = [
            max(
                smoothed_rate(counts[GOOD], counts[BAD], prior_on_good),
                self.LEAST_RIGHT_ON_GOOD,
            )
            for counts in good_counts
        ]
        # A rule no better than chance gets zero weight; its votes are never inverted.
        accuracy_on_bad = [
            max(
                smoothed_rate(counts[BAD], counts[GOOD], prior_on_bad),
                1 - good_accuracy,
            )
            for counts, good_accuracy in zip(bad_counts, accuracy_on_good, strict=True)
        ]
        good_share = smoothed_rate(
            sum(good_counts[0].values()), sum(bad_counts[0].values()), prior_share
        )
        return VoteModel(good_share, tuple(accuracy_on_good), tuple(accuracy_on_bad))

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _values(self) -> tuple[float, ...]:
        return (self.good_share, *self.right_on_good, *self.right_on_bad)

"""The social profile queries in DuckDB SQL, over views named after the raw tables."""

# Spark ML's default English stop words, minus those with apostrophes, which tokens never contain.
STOP_WORDS = """
a about above after again against all am an and any are as at be because been before being below
between both but by can cannot could did do does doing don down during each few for from further had
has have having he her here hers herself him himself his how i if in into is it its itself just me
more most my myself no nor not now of off on once only or other ought our ours ourselves out over
own s same she should so some such t than that the their theirs them themselves then there these
they this those through to too under until up very was we were what when where which while who whom
why will with would you your yours yourself yourselves
""".split()

_LABELS = "['brand', 'female', 'male']"

CONFIDENT_PROFILES = f"""
SELECT * FROM social_profiles WHERE gender_confidence = 1 AND gender IN {_LABELS}"""

WORDS = f"""
words AS MATERIALIZED (
    SELECT profile_id, generate_subscripts(kept, 1)::INT AS word_no, unnest(kept) AS word,
           gender AS label, sidebar_color, link_color
    FROM (
        SELECT *, list_filter(
            regexp_split_to_array(lower(replace(tweet_text, 'İ', 'i ')), '[^a-z0-9_]'),
            lambda token: token != '' AND token NOT IN {STOP_WORDS}
        ) AS kept
        FROM ({CONFIDENT_PROFILES})
    )
)"""

DICTIONARY = f"""
{WORDS},
dictionary AS MATERIALIZED (
    SELECT feature, category, count(*) AS occurrences,
           row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1
               AS category_index
    FROM words UNPIVOT (category FOR feature IN (label, word, sidebar_color, link_color))
    GROUP BY feature, category
)"""

CLASSES = f"""
cases AS (
    SELECT gender_gold AS label, gender AS prediction,
           unnest(['all', if(gender_confidence = 1, 'confident', 'unsure')]) AS subset
    FROM social_profiles WHERE gender_gold IN {_LABELS} AND gender IN {_LABELS}
),
classes AS (
    SELECT subset, label, support, coalesce(guesses, 0) AS predicted, correct,
           coalesce(correct / guesses, 0) AS "precision", correct / support AS recall,
           2 * correct / (support + predicted) AS f1
    FROM (
        SELECT subset, label, count(*) AS support, count(*) FILTER (label = prediction) AS correct
        FROM cases GROUP BY ALL
    )
    LEFT JOIN (
        SELECT subset, prediction AS label, count(*) AS guesses
        FROM cases GROUP BY subset, prediction
    ) USING (subset, label)
)"""

PROFILE_WORDS = f"WITH {WORDS} SELECT * FROM words"

PROFILE_CATEGORY_INDEX = f"WITH {DICTIONARY} SELECT * FROM dictionary"

PROFILE_WORD_FEATURES = f"""
WITH {DICTIONARY}
SELECT profile_id, word_no, l.category_index::INT AS label_ind,
       least(w.category_index, 2998)::INT AS word_ind,
       least(s.category_index, 2998)::INT AS sbcolor_ind,
       least(k.category_index, 2998)::INT AS lnkcolor_ind, label AS decoded_label
FROM words
JOIN dictionary l ON l.feature = 'label' AND l.category = label
JOIN dictionary w ON w.feature = 'word' AND w.category = word
LEFT JOIN dictionary s ON s.feature = 'sidebar_color' AND s.category = sidebar_color
LEFT JOIN dictionary k ON k.feature = 'link_color' AND k.category = link_color"""

CLASS_TOP_WORDS = f"""
WITH {WORDS},
shares AS (
    SELECT *, label_profiles / all_profiles AS label_share
    FROM (SELECT label, word, count(DISTINCT profile_id) AS label_profiles FROM words GROUP BY ALL)
    JOIN (SELECT word, count(DISTINCT profile_id) AS all_profiles FROM words GROUP BY ALL)
        USING (word)
    WHERE all_profiles >= 5
)
SELECT label, row_number() OVER best::INT AS place, word, label_profiles, all_profiles, label_share
FROM shares WINDOW best AS (PARTITION BY label ORDER BY label_share DESC, label_profiles DESC, word)
QUALIFY place <= 25"""

LABEL_CONFUSION_COUNTS = f"""
WITH {CLASSES}
SELECT label, prediction, count(*) AS cases FROM cases WHERE subset = 'all' GROUP BY ALL"""

LABEL_CONFUSION_MATRIX = f"""
WITH {CLASSES}
SELECT label, count(*) FILTER (prediction = 'brand') AS as_brand,
       count(*) FILTER (prediction = 'female') AS as_female,
       count(*) FILTER (prediction = 'male') AS as_male, count(prediction) AS support
FROM unnest({_LABELS}) names(label) LEFT JOIN (FROM cases WHERE subset = 'all') USING (label)
GROUP BY label"""

LABEL_CLASS_METRICS = (
    f"WITH {CLASSES} SELECT * EXCLUDE (subset) FROM classes WHERE subset = 'all'"
)

LABEL_ACCURACY_SUMMARY = f"""
WITH {CLASSES}
SELECT subset, sum(support)::BIGINT AS cases, sum(correct) / sum(support) AS accuracy,
       floor(100 * sum(correct) / sum(support) + 0.5)::INT AS accuracy_percent,
       sum("precision" * support) / sum(support) AS weighted_precision,
       sum(recall * support) / sum(support) AS weighted_recall,
       sum(f1 * support) / sum(support) AS weighted_f1
FROM classes GROUP BY subset"""

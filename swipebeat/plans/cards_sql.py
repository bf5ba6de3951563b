"""The card queries in DuckDB SQL, over views named after the raw tables.

These use plain window functions and joins to validate the Spark plans with an independent
implementation. The first part defines the CTEs from which the queries are composed.
"""

DECIMAL_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_FIELDS = ["card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt"]


def epoch_seconds(text: str) -> str:
    """Return SQL that parses ``text`` to epoch seconds, or null if it does not round-trip."""
    parsed = f"try_strptime({text}, '%d-%m-%Y %H:%M:%S')"
    is_valid = (
        f"strftime({parsed}, '%d-%m-%Y %H:%M:%S') = {text} AND year({parsed}) > 0"
    )
    return f"CASE WHEN {is_valid} THEN epoch({parsed})::BIGINT END"


def distance_km_sql(left_alias: str, right_alias: str) -> str:
    """Return SQL for the great-circle distance between two ``directory`` rows, via chord length."""
    axes = (
        "cos(radians({0}.lat)) * cos(radians({0}.lon))",
        "cos(radians({0}.lat)) * sin(radians({0}.lon))",
        "sin(radians({0}.lat))",
    )
    chord_sq = " + ".join(
        f"pow({axis.format(left_alias)} - {axis.format(right_alias)}, 2)"
        for axis in axes
    )
    return f"111.18957696 * degrees(2 * atan2(sqrt({chord_sq}), sqrt(abs(4 - ({chord_sq})))))"


def profiles_cte(history: str, name: str, members: str = "card_member") -> str:
    """Return the CTE ``name``: card profiles from ``history``, with the stats behind each UCL."""
    return f"""
{name} AS (
    SELECT card_id, moving_average, std_dev, moving_average + 3 * std_dev AS ucl, postcode,
           transaction_dt, score, member_id, member_joining_dt, card_purchase_dt, country, city
    FROM (
        SELECT card_id, avg(amount) AS moving_average, stddev_pop(amount) AS std_dev,
               first(postcode ORDER BY transaction_dt DESC) AS postcode,
               max(transaction_dt) AS transaction_dt
        FROM (
            FROM {history} WHERE status = 'GENUINE'
            QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY transaction_dt DESC) <= 10
        )
        GROUP BY card_id
    )
    LEFT JOIN {members} USING (card_id)
    LEFT JOIN member_score USING (member_id)
)"""


def verdicts_cte(
    messages: str, profiles: str, name: str, order: str = "m.msg_offset"
) -> str:
    """Return the CTE ``name``: ``messages`` scored against ``profiles``, per card in ``order``."""
    return f"""
{name} AS MATERIALIZED (
    SELECT linked.*, {distance_km_sql("here", "there")} AS km,
           concat_ws(',',
               if(amount - ucl > 0.000001, 'over_ucl', NULL),
               if(score < 200, 'low_score', NULL),
               if(km > 4 * abs(transaction_dt - prev_dt), 'too_fast', NULL),
               if(score IS NULL OR ucl IS NULL, 'no_profile', NULL),
               if(here.lat IS NULL OR prev_dt IS NOT NULL AND there.lat IS NULL,
                  'unknown_postcode', NULL)
           ) AS reasons,
           if(reasons = '', 'GENUINE', 'FRAUD') AS status
    FROM (
        SELECT m.*, p.ucl, p.score,
               if(row_number() OVER card = 1, p.postcode, lag(m.postcode) OVER card)
                   AS prev_postcode,
               coalesce(lag(m.transaction_dt) OVER card, p.transaction_dt) AS prev_dt
        FROM {messages} m LEFT JOIN {profiles} p ON m.card_id = p.card_id
        WINDOW card AS (PARTITION BY m.card_id ORDER BY {order})
    ) linked
    LEFT JOIN directory here ON here.postcode = linked.postcode
    LEFT JOIN directory there ON there.postcode = linked.prev_postcode
)"""


def merged_history_cte(history: str, verdicts: str, name: str) -> str:
    """Return the CTE ``name``: ``verdicts`` upserted into ``history``."""
    columns = "card_id, transaction_dt, member_id, amount, postcode, pos_id, status"
    return f"""
{name} AS MATERIALIZED (
    SELECT {columns}, if(msg_offset IS NULL, 'history', 'live') AS origin
    FROM (
        SELECT {columns}, NULL AS msg_offset FROM {history}
        UNION ALL SELECT {columns}, msg_offset FROM {verdicts}
    )
    QUALIFY row_number() OVER (
        PARTITION BY card_id, transaction_dt ORDER BY msg_offset DESC NULLS LAST
    ) = 1
)"""


HISTORY = f"""
records AS (
    SELECT * REPLACE ({epoch_seconds("transaction_dt")} AS transaction_dt) FROM card_transactions
),
history AS MATERIALIZED (
    SELECT card_id, transaction_dt, member_id, if(isfinite(amount), amount, NULL) AS amount,
           postcode, pos_id, status
    FROM records
    WHERE card_id IS NOT NULL AND transaction_dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_id, transaction_dt ORDER BY line_no DESC) = 1
)"""

DIRECTORY = """
directory AS MATERIALIZED (
    SELECT postcode, lat, lon, city, state_name, pos_id
    FROM postcode_geo
    WHERE postcode IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY postcode ORDER BY line_no DESC) = 1
)"""

MESSAGES = f"""
documents_of_messages AS MATERIALIZED (
    SELECT msg_offset, received_at,
           CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END
               AS doc
    FROM pos_messages
),
checked_messages AS MATERIALIZED (
    SELECT msg_offset, received_at, doc->>'card_id' AS card_id, doc->>'member_id' AS member_id,
           try_cast(doc->>'amount' AS DOUBLE) AS amount, doc->>'postcode' AS postcode,
           doc->>'pos_id' AS pos_id, {epoch_seconds("(doc->>'transaction_dt')")} AS transaction_dt,
           CASE
               WHEN doc IS NULL THEN 'bad_json'
               WHEN NOT list_has_all({_FIELDS}, json_keys(doc)) THEN 'unknown_key'
               WHEN NOT list_has_all(json_keys(doc), {_FIELDS})
                 OR list_has_any(json_type(doc, '$.*'), ['NULL', 'ARRAY', 'OBJECT'])
                   THEN 'bad_field'
               WHEN NOT (regexp_full_match(doc->>'amount', '{DECIMAL_NUMBER}') AND isfinite(amount))
                 OR amount IS NULL THEN 'bad_amount'
               WHEN transaction_dt IS NULL THEN 'bad_date'
           END AS reject_reason
    FROM documents_of_messages
),
messages AS (SELECT * EXCLUDE (reject_reason) FROM checked_messages WHERE reject_reason IS NULL)"""

PROFILES = f"{HISTORY}, {profiles_cte('history', 'profiles')}"

LIVE_VERDICTS = f"{PROFILES}, {DIRECTORY}, {MESSAGES}, {verdicts_cte('messages', 'profiles', 'verdicts')}"

REFRESHED = f"""
{LIVE_VERDICTS}, {merged_history_cte("history", "verdicts", "merged")},
imported AS (FROM card_member WHERE member_joining_dt > TIMESTAMPTZ '2010-02-02 00:00:00+00'),
{profiles_cte("merged", "refreshed", members="imported")}"""

LEGS = f"""
legs AS (
    SELECT moves.*, {distance_km_sql("here", "there")} AS km, km / gap_seconds AS km_per_second
    FROM (
        SELECT card_id, transaction_dt, postcode, lag(postcode) OVER card AS prev_postcode,
               transaction_dt - lag(transaction_dt) OVER card AS gap_seconds
        FROM history WINDOW card AS (PARTITION BY card_id ORDER BY transaction_dt)
    ) moves
    LEFT JOIN directory here ON here.postcode = moves.postcode
    LEFT JOIN directory there ON there.postcode = moves.prev_postcode
    WHERE gap_seconds IS NOT NULL
)"""

RUNNING_LIMITS = """
running_limits AS (
    SELECT card_id, transaction_dt, postcode, count(*) OVER newest AS basis,
           avg(amount) OVER newest + 3 * stddev_pop(amount) OVER newest AS ucl
    FROM history WHERE status = 'GENUINE'
    WINDOW newest AS (PARTITION BY card_id ORDER BY transaction_dt ROWS 9 PRECEDING)
)"""

BACKTEST = f"""
{RUNNING_LIMITS},
backtest AS (
    SELECT h.card_id, h.transaction_dt, h.amount, coalesce(basis, 0)::INT AS prior_count,
           ucl AS prior_ucl, coalesce(h.amount - ucl > 0.000001, false) AS over_limit
    FROM history h ASOF LEFT JOIN running_limits l
        ON h.card_id = l.card_id AND h.transaction_dt > l.transaction_dt
)"""

CARD_PROFILE_BUILD = (
    f"WITH {PROFILES} SELECT * EXCLUDE (moving_average, std_dev) FROM profiles"
)

CARD_PROFILE_REFRESH = (
    f"WITH {REFRESHED} SELECT * EXCLUDE (moving_average, std_dev) FROM refreshed"
)

CARD_PROFILE_INCREMENTAL_REFRESH = f"""
WITH {LIVE_VERDICTS},
periods AS (SELECT *, floor(epoch(received_at) / 14400)::BIGINT * 14400 AS period FROM verdicts),
writes AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY period, msg_offset) AS msg_offset) FROM periods
),
{merged_history_cte("history", "writes", "merged")}, {profiles_cte("merged", "rebuilt")},
last_periods AS (SELECT card_id, max(period) AS rebuilt_period FROM periods GROUP BY card_id)
SELECT * EXCLUDE (moving_average, std_dev) FROM rebuilt LEFT JOIN last_periods USING (card_id)"""

CARD_DETAILS_STAGING = f"WITH {PROFILES} SELECT * EXCLUDE (ucl) FROM profiles"

HISTORY_UPSERT_SCORED = f"WITH {REFRESHED} SELECT * FROM merged"

TRANSACTION_TRAVEL_LEGS = f"WITH {HISTORY}, {DIRECTORY}, {LEGS} SELECT * FROM legs"

SPENDING_LIMIT_BACKTEST = f"WITH {HISTORY}, {BACKTEST} SELECT * FROM backtest"

PROFILE_REFRESH_CHANGES = f"""
WITH {REFRESHED}
SELECT o.card_id, if(n.card_id IS NULL, 'removed', 'changed') AS change_kind,
       o.ucl AS old_ucl, n.ucl AS new_ucl, o.postcode AS old_postcode, n.postcode AS new_postcode,
       o.transaction_dt AS old_dt, n.transaction_dt AS new_dt
FROM profiles o LEFT JOIN refreshed n ON o.card_id = n.card_id
WHERE o.postcode IS DISTINCT FROM n.postcode OR o.transaction_dt IS DISTINCT FROM n.transaction_dt
   OR (o.ucl IS NULL) != (n.ucl IS NULL) OR abs(o.ucl - n.ucl) > 0.000001"""

RECENT_GENUINE_TRANSACTIONS = f"""
WITH {HISTORY}
SELECT card_id,
       row_number() OVER (PARTITION BY card_id ORDER BY transaction_dt DESC)::INT AS txrank,
       transaction_dt, member_id, amount, postcode, pos_id
FROM history WHERE status = 'GENUINE' QUALIFY txrank <= 10"""

PROFILE_LOCATION_UPSERT = f"""
WITH {PROFILES}, {MESSAGES},
newest AS (FROM messages QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY card_id))
SELECT card_id, ucl, if(msg_offset IS NULL, p.postcode, m.postcode) AS postcode,
       coalesce(m.transaction_dt, p.transaction_dt) AS transaction_dt,
       score, p.member_id, member_joining_dt, card_purchase_dt, country, city
FROM profiles p FULL JOIN newest m USING (card_id)"""

CARD_LIMIT_VERSIONS = f"""
WITH {HISTORY}, {RUNNING_LIMITS},
published AS (
    SELECT *, (floor(transaction_dt / 14400)::BIGINT + 1) * 14400 AS valid_from
    FROM running_limits
    QUALIFY transaction_dt = max(transaction_dt) OVER (PARTITION BY card_id, valid_from)
)
SELECT card_id, valid_from,
       lead(valid_from) OVER (PARTITION BY card_id ORDER BY valid_from) AS valid_to,
       ucl, postcode, transaction_dt
FROM published"""

CARD_INPUT_AUDIT = f"""
WITH {PROFILES}, {DIRECTORY}
SELECT 'rejected' AS check_name, count(*) AS checked,
       count(*) FILTER (card_id IS NULL OR transaction_dt IS NULL) AS failed
FROM records
UNION ALL SELECT 'replaced', count(*), count(*) FILTER (replaced) FROM (
    SELECT card_id IS NOT NULL AND transaction_dt IS NOT NULL
           AND line_no < max(line_no) OVER (PARTITION BY card_id, transaction_dt) AS replaced
    FROM records
)
UNION ALL SELECT 'odd_status', count(*),
                 count(*) FILTER (coalesce(status, '') NOT IN ('GENUINE', 'FRAUD'))
FROM history
UNION ALL SELECT 'unknown_card', count(*), count(*) - count(m.card_id)
FROM history h LEFT JOIN card_member m ON h.card_id = m.card_id
UNION ALL SELECT 'member_mismatch', count(*), count(*) FILTER (h.member_id != m.member_id)
FROM history h LEFT JOIN card_member m ON h.card_id = m.card_id
UNION ALL SELECT 'unknown_postcode', count(*), count(*) - count(lat)
FROM history LEFT JOIN directory USING (postcode)
UNION ALL SELECT 'no_score', count(*), count(*) - count(score)
FROM card_member LEFT JOIN member_score USING (member_id)
UNION ALL SELECT 'no_profile', count(*), count(*) - count(transaction_dt)
FROM card_member LEFT JOIN profiles USING (card_id)"""

"""The fraud queries in DuckDB SQL, over views named after the raw tables."""

from swipebeat.plans.cards_sql import (
    BACKTEST,
    DIRECTORY,
    HISTORY,
    LEGS,
    LIVE_VERDICTS,
    MESSAGES,
    PROFILES,
    verdicts_cte,
)

BACKFILL = f"""
{PROFILES}, {DIRECTORY}, {MESSAGES},
{verdicts_cte("messages", "profiles", "verdicts", order="m.transaction_dt, m.msg_offset")}"""

MESSAGE_VALIDATION = f"""
WITH {MESSAGES}
SELECT * EXCLUDE (received_at) FROM messages
UNION ALL BY NAME
SELECT msg_offset, reject_reason FROM checked_messages WHERE reject_reason IS NOT NULL"""

FRAUD_SCORING_BACKFILL = f"""
WITH {BACKFILL}
SELECT msg_offset, card_id, transaction_dt, prev_postcode, prev_dt, km, status, reasons
FROM verdicts"""

VERDICT_ORDER_DIFFERENCES = f"""
WITH {BACKFILL}, {verdicts_cte("messages", "profiles", "live")}
SELECT msg_offset, live.card_id, live.transaction_dt,
       live.status AS live_status, live.reasons AS live_reasons,
       verdicts.status AS backfill_status, verdicts.reasons AS backfill_reasons
FROM live JOIN verdicts USING (msg_offset)
WHERE live.reasons != verdicts.reasons"""

FRAUD_DAILY_REPORT = f"""
WITH {LIVE_VERDICTS}
SELECT make_timestamp(transaction_dt * 1000000)::DATE AS txn_date, state_name, count(*) AS messages,
       count(*) FILTER (status = 'FRAUD') AS frauds,
       count(DISTINCT card_id) FILTER (status = 'FRAUD') AS fraud_cards,
       coalesce(sum(amount) FILTER (status = 'FRAUD'), 0) AS fraud_amount,
       count(*) FILTER (contains(reasons, 'over_ucl')) AS over_ucl,
       count(*) FILTER (contains(reasons, 'low_score')) AS low_score,
       count(*) FILTER (contains(reasons, 'too_fast')) AS too_fast,
       count(*) FILTER (contains(reasons, 'no_profile')) AS no_profile,
       count(*) FILTER (contains(reasons, 'unknown_postcode')) AS unknown_postcode
FROM verdicts LEFT JOIN directory USING (postcode)
GROUP BY txn_date, state_name"""

FRAUD_THRESHOLD_SWEEP = f"""
WITH {BACKFILL},
thresholds AS (
    SELECT [2, 3, 4][i // 9 + 1] AS sigmas, [150, 200, 250][i // 3 % 3 + 1] AS min_score,
           [900, 3600, 14400][i % 3 + 1] AS max_kmh
    FROM range(27) t(i)
),
cases AS (SELECT v.*, moving_average, std_dev FROM verdicts v LEFT JOIN profiles USING (card_id))
SELECT sigmas, min_score, max_kmh, count(card_id) AS blocked,
       count(DISTINCT card_id) AS blocked_cards, coalesce(sum(amount), 0) AS blocked_amount
FROM thresholds LEFT JOIN cases
    ON amount - (moving_average + sigmas * std_dev) > 0.000001 OR score < min_score
    OR km > max_kmh / 3600 * abs(transaction_dt - prev_dt)
GROUP BY sigmas, min_score, max_kmh"""

FRAUD_RULE_EVALUATION = f"""
WITH {HISTORY}, {DIRECTORY}, {LEGS}, {BACKTEST},
cases AS (
    SELECT status = 'FRAUD' AS fraud, over_limit AS over_ucl,
           coalesce(score < 200, false) AS low_score,
           coalesce(km_per_second > 4, false) AS too_fast,
           over_ucl OR low_score OR too_fast AS any_rule
    FROM history JOIN backtest USING (card_id, transaction_dt)
    LEFT JOIN legs USING (card_id, transaction_dt)
    LEFT JOIN (FROM card_member JOIN member_score USING (member_id)) USING (card_id)
    WHERE status IN ('FRAUD', 'GENUINE')
),
outcomes AS (
    SELECT rule_name, count(*) FILTER (fired AND fraud) AS true_pos,
           count(*) FILTER (fired AND NOT fraud) AS false_pos,
           count(*) FILTER (NOT fired AND fraud) AS false_neg,
           count(*) FILTER (NOT fired AND NOT fraud) AS true_neg
    FROM unnest(['over_ucl', 'low_score', 'too_fast', 'any_rule']) names(rule_name)
    LEFT JOIN (
        FROM cases UNPIVOT (fired FOR rule_name IN (over_ucl, low_score, too_fast, any_rule))
    ) USING (rule_name)
    GROUP BY rule_name
)
SELECT *, coalesce(true_pos / nullif(true_pos + false_pos, 0), 0) AS "precision",
       coalesce(true_pos / nullif(true_pos + false_neg, 0), 0) AS recall,
       coalesce(2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0), 0) AS f1
FROM outcomes"""

TERMINAL_FRAUD_RANKING = f"""
WITH {HISTORY}, {DIRECTORY},
terminals AS (
    SELECT state_name, h.pos_id, count(*) AS transactions,
           count(*) FILTER (status = 'FRAUD') AS frauds,
           count(DISTINCT card_id) FILTER (status = 'FRAUD') AS fraud_cards
    FROM history h JOIN directory USING (postcode)
    WHERE h.pos_id IS NOT NULL AND state_name IS NOT NULL
    GROUP BY ALL
)
SELECT state_name, row_number() OVER worst::INT AS place, pos_id, transactions, frauds, fraud_cards,
       frauds / transactions AS fraud_rate
FROM terminals WHERE frauds > 0
WINDOW worst AS (PARTITION BY state_name ORDER BY fraud_cards DESC, frauds DESC, pos_id)
QUALIFY place <= 10"""

"""The streaming feed queries in DuckDB SQL, over views named after the raw tables."""

from swipebeat.plans.cards_sql import DIRECTORY, MESSAGES, PROFILES

STREAM_MESSAGE_COUNTS = f"""
WITH {MESSAGES}
SELECT floor(epoch(received_at))::BIGINT AS interval_start, count(*) AS messages,
       count(reject_reason) AS rejected
FROM checked_messages GROUP BY interval_start"""

STREAM_MESSAGE_ENRICHMENT = f"""
WITH {PROFILES}, {DIRECTORY}, {MESSAGES}
SELECT msg_offset, card_id, amount, m.postcode, ucl, score, p.postcode AS profile_postcode,
       p.transaction_dt AS profile_dt, here.lat, here.lon,
       there.lat AS profile_lat, there.lon AS profile_lon
FROM messages m LEFT JOIN profiles p USING (card_id)
LEFT JOIN directory here ON here.postcode = m.postcode
LEFT JOIN directory there ON there.postcode = p.postcode"""

STREAM_CARD_BURSTS = f"""
WITH {MESSAGES},
gaps AS (
    SELECT *, transaction_dt - lag(transaction_dt) OVER card AS gap
    FROM messages WINDOW card AS (PARTITION BY card_id ORDER BY transaction_dt)
),
runs AS (
    SELECT *, count(*) FILTER (gap >= 60) OVER (PARTITION BY card_id ORDER BY transaction_dt) AS run
    FROM gaps
)
SELECT card_id, min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt,
       count(*) AS messages, count(DISTINCT postcode) AS postcodes, sum(amount) AS total_amount
FROM runs GROUP BY card_id, run HAVING count(*) >= 3"""

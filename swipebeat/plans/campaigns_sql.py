"""The listener and notification queries in DuckDB SQL, over views named after the raw tables."""

_DATE = r"""CASE WHEN regexp_full_match(date_orig, '\d{8}') AND date_orig NOT LIKE '0000%'
                 THEN try_strptime(date_orig, '%Y%m%d')::DATE END"""

ARTIST_PLAYS = f"""
artist_plays AS MATERIALIZED (
    SELECT userid, artistid, play_date, count(*) AS plays
    FROM (SELECT *, {_DATE} AS play_date FROM listen_activity) JOIN song_artists USING (songid)
    WHERE userid IS NOT NULL AND artistid IS NOT NULL AND play_date IS NOT NULL
    GROUP BY ALL
)"""

FIRST_CLICKS = f"""
first_clicks AS (
    SELECT notificationid, userid, min({_DATE}) AS click_date
    FROM notification_clicks WHERE notificationid IS NOT NULL AND userid IS NOT NULL
    GROUP BY ALL HAVING click_date IS NOT NULL
)"""

AUDIENCES = f"""
{ARTIST_PLAYS},
members AS (
    SELECT userid, sum(plays) AS weight, floor(log2(sum(plays) + 0.5))::INT AS cohort
    FROM artist_plays GROUP BY userid
),
ranking AS (
    SELECT *, plays / sum(plays) OVER (PARTITION BY cohort) AS play_share,
           dense_rank() OVER (PARTITION BY cohort ORDER BY plays DESC)::INT AS artist_rank
    FROM (
        SELECT cohort, artistid, sum(plays)::BIGINT AS plays, count(DISTINCT userid) AS listeners
        FROM artist_plays JOIN members USING (userid) GROUP BY ALL
    )
),
favourites AS (SELECT cohort, artistid AS topartistid, plays FROM ranking WHERE artist_rank = 1),
audiences AS MATERIALIZED (
    SELECT userid, topartistid, weight FROM members JOIN favourites USING (cohort)
),
promotions AS (
    SELECT DISTINCT notificationid, artistid AS topartistid
    FROM notification_artists WHERE notificationid IS NOT NULL
),
targets AS (
    SELECT DISTINCT notificationid, userid FROM promotions JOIN audiences USING (topartistid)
),
clickers AS (SELECT DISTINCT notificationid, userid, true AS clicked FROM notification_clicks),
rates AS (
    SELECT notificationid, topartistid, count(*) AS notifiedcount, count(clicked) AS clickedcount,
           clickedcount / notifiedcount AS ctr
    FROM promotions JOIN audiences USING (topartistid)
    LEFT JOIN clickers USING (notificationid, userid)
    GROUP BY notificationid, topartistid
)"""

LISTENING_FEATURES = f"""
WITH {ARTIST_PLAYS}
SELECT userid, artistid, play_date, plays,
       dense_rank() OVER (ORDER BY of_user DESC, userid) - 1 AS userid_ind,
       dense_rank() OVER (ORDER BY of_artist DESC, artistid) - 1 AS artistid_ind,
       dense_rank() OVER (ORDER BY of_date DESC, play_date) - 1 AS date_ind
FROM (
    SELECT *, sum(plays) OVER (PARTITION BY userid) AS of_user,
           sum(plays) OVER (PARTITION BY artistid) AS of_artist,
           sum(plays) OVER (PARTITION BY play_date) AS of_date
    FROM artist_plays
)"""

COHORT_TOP_ARTISTS = f"""
WITH {AUDIENCES}
SELECT cohort, topartistid, plays, count(*) AS listeners
FROM favourites JOIN members USING (cohort) GROUP BY ALL"""

COHORT_ARTIST_RANKING = f"WITH {AUDIENCES} SELECT * FROM ranking"

ARTIST_AUDIENCE_EXPORT = f"""
WITH {AUDIENCES}
SELECT userid AS tonotifyuserid, topartistid, rank() OVER (ORDER BY topartistid) AS clusterid
FROM audiences"""

CTR_BY_AUDIENCE = f"WITH {AUDIENCES} SELECT * FROM rates"

CTR_BY_MATCHED_CLICK = f"""
WITH {AUDIENCES},
matches AS (
    SELECT notificationid, userid, artistid AS topartistid
    FROM notification_clicks JOIN notification_artists USING (notificationid)
)
SELECT notificationid, topartistid, sum(weight)::BIGINT AS notifiedcount,
       sum(if(notificationid IS NULL, 0, weight))::BIGINT AS clickedcount,
       clickedcount / notifiedcount AS ctr
FROM audiences LEFT JOIN matches USING (userid, topartistid)
GROUP BY notificationid, topartistid"""

TOP_NOTIFICATION_AUDIENCES = f"""
WITH {AUDIENCES},
best AS (SELECT notificationid FROM rates ORDER BY ctr DESC, notificationid, topartistid LIMIT 5)
SELECT notificationid, userid, topartistid AS artistid
FROM promotions JOIN audiences USING (topartistid)
WHERE notificationid IN (FROM best)"""

NOTIFICATION_TARGETING_LIFT = f"""
WITH {AUDIENCES},
inside AS (
    SELECT notificationid, count(*) AS users, count(clicked) AS hits
    FROM targets LEFT JOIN clickers USING (notificationid, userid) GROUP BY ALL
),
overall AS (
    SELECT notificationid, count(*) AS hits FROM clickers JOIN members USING (userid) GROUP BY ALL
),
counts AS (
    SELECT notificationid, coalesce(users, 0) AS targeted,
           coalesce(inside.hits, 0) AS targeted_clickers,
           (SELECT count(*) FROM members) - targeted AS untargeted,
           coalesce(overall.hits, 0) - targeted_clickers AS untargeted_clickers
    FROM (SELECT DISTINCT notificationid FROM promotions)
    LEFT JOIN inside USING (notificationid) LEFT JOIN overall USING (notificationid)
)
SELECT *, (targeted_clickers / nullif(targeted, 0)) / (nullif(untargeted_clickers, 0) / untargeted)
              AS lift
FROM counts"""

CLICK_TO_LISTEN_CONVERSION = f"""
WITH {ARTIST_PLAYS}, {FIRST_CLICKS},
users AS (
    SELECT notificationid, userid,
           count(*) FILTER (click_date - play_date BETWEEN 1 AND 3) > 0 AS earlier,
           count(*) FILTER (play_date - click_date BETWEEN 0 AND 2) > 0 AS later
    FROM first_clicks LEFT JOIN notification_artists USING (notificationid)
    LEFT JOIN artist_plays USING (userid, artistid)
    GROUP BY notificationid, userid
)
SELECT notificationid, count(*) AS clickers, count(*) FILTER (earlier) AS played_before,
       count(*) FILTER (later) AS played_after, count(*) FILTER (later AND NOT earlier) AS converted
FROM users GROUP BY notificationid"""

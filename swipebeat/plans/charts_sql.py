"""The chart queries in DuckDB SQL, over views named after the raw tables."""

PLAYS = r"""
lines AS (
    SELECT string_split(raw_line, ',') AS f,
           CASE
               WHEN coalesce(len(f), 0) < 5 THEN 'short_line'
               WHEN NOT regexp_full_match(f[5], '\d{4}-\d\d-\d\d') OR f[5] LIKE '0000%'
                 OR try_cast(f[5] AS DATE) IS NULL THEN 'bad_date'
               WHEN NOT regexp_full_match(f[4], '[+-]?\d{1,9}') THEN 'bad_hour'
           END AS reject_reason
    FROM play_log
),
checked_lines AS MATERIALIZED (
    SELECT if(reject_reason IS NULL, f[1], NULL) AS songid,
           if(reject_reason IS NULL, try_cast(f[5] AS DATE), NULL) AS play_date,
           if(reject_reason IS NULL, try_cast(f[4] AS INT), NULL) AS play_hour, reject_reason
    FROM lines
),
valid_plays AS (FROM checked_lines WHERE reject_reason IS NULL)"""

BUCKETS = f"""
{PLAYS},
all_buckets AS MATERIALIZED (
    SELECT songid, play_date,
           CASE WHEN play_hour NOT BETWEEN 0 AND 18 THEN 75 WHEN play_hour > 12 THEN 50
                WHEN play_hour > 6 THEN 25 ELSE 0 END AS daypart,
           count(*) AS plays
    FROM valid_plays GROUP BY ALL
),
buckets AS (FROM all_buckets WHERE play_date < DATE '2023-12-31'),
chart_dates AS (SELECT DATE '2023-12-25' + i::INT AS chart_date FROM range(7) t(i))"""

_DEVIATION = "coalesce(floor(stddev_samp(plays) * 10 + 0.5 + 1e-9) / 10, 0)"


def chart_ctes(
    buckets: str = "buckets",
    item: str = "songid",
    days: int = 1,
    whole_days: bool = False,
    known_before: str = "DATE '2023-12-31'",
) -> str:
    """Return the ``scores`` and ``chart`` CTEs for a lookback window of ``days`` days.

    ``whole_days`` also disables recency weighting and excludes an item from all charts after a
    gap. Baselines use the buckets dated before ``known_before``.
    """
    x_expr = f"100 * ({days} - (chart_date - play_date))" + (
        "" if whole_days else " + daypart"
    )
    recency_weight = f"""CASE WHEN x <= {40 * days} THEN 1 WHEN x <= {60 * days} THEN 4
                       WHEN x <= {80 * days} THEN 8 ELSE 16 END"""
    frame_start = "UNBOUNDED PRECEDING" if whole_days else "CURRENT ROW"
    return f"""
baselines AS (
    SELECT chart_date, {item}, sum(plays) / count(*) AS mean_plays, {_DEVIATION} AS stdev,
           count(*) FILTER (chart_date - play_date BETWEEN 1 AND {days}) AS in_window
    FROM chart_dates JOIN {buckets} ON play_date < {known_before}
    GROUP BY chart_date, {item}
),
supported AS (
    FROM baselines
    QUALIFY min(in_window) OVER (PARTITION BY {item} ORDER BY chart_date ROWS {frame_start}) >= 3
),
points AS (
    SELECT chart_date, {item}, stdev, plays AS y, {x_expr} AS x,
           round(abs(stdev / nullif(plays - mean_plays, 0)) * {1 if whole_days else recency_weight} * 10)
               ::HUGEINT AS w
    FROM supported JOIN {buckets} USING ({item})
    WHERE chart_date - play_date BETWEEN 1 AND {days}
),
scores AS (
    SELECT chart_date, {item}, count(*)::INT AS points,
           (sum(w) * sum(w * x * y) - sum(w * x) * sum(w * y))
               / (sum(w) * sum(w * x * x) - sum(w * x) * sum(w * x)) AS slope,
           slope * stdev AS trend
    FROM points WHERE w > 0
    GROUP BY chart_date, {item}, stdev HAVING min(x) < max(x)
),
chart AS MATERIALIZED (
    SELECT chart_date, row_number() OVER best::INT AS chart_position, {item}, trend
    FROM scores WINDOW best AS (PARTITION BY chart_date ORDER BY round(trend, 9) DESC, {item})
    QUALIFY chart_position <= 100
)"""


SONG_CHART = f"{BUCKETS}, {chart_ctes()}"

DAYPART_PLAY_COUNTS = f"""
WITH {BUCKETS}
SELECT songid, play_date, daypart, (day(play_date) * 100 + daypart)::INT AS daytime, plays
FROM buckets"""

SONG_BASELINES = f"""
WITH {BUCKETS}
SELECT songid, count(*) AS buckets, sum(plays)::BIGINT AS total_plays, avg(plays) AS mean_plays,
       {_DEVIATION} AS stdev
FROM buckets GROUP BY songid"""

SONG_TREND_SCORES = f"WITH {SONG_CHART} SELECT * FROM scores"

TRENDING_CHART_WEEK_WINDOW = f"WITH {BUCKETS}, {chart_ctes(days=7)} SELECT * FROM chart"

TRENDING_CHART_DAY_AXIS = f"""
WITH {BUCKETS}, {chart_ctes(days=3, whole_days=True)} SELECT * FROM chart"""

TRENDING_CHART_DAILY_UPDATE = f"""
WITH {BUCKETS}, {chart_ctes(known_before="chart_date")} SELECT * FROM chart"""

TRENDING_ARTISTS = f"""
WITH {BUCKETS},
artist_buckets AS (
    SELECT artistid, play_date, daypart, sum(plays)::BIGINT AS plays
    FROM buckets JOIN (SELECT DISTINCT * FROM song_artists) USING (songid)
    WHERE artistid IS NOT NULL GROUP BY ALL
),
{chart_ctes("artist_buckets", "artistid")}
SELECT * FROM chart"""

CHART_MOVEMENTS = f"""
WITH {SONG_CHART},
careers AS (
    SELECT d.chart_date, songid,
           min(c.chart_position) FILTER (c.chart_date = d.chart_date) AS today,
           min(c.chart_position) FILTER (c.chart_date = d.chart_date - 1) AS yesterday,
           count(*)::INT AS days_charted, min(c.chart_position) AS best_position
    FROM chart_dates d JOIN chart c ON c.chart_date <= d.chart_date
    GROUP BY d.chart_date, songid
)
SELECT chart_date, songid, today AS chart_position, yesterday AS prev_position,
       CASE WHEN today < yesterday THEN 'up' WHEN today > yesterday THEN 'down'
            WHEN today = yesterday THEN 'same' WHEN today IS NULL THEN 'out'
            WHEN days_charted > 1 THEN 'back' ELSE 'new' END AS movement,
       days_charted, best_position
FROM careers WHERE coalesce(today, yesterday) IS NOT NULL"""

TRENDING_VERSUS_MOST_PLAYED = f"""
WITH {SONG_CHART},
played AS (
    SELECT play_date AS chart_date, songid, count(*) AS plays,
           row_number() OVER (PARTITION BY play_date ORDER BY count(*) DESC, songid) AS place
    FROM valid_plays GROUP BY play_date, songid
)
SELECT chart_date, count(chart_position)::INT AS charted,
       (count(chart_position) FILTER (place <= 100))::INT AS hits,
       coalesce(sum(plays), 0)::BIGINT AS day_plays,
       coalesce(sum(plays) FILTER (chart_position IS NOT NULL), 0)::BIGINT AS charted_plays,
       charted_plays / nullif(day_plays, 0) AS play_share
FROM chart_dates
LEFT JOIN (FROM chart FULL JOIN played USING (chart_date, songid)) USING (chart_date)
GROUP BY chart_date"""

SESSIONS = rf"""
{PLAYS},
timed_plays AS (
    SELECT f[2] AS userid, f[1] AS songid, try_cast(f[3] AS BIGINT) AS played_ts FROM lines
    WHERE reject_reason IS NULL AND f[2] <> '' AND regexp_full_match(f[3], '\d{{1,10}}')
),
sessions AS (
    SELECT userid, session_no, min(played_ts) AS start_ts, max(played_ts) AS end_ts,
           count(*) AS plays, count(DISTINCT songid) AS songs
    FROM (
        SELECT *, (count_if(gap IS NULL OR gap >= 1800) OVER listener)::INT AS session_no
        FROM (
            SELECT *, played_ts - lag(played_ts) OVER (PARTITION BY userid ORDER BY played_ts)
                          AS gap
            FROM timed_plays
        )
        WINDOW listener AS (PARTITION BY userid ORDER BY played_ts)
    )
    GROUP BY ALL
)"""

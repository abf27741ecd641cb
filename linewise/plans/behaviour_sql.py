"""DuckDB statements stating what the jobs on chatters' behaviour return."""

from linewise.plans.chat_sql import LINES_CTE, MESSAGE_RE, MESSAGES_CTE
from linewise.plans.leaderboards_sql import _windowed
from linewise.plans.lookups_sql import LISTING_DOCS_CTE, LISTING_ROWS_CTE

AUTHOR_BURSTS_SQL = f"""WITH logs AS (
    SELECT DISTINCT line_id, ts, line FROM chat_lines UNION ALL SELECT DISTINCT line_id, ts, line FROM relay_lines),
authored AS (SELECT ts, regexp_extract(line, '{MESSAGE_RE}', 1, 's') AS author FROM logs
             WHERE regexp_matches(line, '{MESSAGE_RE}', 's')),
counts AS ({_windowed('authored', 'author')})
SELECT to_timestamp(window_end_s) AS window_end, author, n, usual
FROM (SELECT *, median(n) OVER (PARTITION BY author ORDER BY window_end_s
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS usual FROM counts)
WHERE n >= 10 AND n > 5 * usual"""

AUDIENCE_MOVES_SQL = f"""WITH {LINES_CTE},\n{MESSAGES_CTE},
ordered AS (SELECT ts, author, channel AS to_channel,
                   lag(channel) OVER (PARTITION BY author ORDER BY ts, line_id) AS from_channel
            FROM messages WHERE ts IS NOT NULL)
SELECT to_timestamp((epoch_us(ts) // 60000000) * 60 + 60 * k) AS window_end, from_channel, to_channel,
       count(*) AS moves, count(DISTINCT author) AS authors
FROM ordered, range(1, 6) r(k) WHERE from_channel <> to_channel GROUP BY ALL"""

COPIED_MESSAGES_SQL = rf"""WITH {LINES_CTE}, {MESSAGES_CTE},
posts AS (SELECT line_id, ts, author, channel, trim(regexp_replace(body, '[ \t\r\n]+', ' ', 'g'), ' ') AS text
          FROM messages WHERE ts IS NOT NULL),
spread AS (SELECT text, count(*) AS messages, count(DISTINCT author) AS authors, count(DISTINCT channel) AS channels
           FROM posts WHERE len(string_split(text, ' ')) >= 5 GROUP BY text HAVING count(DISTINCT author) >= 3),
firsts AS (SELECT text, ts, author, channel FROM posts
           QUALIFY row_number() OVER (PARTITION BY text ORDER BY ts, line_id) = 1),
counts AS ({_windowed('posts', 'text')}),
peaks AS (SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY text ORDER BY n DESC, window_end_s) = 1)
SELECT s.text, messages, authors, channels, f.ts AS first_ts, f.author AS first_author, f.channel AS first_channel,
       to_timestamp(p.window_end_s) AS peak_end, p.n AS peak_messages
FROM spread s JOIN firsts f ON f.text = s.text JOIN peaks p ON p.text = s.text"""

LISTING_ENGAGEMENT_SQL = f"""WITH {LINES_CTE},\n{MESSAGES_CTE},\n{LISTING_DOCS_CTE},\n{LISTING_ROWS_CTE},
heard AS (
    SELECT r.doc_id, r.idx, r.fetched_at, r.name, r.viewers, count(m.line_id) AS messages, count(DISTINCT m.author) AS authors
    FROM listing_rows r LEFT JOIN messages m
      ON m.channel = r.name AND m.ts >= r.fetched_at - INTERVAL 5 MINUTE AND m.ts < r.fetched_at
    GROUP BY ALL)
SELECT *, CASE WHEN viewers > 0 THEN 1000::DOUBLE * messages / viewers END AS per_1000_viewers FROM heard"""

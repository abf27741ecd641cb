"""DuckDB statement stating the rows of the chat report."""

from linewise.plans.chat_sql import EMOTICON_CTES, FOLLOWED_LINES_CTE
from linewise.plans.leaderboards_sql import CUMULATIVE, _alternating, _windowed
from linewise.plans.lookups_sql import FOLLOWED_CTES


def report_sql(on_time: bool = False) -> str:
    """The report's titled rows; ``on_time`` applies the streaming lateness rule to every count."""
    return f"""WITH RECURSIVE {EMOTICON_CTES},\n{FOLLOWED_CTES},\n{FOLLOWED_LINES_CTE},
counts AS ({_windowed('emoticons', 'token', on_time)}),
author_counts AS ({_windowed('followed_authors', 'channel, author', on_time)}),
{_alternating('counts', 'token')},
top AS (SELECT window_end_s, token, {CUMULATIVE.format(k='token')} AS score FROM counts),
authors AS (SELECT window_end_s, channel, author, {CUMULATIVE.format(k='channel, author')} AS score FROM author_counts),
rows AS (
    SELECT 'Top10 emoticons' AS title, window_end_s, token AS k, score,
           row_number() OVER (PARTITION BY window_end_s ORDER BY score DESC, token) AS rnk FROM top
    UNION ALL
    SELECT 'Top10 rising emoticons', window_end_s, token, score,
           row_number() OVER (PARTITION BY window_end_s ORDER BY score DESC, token) FROM walk
    UNION ALL
    SELECT 'Top 10 users for channel ' || channel, window_end_s, author, score,
           row_number() OVER (PARTITION BY window_end_s, channel ORDER BY score DESC, author) FROM authors)
SELECT title, to_timestamp(window_end_s) AS window_end, rnk, k || ' (' || CAST(score AS VARCHAR) || ' occurrences)' AS text
FROM rows WHERE rnk <= 10"""


CHAT_REPORT_SQL = report_sql()

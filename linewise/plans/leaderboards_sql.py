"""DuckDB statements stating what the window leaderboards return.

Window counts expand every counted row into its five windows directly,
and the alternating score is a recursive walk over each key's windows, so
neither shares the pane counting or the closed form used by the Spark jobs.
"""

from linewise.plans.chat_sql import (
    BODY_TOKENS_CTE,
    EMOTICON_CTES,
    FOLLOWED_LINES_CTE,
    LINES_CTE,
    MESSAGES_CTE,
)
from linewise.plans.lookups_sql import FOLLOWED_CTES, VOCABULARY_CTES


def _windowed(source: str, keys: str, on_time: bool = False) -> str:
    """Per-window counts (window_end_s, keys, n) of the rows of ``source`` having ts.

    With ``on_time``, a row counts in a window only when it arrived before
    the window's end plus ten minutes (the streaming rule).
    """
    late = " AND epoch_us(received_at) < ((epoch_us(ts) // 60000000) * 60 + 60 * k + 600) * 1000000" if on_time else ""
    return f"""SELECT (epoch_us(ts) // 60000000) * 60 + 60 * k AS window_end_s, {keys}, count(*) AS n
    FROM {source}, range(1, 6) r(k) WHERE ts IS NOT NULL{late} GROUP BY ALL"""


def _ranked(scored: str, groups: str, key: str, cols: str) -> str:
    return f"""SELECT {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY {groups} ORDER BY score DESC, {key}) AS rnk FROM {scored})
WHERE rnk <= 10"""


EMOTICON_WINDOW_COUNTS_CTE = f"counts AS ({_windowed('emoticons', 'token')})"
BOARD_COLS = "to_timestamp(window_end_s) AS window_end, rnk, token, n, score"
AUTHOR_COLS = "to_timestamp(window_end_s) AS window_end, channel, rnk, author, n, score"

CUMULATIVE = "sum(n) OVER (PARTITION BY {k} ORDER BY window_end_s ROWS UNBOUNDED PRECEDING)"

EMOTICON_WINDOW_COUNTS_SQL = f"""WITH {EMOTICON_CTES},\n{EMOTICON_WINDOW_COUNTS_CTE}
SELECT to_timestamp(window_end_s) AS window_end, token, n FROM counts"""

RUNNING_TOTALS_SQL = f"""WITH {EMOTICON_CTES},\n{EMOTICON_WINDOW_COUNTS_CTE}
SELECT to_timestamp(window_end_s) AS window_end, token, n, {CUMULATIVE.format(k='token')} AS score FROM counts"""


def _alternating(counts: str, key: str, seed: str = "0") -> str:
    """Recursive CTE body producing (window_end_s, key, n, score) with score = n - previous score."""
    return f"""seq AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY window_end_s) AS j FROM {counts}),
walk AS (
    SELECT s.window_end_s, s.{key}, s.n, s.j, s.n - {seed} AS score FROM seq s WHERE s.j = 1
    UNION ALL
    SELECT s.window_end_s, s.{key}, s.n, s.j, s.n - w.score FROM walk w JOIN seq s ON s.{key} = w.{key} AND s.j = w.j + 1)"""


RUNNING_DELTAS_SQL = f"""WITH RECURSIVE {EMOTICON_CTES},\n{EMOTICON_WINDOW_COUNTS_CTE},\n{_alternating('counts', 'token')}
SELECT to_timestamp(window_end_s) AS window_end, token, n, score FROM walk"""

RANK_ALL_EMOTICONS_SQL = f"""WITH {EMOTICON_CTES},\n{EMOTICON_WINDOW_COUNTS_CTE}
SELECT to_timestamp(window_end_s) AS window_end, token, score,
       row_number() OVER (PARTITION BY window_end_s ORDER BY score DESC, token) AS rnk
FROM (SELECT *, {CUMULATIVE.format(k='token')} AS score FROM counts)"""

TOP_EMOTICONS_SQL = f"""WITH {EMOTICON_CTES},\n{EMOTICON_WINDOW_COUNTS_CTE},
scored AS (SELECT *, {CUMULATIVE.format(k='token')} AS score FROM counts)
{_ranked('scored', 'window_end_s', 'token', BOARD_COLS)}"""

TOP_EMOTICONS_WINDOW_SQL = f"""WITH {EMOTICON_CTES},\n{EMOTICON_WINDOW_COUNTS_CTE},
scored AS (SELECT *, n AS score FROM counts)
{_ranked('scored', 'window_end_s', 'token', BOARD_COLS)}"""

RISING_EMOTICONS_CHANGE_SQL = f"""WITH {EMOTICON_CTES},\n{EMOTICON_WINDOW_COUNTS_CTE},
scored AS (SELECT c.*, c.n - coalesce(p.n, 0) AS score FROM counts c
           LEFT JOIN counts p ON p.token = c.token AND p.window_end_s = c.window_end_s - 60)
{_ranked('scored', 'window_end_s', 'token', BOARD_COLS)}"""

RISING_EMOTICONS_SQL = f"""WITH RECURSIVE {EMOTICON_CTES},\n{EMOTICON_WINDOW_COUNTS_CTE},\n{_alternating('counts', 'token')}
{_ranked('walk', 'window_end_s', 'token', BOARD_COLS)}"""

SEEDS_CTE = """seeds AS (
    SELECT token, sum(score) AS seed FROM score_seeds WHERE board = '{board}' AND token IS NOT NULL GROUP BY token)"""

TOP_EMOTICONS_SEEDED_SQL = f"""WITH {EMOTICON_CTES},\n{EMOTICON_WINDOW_COUNTS_CTE},\n{SEEDS_CTE.format(board='top_emoticons')},
scored AS (SELECT c.*, coalesce(s.seed, 0) + {CUMULATIVE.format(k='c.token')} AS score
           FROM counts c LEFT JOIN seeds s ON s.token = c.token)
{_ranked('scored', 'window_end_s', 'token', BOARD_COLS)}"""

RISING_EMOTICONS_SEEDED_SQL = f"""WITH RECURSIVE {EMOTICON_CTES},\n{EMOTICON_WINDOW_COUNTS_CTE},
{SEEDS_CTE.format(board='rising_emoticons')},
seeded AS (SELECT c.*, coalesce(s.seed, 0) AS seed FROM counts c LEFT JOIN seeds s ON s.token = c.token),
{_alternating('seeded', 'token', 's.seed')}
{_ranked('walk', 'window_end_s', 'token', BOARD_COLS)}"""

TOP_EMOTICONS_BODY_SCOPE_SQL = f"""WITH {LINES_CTE},\n{VOCABULARY_CTES},\n{MESSAGES_CTE},\n{BODY_TOKENS_CTE},
emoticons AS (SELECT * FROM body_tokens WHERE token IN (SELECT token FROM vocab)),
{EMOTICON_WINDOW_COUNTS_CTE},
scored AS (SELECT *, {CUMULATIVE.format(k='token')} AS score FROM counts)
{_ranked('scored', 'window_end_s', 'token', BOARD_COLS)}"""

TOP_EMOTICONS_PER_CHANNEL_SQL = f"""WITH {LINES_CTE},\n{VOCABULARY_CTES},\n{MESSAGES_CTE},\n{BODY_TOKENS_CTE},
emoticons AS (SELECT * FROM body_tokens WHERE token IN (SELECT token FROM vocab)),
counts AS ({_windowed('emoticons', 'channel, token')}),
scored AS (SELECT *, {CUMULATIVE.format(k='channel, token')} AS score FROM counts)
{_ranked('scored', 'window_end_s, channel', 'token', "to_timestamp(window_end_s) AS window_end, channel, rnk, token, n, score")}"""

_AUTHOR_COUNTS = f"counts AS ({_windowed('followed_authors', 'channel, author')})"

TOP_AUTHORS_SQL = f"""WITH {LINES_CTE},\n{FOLLOWED_CTES},\n{FOLLOWED_LINES_CTE},\n{_AUTHOR_COUNTS},
scored AS (SELECT *, {CUMULATIVE.format(k='channel, author')} AS score FROM counts)
{_ranked('scored', 'window_end_s, channel', 'author', AUTHOR_COLS)}"""

TOP_AUTHORS_WINDOW_SQL = f"""WITH {LINES_CTE},\n{FOLLOWED_CTES},\n{FOLLOWED_LINES_CTE},\n{_AUTHOR_COUNTS},
scored AS (SELECT *, n AS score FROM counts)
{_ranked('scored', 'window_end_s, channel', 'author', AUTHOR_COLS)}"""

TOP_AUTHORS_SEEDED_SQL = f"""WITH {LINES_CTE},\n{FOLLOWED_CTES},\n{FOLLOWED_LINES_CTE},\n{_AUTHOR_COUNTS},
seeds AS (SELECT channel, token AS author, sum(score) AS seed FROM score_seeds
          WHERE board = 'top_authors' AND token IS NOT NULL AND channel IS NOT NULL GROUP BY ALL),
scored AS (SELECT c.*, coalesce(s.seed, 0) + {CUMULATIVE.format(k='c.channel, c.author')} AS score
           FROM counts c LEFT JOIN seeds s ON s.channel = c.channel AND s.author = c.author)
{_ranked('scored', 'window_end_s, channel', 'author', AUTHOR_COLS)}"""

TOP_AUTHORS_EXACT_MATCH_SQL = f"""WITH {LINES_CTE},\n{MESSAGES_CTE},\n{FOLLOWED_CTES},
followed_authors AS (SELECT * FROM messages WHERE channel IN (SELECT channel FROM followed)),
{_AUTHOR_COUNTS},
scored AS (SELECT *, {CUMULATIVE.format(k='channel, author')} AS score FROM counts)
{_ranked('scored', 'window_end_s, channel', 'author', AUTHOR_COLS)}"""

TOP_AUTHORS_ALL_CHANNELS_SQL = f"""WITH {LINES_CTE},\n{MESSAGES_CTE},
counts AS ({_windowed('messages', 'channel, author')}),
scored AS (SELECT *, {CUMULATIVE.format(k='channel, author')} AS score FROM counts)
{_ranked('scored', 'window_end_s, channel', 'author', AUTHOR_COLS)}"""

CHANNEL_WINDOW_ACTIVITY_SQL = f"""WITH {LINES_CTE},\n{MESSAGES_CTE}
SELECT to_timestamp((epoch_us(ts) // 60000000) * 60 + 60 * k) AS window_end, channel,
       count(*) AS messages, count(DISTINCT author) AS authors
FROM messages, range(1, 6) r(k) WHERE ts IS NOT NULL GROUP BY ALL"""

TOP_CHANNELS_BY_MESSAGES_SQL = f"""WITH {LINES_CTE},\n{MESSAGES_CTE},
counts AS ({_windowed('messages', 'channel')})
SELECT to_timestamp(window_end_s) AS window_end, rnk, channel, messages FROM (
    SELECT window_end_s, channel, n AS messages,
           row_number() OVER (PARTITION BY window_end_s ORDER BY n DESC, channel) AS rnk FROM counts)
WHERE rnk <= 10"""

# The generic fold with its default step (alternating, seeded) ranks like the seeded rising board.
KEYED_FOLD_SQL = RISING_EMOTICONS_SEEDED_SQL

TOP_EMOTICONS_ENTRIES_SQL = f"""WITH {EMOTICON_CTES},\n{EMOTICON_WINDOW_COUNTS_CTE},
scored AS (SELECT *, {CUMULATIVE.format(k='token')} AS score FROM counts),
board AS ({_ranked('scored', 'window_end_s', 'token', 'window_end_s, token, rnk')}),
now AS (SELECT * FROM board),
before AS (SELECT window_end_s + 60 AS window_end_s, token, rnk FROM board)
SELECT to_timestamp(coalesce(n.window_end_s, b.window_end_s)) AS window_end, coalesce(n.token, b.token) AS token,
       CASE WHEN n.token IS NOT NULL THEN 'entered' ELSE 'left' END AS change, coalesce(n.rnk, b.rnk) AS rnk
FROM now n FULL OUTER JOIN before b ON n.window_end_s = b.window_end_s AND n.token = b.token
WHERE (n.token IS NULL OR b.token IS NULL)
  AND coalesce(n.window_end_s, b.window_end_s) IN (SELECT window_end_s FROM board)"""

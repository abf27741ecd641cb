"""DuckDB statement stating what boards kept run by run return.

The boards after each run are computed from all lines that had landed by
then; a place is settled by the run after the last one whose row differs.
"""

from linewise.plans.chat_sql import EMOTICON_CTES, FOLLOWED_LINES_CTE
from linewise.plans.lookups_sql import FOLLOWED_CTES

BOARDS_BY_RUN_SQL = f"""WITH {EMOTICON_CTES},\n{FOLLOWED_CTES},\n{FOLLOWED_LINES_CTE},
items AS (
    SELECT epoch_us(received_at) // 3600000000 AS landed, ts, 'Top10 emoticons' AS title, token FROM emoticons
    UNION ALL
    SELECT epoch_us(received_at) // 3600000000, ts, 'Top 10 users for channel ' || channel, author FROM followed_authors),
runs AS (SELECT DISTINCT epoch_us(received_at) // 3600000000 AS run FROM chat_lines),
counts AS (
    SELECT run, title, token, (epoch_us(ts) // 60000000) * 60 + 60 * k AS window_end_s, count(*) AS n
    FROM items JOIN runs ON landed <= run, range(1, 6) r(k) WHERE ts IS NOT NULL GROUP BY ALL),
signed AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY run, title, token ORDER BY window_end_s) % 2 = 1 THEN -1 ELSE 1 END AS g FROM counts),
scores AS (
    SELECT run, title, token, window_end_s, sum(n) OVER key AS score FROM signed
    WINDOW key AS (PARTITION BY run, title, token ORDER BY window_end_s ROWS UNBOUNDED PRECEDING)
    UNION ALL
    SELECT run, 'Top10 rising emoticons', token, window_end_s, g * sum(g * n) OVER key FROM signed WHERE title = 'Top10 emoticons'
    WINDOW key AS (PARTITION BY run, title, token ORDER BY window_end_s ROWS UNBOUNDED PRECEDING)),
boards AS (
    SELECT run, title, window_end_s, row_number() OVER (PARTITION BY run, title, window_end_s ORDER BY score DESC, token) AS rnk, token, score
    FROM scores QUALIFY rnk <= 10),
final AS (SELECT * EXCLUDE (run) FROM boards WHERE run = (SELECT max(run) FROM runs)),
differing AS (
    SELECT f.title, f.window_end_s, f.rnk, max(r.run) FILTER (b.token IS DISTINCT FROM f.token OR b.score IS DISTINCT FROM f.score) AS last_other
    FROM final f JOIN runs r ON true
    LEFT JOIN boards b ON b.run = r.run AND b.title = f.title AND b.window_end_s = f.window_end_s AND b.rnk = f.rnk GROUP BY ALL)
SELECT title, to_timestamp(window_end_s) AS window_end, rnk, token, score::BIGINT AS score,
       to_timestamp(3600 * (1 + (SELECT min(run) FROM runs WHERE run > coalesce(last_other, -1)))) AS settled_at
FROM final JOIN differing USING (title, window_end_s, rnk)"""

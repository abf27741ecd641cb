"""DuckDB statement stating the history of emoticons: each line is matched with the one document in force."""

from linewise.plans.chat_sql import LINES_CTE, TOKENS_CTE
from linewise.plans.lookups_sql import EMOTE_DOCS_CTE, EMOTE_ROWS_CTE

EMOTICON_HISTORY_SQL = f"""WITH {LINES_CTE},\n{TOKENS_CTE},\n{EMOTE_DOCS_CTE},\n{EMOTE_ROWS_CTE},
docs AS (SELECT fetched_at, max(doc_id) AS doc_id, row_number() OVER (ORDER BY fetched_at) AS place, lead(fetched_at) OVER (ORDER BY fetched_at) AS until
         FROM emote_rows GROUP BY fetched_at),
listed AS (SELECT DISTINCT place, docs.fetched_at, until, value AS token FROM emote_rows JOIN docs USING (doc_id)),
used AS (SELECT place, token, count(*) AS n FROM tokens ASOF JOIN docs ON tokens.ts >= docs.fetched_at GROUP BY ALL),
counted AS (SELECT l.*, coalesce(n, 0) AS n, place - row_number() OVER (PARTITION BY token ORDER BY place) AS run FROM listed l LEFT JOIN used USING (place, token))
SELECT token, min(fetched_at) AS valid_from, arg_max(struct_pack(u := until), place).u AS valid_to, sum(n)::BIGINT AS uses FROM counted GROUP BY token, run"""

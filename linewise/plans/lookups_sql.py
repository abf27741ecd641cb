"""DuckDB statements stating what the lookup jobs return, over the raw tables.

They are independent restatements used to test the Spark jobs: the JSON
rules are written with DuckDB's JSON functions, not Spark's VARIANT.
"""

# Documents judged as a whole, for a document table and its array field and element test.
def _judged(table: str, field: str, element_ok: str) -> str:
    return f"""
    SELECT doc_id, fetched_at, json,
      CASE WHEN NOT json_valid(json) THEN 'malformed'
           WHEN coalesce(json_type(json, '$.{field}'), '') <> 'ARRAY' THEN 'bad_array'
           WHEN json_array_length(json, '$.{field}') = 0 THEN 'empty'
           WHEN list_bool_or(list_transform(json_extract(json, '$.{field}[*]'), lambda e: NOT coalesce({element_ok}, false))) THEN 'bad_element'
           ELSE 'ok' END AS status
    FROM {table}"""


def _text(expr_json: str, path: str) -> str:
    return f"""CASE json_type({expr_json}, '{path}')
        WHEN 'VARCHAR' THEN json_extract_string({expr_json}, '{path}')
        WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
        ELSE json_extract({expr_json}, '{path}')::VARCHAR END"""


EMOTE_ELEMENT_OK = "json_type(e) = 'OBJECT' AND json_exists(e, '$.regex')"
STREAM_ELEMENT_OK = "json_type(e) = 'OBJECT' AND json_type(e, '$.channel') = 'OBJECT' AND json_exists(e, '$.channel.name')"

EMOTE_DOCS_CTE = f"emote_docs AS ({_judged('emote_sets', 'emoticons', EMOTE_ELEMENT_OK)})"
LISTING_DOCS_CTE = f"listing_docs AS ({_judged('stream_listings', 'streams', STREAM_ELEMENT_OK)})"

EMOTE_ROWS_CTE = f"""emote_rows AS (
    SELECT doc_id, fetched_at, idx::INTEGER AS idx, {_text('e', '$.regex')} AS value
    FROM (SELECT doc_id, fetched_at, unnest(arr) AS e, generate_subscripts(arr, 1) - 1 AS idx
          FROM (SELECT doc_id, fetched_at, json_extract(json, '$.emoticons[*]') AS arr FROM emote_docs WHERE status = 'ok')))"""

LISTING_ROWS_CTE = f"""listing_rows AS (
    SELECT doc_id, fetched_at, idx::INTEGER AS idx, {_text('e', '$.channel.name')} AS name,
           CASE WHEN json_type(e, '$.viewers') IN ('UBIGINT', 'BIGINT') THEN json_extract(e, '$.viewers')::BIGINT END AS viewers
    FROM (SELECT doc_id, fetched_at, unnest(arr) AS e, generate_subscripts(arr, 1) - 1 AS idx
          FROM (SELECT doc_id, fetched_at, json_extract(json, '$.streams[*]') AS arr FROM listing_docs WHERE status = 'ok')))"""

TOP_CHANNELS_CTE = """top_channel_rows AS (
    SELECT doc_id, fetched_at, row_number() OVER (PARTITION BY doc_id ORDER BY viewers DESC, name) AS rnk,
           name AS channel, viewers
    FROM listing_rows WHERE viewers IS NOT NULL
    QUALIFY rnk <= 10)"""

FOLLOWED_CTE = """followed AS (
    SELECT rnk, channel, viewers FROM top_channel_rows
    WHERE doc_id = (SELECT doc_id FROM top_channel_rows ORDER BY fetched_at, doc_id LIMIT 1))"""

VOCAB_CTE = """vocab AS (
    SELECT DISTINCT value AS token FROM emote_rows
    WHERE doc_id = (SELECT doc_id FROM emote_rows ORDER BY fetched_at, doc_id LIMIT 1))"""

# CTE chains other statements start from.
VOCABULARY_CTES = ",\n".join([EMOTE_DOCS_CTE, EMOTE_ROWS_CTE, VOCAB_CTE])
FOLLOWED_CTES = ",\n".join([LISTING_DOCS_CTE, LISTING_ROWS_CTE, TOP_CHANNELS_CTE, FOLLOWED_CTE])

EMOTICON_VOCABULARY_SQL = f"WITH {EMOTE_DOCS_CTE},\n{EMOTE_ROWS_CTE}\nSELECT doc_id, idx, value FROM emote_rows"

LISTED_CHANNELS_SQL = f"WITH {LISTING_DOCS_CTE},\n{LISTING_ROWS_CTE}\nSELECT doc_id, idx, name, viewers FROM listing_rows"

LOOKUP_DOCUMENT_ERRORS_SQL = f"""WITH {EMOTE_DOCS_CTE}, {LISTING_DOCS_CTE}
SELECT 'emote_sets' AS source, doc_id, status FROM emote_docs
UNION ALL SELECT 'stream_listings', doc_id, status FROM listing_docs"""

TOP_CHANNELS_SQL = f"""WITH {LISTING_DOCS_CTE},\n{LISTING_ROWS_CTE},\n{TOP_CHANNELS_CTE}
SELECT doc_id, fetched_at, rnk, channel, viewers FROM top_channel_rows"""

FOLLOWED_CHANNELS_SQL = f"WITH {FOLLOWED_CTES}\nSELECT rnk, channel, viewers FROM followed"

VOCABULARY_CHANGES_SQL = f"""WITH {EMOTE_DOCS_CTE},\n{EMOTE_ROWS_CTE},
docs AS (SELECT DISTINCT doc_id, fetched_at FROM emote_rows),
pairs AS (SELECT doc_id, fetched_at, lag(doc_id) OVER (ORDER BY fetched_at, doc_id) AS prev_id FROM docs),
vals AS (SELECT DISTINCT doc_id, value FROM emote_rows)
SELECT p.doc_id, p.fetched_at, v.value, 'added' AS change
FROM pairs p JOIN vals v ON v.doc_id = p.doc_id
WHERE p.prev_id IS NOT NULL AND v.value NOT IN (SELECT value FROM vals w WHERE w.doc_id = p.prev_id)
UNION ALL
SELECT p.doc_id, p.fetched_at, v.value, 'removed'
FROM pairs p JOIN vals v ON v.doc_id = p.prev_id
WHERE v.value NOT IN (SELECT value FROM vals w WHERE w.doc_id = p.doc_id)"""

SEED_STATES_SQL = """SELECT board, CASE WHEN board = 'top_authors' THEN channel END AS channel, token,
       sum(score)::BIGINT AS seed
FROM score_seeds
WHERE token IS NOT NULL
  AND board IN ('top_emoticons', 'rising_emoticons', 'top_authors')
  AND (board <> 'top_authors' OR channel IS NOT NULL)
GROUP BY ALL"""

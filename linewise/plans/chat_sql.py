"""DuckDB statements stating what the whole-log chat jobs return."""

from linewise.plans.lookups_sql import FOLLOWED_CTES, VOCABULARY_CTES

# One row per line_id (copies are whole rows).
LINES_CTE = "lines AS (SELECT DISTINCT line_id, ts, received_at, line FROM chat_lines)"

# Well-formed message lines (RE2 with 's' so '.' also takes a carriage return).
MESSAGE_RE = r"^:([^! ]+)![^ ]* PRIVMSG #([^ ]+) :(.*)$"
MESSAGES_CTE = f"""messages AS (
    SELECT line_id, ts, received_at,
           regexp_extract(line, '{MESSAGE_RE}', 1, 's') AS author,
           regexp_extract(line, '{MESSAGE_RE}', 2, 's') AS channel,
           regexp_extract(line, '{MESSAGE_RE}', 3, 's') AS body
    FROM lines WHERE regexp_matches(line, '{MESSAGE_RE}', 's'))"""

TOKENS_CTE = """tokens AS (
    SELECT line_id, ts, received_at, unnest(t) AS token, (generate_subscripts(t, 1) - 1)::INTEGER AS idx
    FROM (SELECT line_id, ts, received_at, list_filter(string_split(line, ' '), lambda x: x <> '') AS t FROM lines))"""

BODY_TOKENS_CTE = """body_tokens AS (
    SELECT line_id, ts, channel, unnest(t) AS token, (generate_subscripts(t, 1) - 1)::INTEGER AS idx
    FROM (SELECT line_id, ts, channel, list_filter(string_split(body, ' '), lambda x: x <> '') AS t FROM messages))"""

EMOTICONS_CTE = "emoticons AS (SELECT * FROM tokens WHERE token IN (SELECT token FROM vocab))"

# Lines of followed channels by substring, with the lenient author rule.
FOLLOWED_LINES_CTE = """followed_lines AS (
    SELECT l.line_id, l.ts, l.received_at, l.line, f.channel,
           strpos(l.line, ':') AS pc, strpos(l.line, '!') AS pb
    FROM lines l JOIN followed f ON contains(l.line, 'PRIVMSG #' || f.channel)),
followed_authors AS (
    SELECT line_id, ts, received_at, channel, substring(line, pc + 1, pb - pc - 1) AS author
    FROM followed_lines WHERE pb > 0 AND pb > pc)"""

EMOTICON_CTES = ",\n".join([LINES_CTE, VOCABULARY_CTES, TOKENS_CTE, EMOTICONS_CTE])

TOKENIZE_LINES_SQL = f"WITH {LINES_CTE},\n{TOKENS_CTE}\nSELECT line_id, idx, token FROM tokens"

EMOTICON_OCCURRENCES_SQL = f"WITH {EMOTICON_CTES}\nSELECT line_id, ts, idx, token FROM emoticons"

EMOTICON_COUNTS_SQL = f"WITH {EMOTICON_CTES}\nSELECT token, count(*) AS n FROM emoticons GROUP BY token"

TOP_EMOTICONS_OVERALL_SQL = f"""WITH {EMOTICON_CTES}
SELECT row_number() OVER (ORDER BY n DESC, token) AS rnk, token, n
FROM (SELECT token, count(*) AS n FROM emoticons GROUP BY token)
QUALIFY rnk <= 10"""

EMOTICON_COUNTS_PER_CHANNEL_SQL = f"""WITH {LINES_CTE},\n{VOCABULARY_CTES},\n{MESSAGES_CTE},\n{BODY_TOKENS_CTE}
SELECT channel, token, count(*) AS n FROM body_tokens WHERE token IN (SELECT token FROM vocab) GROUP BY ALL"""

CHANNEL_LINES_SQL = f"""WITH {LINES_CTE}
SELECT line_id, ts, line FROM lines WHERE contains(line, 'PRIVMSG #vantorelle')"""

CHANNEL_LINES_EXACT_SQL = f"""WITH {LINES_CTE},\n{MESSAGES_CTE}
SELECT line_id, ts, author, body FROM messages WHERE channel = 'vantorelle'"""

PARSE_MESSAGES_SQL = f"WITH {LINES_CTE},\n{MESSAGES_CTE}\nSELECT line_id, ts, author, channel, body FROM messages"

EXTRACT_AUTHORS_SQL = f"""WITH {LINES_CTE}
SELECT line_id,
       CASE WHEN pb > 0 AND pb > pc THEN substring(line, pc + 1, pb - pc - 1) END AS author,
       NOT (pb > 0 AND pb > pc) AS malformed
FROM (SELECT line_id, line, strpos(line, ':') AS pc, strpos(line, '!') AS pb FROM lines)"""

NON_MESSAGE_LINES_SQL = f"""WITH {LINES_CTE},\n{MESSAGES_CTE}
SELECT line_id,
       regexp_extract(regexp_replace(regexp_replace(line, '^@[^ ]*( |$)', '', 's'), '^:[^ ]*( |$)', '', 's'), '^([^ ]*)', 1, 's') AS command,
       line
FROM lines WHERE line_id NOT IN (SELECT line_id FROM messages)"""

TAG_FOLLOWED_CHANNELS_SQL = f"""WITH {LINES_CTE},\n{FOLLOWED_CTES}
SELECT l.line_id, f.channel FROM lines l JOIN followed f ON contains(l.line, 'PRIVMSG #' || f.channel)"""

AUTHOR_COUNTS_SQL = f"""WITH {LINES_CTE},\n{FOLLOWED_CTES},\n{FOLLOWED_LINES_CTE}
SELECT channel, author, count(*) AS messages FROM followed_authors GROUP BY ALL"""

TOP_AUTHORS_OVERALL_SQL = f"""WITH {LINES_CTE},\n{FOLLOWED_CTES},\n{FOLLOWED_LINES_CTE}
SELECT channel, row_number() OVER (PARTITION BY channel ORDER BY messages DESC, author) AS rnk, author, messages
FROM (SELECT channel, author, count(*) AS messages FROM followed_authors GROUP BY ALL)
QUALIFY rnk <= 10"""

DISTINCT_AUTHORS_PER_CHANNEL_SQL = f"""WITH {LINES_CTE},\n{MESSAGES_CTE}
SELECT channel, count(*) AS messages, count(DISTINCT author) AS authors FROM messages GROUP BY channel"""

CHANNEL_AUDIENCE_OVERLAP_SQL = f"""WITH {LINES_CTE},\n{MESSAGES_CTE},\n{FOLLOWED_CTES},
aud AS (SELECT DISTINCT channel, author FROM messages WHERE channel IN (SELECT channel FROM followed)),
sizes AS (SELECT channel, count(*) AS size FROM aud GROUP BY channel),
pairs AS (SELECT s1.channel AS c1, s2.channel AS c2, s1.size AS n1, s2.size AS n2
          FROM sizes s1 JOIN sizes s2 ON s1.channel < s2.channel),
common AS (SELECT a.channel AS c1, b.channel AS c2, count(*) AS shared
           FROM aud a JOIN aud b ON a.author = b.author AND a.channel < b.channel GROUP BY ALL)
SELECT p.c1, p.c2, coalesce(c.shared, 0) AS shared,
       coalesce(c.shared, 0) / (p.n1 + p.n2 - coalesce(c.shared, 0)) AS jaccard
FROM pairs p LEFT JOIN common c ON c.c1 = p.c1 AND c.c2 = p.c2"""

LINE_WINDOWS_SQL = f"""WITH {LINES_CTE}
SELECT line_id, to_timestamp(e - 300) AS window_start, to_timestamp(e) AS window_end
FROM (SELECT line_id, (epoch_us(ts) // 60000000) * 60 + 60 * k AS e
      FROM lines, range(1, 6) r(k) WHERE ts IS NOT NULL)"""

LATE_LINES_SQL = f"""WITH {LINES_CTE}
SELECT line_id, ts, received_at, count(*)::INTEGER AS missed
FROM (SELECT line_id, ts, received_at, (epoch_us(ts) // 60000000) * 60000000 + 60000000 * k AS end_us
      FROM lines, range(1, 6) r(k) WHERE ts IS NOT NULL)
WHERE epoch_us(received_at) >= end_us + 600000000
GROUP BY ALL"""

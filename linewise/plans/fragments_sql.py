"""DuckDB statements stating what the fragment jobs return."""

INVENTORY_CTE = """inventory AS (
    SELECT set_id,
           count(*) FILTER (WHERE fragment = 'a') AS n_a,
           count(*) FILTER (WHERE fragment = 'b') AS n_b,
           count(*) FILTER (WHERE fragment = 'c') AS n_c
    FROM frag_lines GROUP BY set_id)"""

REBUILT_CTE = """rebuilt AS (
    SELECT f.set_id, f.pos,
           max(CASE WHEN fragment = 'a' THEN line END) || max(CASE WHEN fragment = 'b' THEN line END)
           || max(CASE WHEN fragment = 'c' THEN line END) AS line
    FROM frag_lines f JOIN inventory i ON i.set_id = f.set_id
    WHERE i.n_a > 0 AND i.n_a = i.n_b AND i.n_b = i.n_c
    GROUP BY f.set_id, f.pos)"""

FRAGMENT_INVENTORY_SQL = f"""WITH {INVENTORY_CTE}
SELECT set_id, n_a, n_b, n_c,
       CASE WHEN least(n_a, n_b, n_c) = 0 THEN 'missing_fragment'
            WHEN n_a <> n_b OR n_b <> n_c THEN 'unequal_length' ELSE 'ok' END AS status
FROM inventory"""

ZIP_FRAGMENTS_SQL = """SELECT set_id, pos,
       max(CASE WHEN fragment = 'a' THEN line END) AS a_line,
       max(CASE WHEN fragment = 'b' THEN line END) AS b_line,
       max(CASE WHEN fragment = 'c' THEN line END) AS c_line
FROM frag_lines GROUP BY set_id, pos"""

CONCATENATE_PARTS_SQL = f"WITH {INVENTORY_CTE},\n{REBUILT_CTE}\nSELECT set_id, pos, line FROM rebuilt"

FRAGMENT_FILES_ROUNDTRIP_SQL = "SELECT set_id, fragment, pos, line FROM frag_lines"

_DATE_RE = r"^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$"


def _date(field: str) -> str:
    return f"""CASE WHEN regexp_matches(trim({field}), '{_DATE_RE}')
        THEN try_strptime(trim({field}), '%d.%m.%Y %H:%M:%S') END"""


PARSE_CONCATENATED_RECORDS_SQL = f"""WITH {INVENTORY_CTE},\n{REBUILT_CTE},
fields AS (SELECT set_id, pos, string_split(regexp_replace(line, '^' || chr(65279), ''), ';') AS f FROM rebuilt),
kids AS (SELECT set_id, pos, f,
                list_transform(list_filter(string_split(trim(f[3]), '+'), lambda p: trim(p) <> ''),
                               lambda p: TRY_CAST(trim(p) AS INTEGER)) AS ch
         FROM fields WHERE len(f) = 7)
SELECT set_id, pos,
       TRY_CAST(trim(f[1]) AS INTEGER) AS code,
       f[2] AS name,
       CASE WHEN list_bool_or(list_transform(ch, lambda x: x IS NULL)) THEN NULL ELSE ch END AS children,
       TRY_CAST(trim(f[4]) AS INTEGER) AS attr_1,
       TRY_CAST(trim(f[5]) AS INTEGER) AS attr_2,
       {_date('f[6]')} AS date_1,
       {_date('f[7]')} AS date_2
FROM kids"""

REBALANCE_CONCATENATED_SQL = f"""WITH {INVENTORY_CTE},\n{REBUILT_CTE}
SELECT r.set_id, r.pos, r.line, CASE WHEN r.pos < ceil(i.n_a / 2) THEN 0 ELSE 1 END::INTEGER AS file_no
FROM rebuilt r JOIN inventory i ON i.set_id = r.set_id"""

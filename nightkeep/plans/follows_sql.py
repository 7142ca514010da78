"""Expected output of the follow graph reports (default parameters), as DuckDB reference queries."""

_GRAPH_CTES = """
    members AS MATERIALIZED (SELECT DISTINCT uid FROM users WHERE del_yn = 'N' AND uid IS NOT NULL),
    edges AS MATERIALIZED (
        SELECT DISTINCT uid AS src, following_uid AS dst FROM follow
        WHERE del_yn = 'N' AND uid <> following_uid
            AND uid IN (FROM members) AND following_uid IN (FROM members)),
    friends AS MATERIALIZED (SELECT src, dst FROM edges INTERSECT SELECT dst, src FROM edges)"""

LIVE_FOLLOW_COUNTS = f"""
    WITH {_GRAPH_CTES}
    SELECT uid, (SELECT count(*) FROM edges WHERE src = uid) AS n_following,
           (SELECT count(*) FROM edges WHERE dst = uid) AS n_followers,
           (SELECT count(*) FROM friends WHERE src = uid) AS n_mutual
    FROM members"""

FOLLOWER_HISTORY = """
    WITH moments AS (
        SELECT DISTINCT following_uid, unnest([reg_dt::DATE, del_dt::DATE]) AS change_day
        FROM follow),
    counted AS (
        SELECT m.following_uid, change_day, count(DISTINCT uid) FILTER (
            reg_dt::DATE <= change_day AND (del_yn = 'N' OR change_day < del_dt::DATE)
        ) AS n_followers
        FROM moments m JOIN follow f ON f.following_uid = m.following_uid
        WHERE change_day IS NOT NULL
        GROUP BY ALL)
    SELECT *, n_followers - lag(n_followers, 1, 0) OVER (
        PARTITION BY following_uid ORDER BY change_day) AS net_change
    FROM counted QUALIFY net_change <> 0"""

COMPONENTS = f"""
    WITH RECURSIVE {_GRAPH_CTES},
    links AS MATERIALIZED (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
    reached(uid, origin) AS (
        SELECT uid, uid FROM members ANTI JOIN links ON src = uid AND dst < src
        UNION SELECT dst, origin FROM reached JOIN links ON src = uid WHERE origin < dst)
    SELECT uid, min(origin) AS component_id,
           count(*) OVER (PARTITION BY min(origin)) AS component_size
    FROM reached GROUP BY uid"""


def _page_rank_step_sql(step: int) -> str:
    return f"""
        scores_{step} AS MATERIALIZED (
            SELECT uid, 0.85 * coalesce(received, 0) + (
                SELECT (0.15 + 0.85 * coalesce(sum(score) FILTER (n_out IS NULL), 0)) / count(*)
                FROM scores_{step - 1} LEFT JOIN degrees ON src = uid) AS score
            FROM members LEFT JOIN (
                SELECT dst, sum(score / n_out) AS received
                FROM edges JOIN degrees USING (src) JOIN scores_{step - 1} ON uid = src
                GROUP BY dst) ON dst = uid)"""


INFLUENCE = f"""
    WITH {_GRAPH_CTES},
    degrees AS MATERIALIZED (SELECT src, count(*) AS n_out FROM edges GROUP BY src),
    scores_0 AS MATERIALIZED (SELECT uid, 1 / count(*) OVER () AS score FROM members),
    {",".join(_page_rank_step_sql(step) for step in range(1, 21))}
    SELECT uid, score AS influence, (SELECT count(*) FROM edges WHERE dst = uid) AS n_followers
    FROM scores_20"""


def _label_propagation_step_sql(step: int) -> str:
    return f"""
        labels_{step} AS MATERIALIZED (
            SELECT dst AS uid, circle_id FROM voters JOIN labels_{step - 1} ON uid = src
            GROUP BY dst, circle_id
            QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, circle_id) = 1)"""


CIRCLES = f"""
    WITH {_GRAPH_CTES},
    voters AS MATERIALIZED (FROM friends UNION ALL SELECT uid, uid FROM members),
    labels_0 AS (SELECT uid, uid AS circle_id FROM members),
    {",".join(_label_propagation_step_sql(step) for step in range(1, 11))}
    SELECT *, count(*) OVER (PARTITION BY circle_id) AS circle_size FROM labels_10"""

SUGGESTIONS = f"""
    WITH {_GRAPH_CTES}
    SELECT a.src AS uid,
           (row_number() OVER (PARTITION BY a.src ORDER BY count(*) DESC, b.dst))::INT AS place,
           b.dst AS suggested_uid, count(*) AS n_shared
    FROM edges a JOIN edges b ON b.src = a.dst ANTI JOIN edges e ON e.src = a.src AND e.dst = b.dst
    WHERE b.dst <> a.src
    GROUP BY a.src, b.dst
    QUALIFY place <= 5"""

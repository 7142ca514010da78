"""DuckDB reference query for the archive job with the default cutoff."""

LIKES_PER_DESTINATION = """
    WITH marked AS (
        SELECT del_dt, (del_yn = 'Y' AND del_dt < '2023-12-17') IS TRUE AS moves FROM activity_like)
    SELECT del_dt::DATE::VARCHAR AS destination, count(*) AS n_rows FROM marked
    WHERE moves GROUP BY destination
    UNION ALL SELECT 'kept', count(*) FROM marked WHERE NOT moves"""

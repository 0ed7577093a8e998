-- uses: clean_quakes
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY magnitude DESC NULLS LAST, event_ts, event_id) AS node FROM clean_quakes
), links AS MATERIALIZED (
    SELECT a.node, b.node AS neighbour
    FROM (SELECT *, floor(lat / 0.5) + unnest([-1, 0, 1]) AS band FROM nodes) a
    JOIN nodes b ON floor(b.lat / 0.5) = a.band
    WHERE abs(epoch_us(b.event_ts) - epoch_us(a.event_ts)) <= 24 * 3600e6
        AND 2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 50
), reached AS (
    SELECT node, node AS origin FROM links GROUP BY node HAVING node = min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (node) WHERE neighbour > origin
), members AS (
    SELECT node, min(origin) AS leader FROM reached GROUP BY node
)
SELECT q.event_id, m.event_id AS main_event_id, count(*) OVER (PARTITION BY leader) AS sequence_size,
    CASE WHEN q.node = leader THEN 'main' WHEN q.event_ts < m.event_ts THEN 'foreshock' ELSE 'aftershock' END AS role
FROM members JOIN nodes q USING (node) JOIN nodes m ON m.node = leader

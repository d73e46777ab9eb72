WITH RECURSIVE above AS (
    SELECT unit_id, parent_id AS ancestor FROM org_units
    UNION
    SELECT a.unit_id, u.parent_id FROM above a JOIN org_units u ON u.unit_id = a.ancestor
),
ends AS (
    SELECT unit_id, bool_or(ancestor = unit_id) AS returns,
        min(ancestor) FILTER (ancestor IN (SELECT unit_id FROM above WHERE unit_id = ancestor)) AS loop_id,
        min(ancestor) FILTER (ancestor NOT IN (SELECT unit_id FROM org_units)) AS missing_id
    FROM above GROUP BY unit_id HAVING count(ancestor) = count(*)
)
SELECT unit_id,
    CASE WHEN returns THEN 'on_loop' WHEN loop_id IS NOT NULL THEN 'below_loop' ELSE 'orphaned' END AS problem,
    coalesce(loop_id, missing_id) AS cause_id
FROM ends

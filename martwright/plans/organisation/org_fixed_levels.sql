WITH RECURSIVE descent AS (
    SELECT unit_id, 0 AS depth, unit_id AS level_1, unit_id AS level_2, unit_id AS level_3, unit_id AS level_4
    FROM org_units WHERE parent_id IS NULL
    UNION ALL
    SELECT child.unit_id, depth + 1, level_1, if(depth < 1, child.unit_id, level_2),
        if(depth < 2, child.unit_id, level_3), if(depth < 3, child.unit_id, level_4)
    FROM descent JOIN org_units child ON child.parent_id = descent.unit_id
)
SELECT * FROM descent

WITH RECURSIVE chains AS (
    SELECT unit_id, [unit_id] AS chain FROM org_units WHERE parent_id IS NULL
    UNION ALL
    SELECT u.unit_id, list_append(c.chain, u.unit_id) FROM chains c JOIN org_units u ON u.parent_id = c.unit_id
),
units AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM org_units u WHERE u.parent_id = c.unit_id) AS is_leaf FROM chains c
),
pairs AS (
    SELECT unnest(chain) AS ancestor, len(chain) - generate_subscripts(chain, 1) AS depth, is_leaf, own_cost
    FROM units JOIN org_units USING (unit_id)
)
SELECT ancestor AS unit_id, count(*) AS unit_count, count(*) FILTER (is_leaf) AS leaf_count,
    max(depth)::INT AS levels_below, coalesce(sum(own_cost), 0)::DECIMAL(22, 2) AS total_cost
FROM pairs GROUP BY ancestor

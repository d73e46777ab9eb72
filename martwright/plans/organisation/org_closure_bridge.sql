WITH RECURSIVE chains AS (
    SELECT unit_id, [unit_id] AS chain FROM org_units WHERE parent_id IS NULL
    UNION ALL
    SELECT u.unit_id, list_append(c.chain, u.unit_id) FROM chains c JOIN org_units u ON u.parent_id = c.unit_id
),
units AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM org_units u WHERE u.parent_id = c.unit_id) AS is_leaf FROM chains c
)
SELECT unnest(chain) AS ancestor_id, unit_id AS descendant_id,
    (len(chain) - generate_subscripts(chain, 1))::INT AS depth, generate_subscripts(chain, 1) = 1 AS is_root, is_leaf
FROM units

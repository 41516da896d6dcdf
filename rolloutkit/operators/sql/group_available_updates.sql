WITH g AS (SELECT DISTINCT namespace, group_id FROM group_members),
res AS (SELECT DISTINCT namespace FROM tenants WHERE resolver_uri IS NOT NULL)
SELECT DISTINCT gm.namespace, gm.group_id, u.update_id, u.name, u.source_type
FROM group_members gm
JOIN device_offers o ON o.namespace = gm.namespace AND o.device_id = gm.device_id
JOIN updates u ON u.namespace = gm.namespace AND u.external_id = o.external_id
WHERE gm.namespace IN (SELECT namespace FROM res)
UNION
SELECT g.namespace, g.group_id, u.update_id, u.name, u.source_type
FROM g JOIN updates u ON u.namespace = g.namespace AND u.source_type = 'multi_target'
WHERE g.namespace NOT IN (SELECT namespace FROM res)

-- each grouped observation's top-level group and depth, or a broken chain
WITH RECURSIVE n AS (SELECT DISTINCT ON (obs_id) * FROM obs ORDER BY obs_id),
walk(start_id, cur, depth, seen) AS (
  SELECT obs_id, value_group_id, 1, [obs_id] FROM n WHERE value_group_id IS NOT NULL
  UNION ALL
  SELECT w.start_id, n.value_group_id, w.depth + 1, list_append(w.seen, w.cur)
  FROM walk w JOIN n ON n.obs_id = w.cur
  WHERE n.value_group_id IS NOT NULL AND NOT list_contains(w.seen, w.cur)
),
last AS (SELECT DISTINCT ON (start_id) * FROM walk ORDER BY start_id, depth DESC),
r AS (
  SELECT l.start_id, l.cur, l.depth,
         (n.obs_id IS NOT NULL AND n.value_group_id IS NULL AND NOT list_contains(l.seen, l.cur)) AS ok
  FROM last l LEFT JOIN n ON n.obs_id = l.cur
)
SELECT start_id AS obs_id, CASE WHEN ok THEN cur END AS root_obs_id,
       CAST(CASE WHEN ok THEN depth END AS INTEGER) AS depth, NOT ok AS broken
FROM r

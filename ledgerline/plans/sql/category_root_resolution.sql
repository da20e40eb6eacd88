-- uses: clean_categories
WITH RECURSIVE parents AS (
    SELECT category_name AS name, max(parent_category) AS parent
    FROM clean_categories WHERE category_name IS NOT NULL GROUP BY category_name
), walk AS (
    SELECT category_name AS sn, parent_category AS sp, parent_category AS cur, 1 AS depth, [category_name] AS path
    FROM (SELECT DISTINCT category_name, parent_category FROM clean_categories
          WHERE category_name IS NOT NULL AND parent_category IS NOT NULL AND lower(parent_category) <> 'all')
    UNION ALL
    SELECT w.sn, w.sp, m.parent, w.depth + 1, list_append(w.path, w.cur)
    FROM walk w JOIN parents m ON m.name = w.cur
    WHERE NOT list_contains(w.path, w.cur) AND m.parent IS NOT NULL AND lower(m.parent) <> 'all'
), ends AS (
    SELECT sn, sp, arg_max(cur, depth) AS cur, max(depth) AS depth, arg_max(path, depth) AS path
    FROM walk GROUP BY sn, sp
), resolved AS (
    SELECT e.sn, e.sp, list_contains(e.path, e.cur) AS in_cycle,
           CASE WHEN NOT list_contains(e.path, e.cur) AND (m.name IS NULL OR lower(m.parent) = 'all') THEN e.cur END AS root_group,
           CASE WHEN NOT list_contains(e.path, e.cur) AND (m.name IS NULL OR lower(m.parent) = 'all') THEN e.depth END AS depth
    FROM ends e LEFT JOIN parents m ON m.name = e.cur
)
SELECT c.cat_id, c.category_name,
       CASE WHEN c.category_name IS NOT NULL AND lower(c.parent_category) = 'all' THEN c.category_name ELSE r.root_group END AS root_group,
       CAST(CASE WHEN c.category_name IS NOT NULL AND lower(c.parent_category) = 'all' THEN 0 ELSE r.depth END AS BIGINT) AS depth,
       coalesce(r.in_cycle, false) AS in_cycle
FROM clean_categories c
LEFT JOIN resolved r ON c.category_name IS NOT DISTINCT FROM r.sn AND c.parent_category IS NOT DISTINCT FROM r.sp

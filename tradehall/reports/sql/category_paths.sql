WITH RECURSIVE links AS (
    SELECT c.name, p.name AS parent
    FROM categories c
    LEFT JOIN categories p ON match_key(p.name) = match_key(c.parent_name)
), walks AS (
    SELECT name, [name] AS trail, parent AS next FROM links
    UNION ALL
    SELECT w.name, list_prepend(l.name, w.trail), l.parent
    FROM walks w
    JOIN links l ON l.name = w.next
    WHERE NOT list_contains(w.trail, w.next)
)
SELECT name AS category_name, (len(trail) - 1)::INTEGER AS depth,
       CASE WHEN next IS NULL THEN trail[1] END AS root_name,
       next IS NOT DISTINCT FROM name AS in_loop, array_to_string(trail, ' > ') AS path
FROM walks
WHERE next IS NULL OR list_contains(trail, next)

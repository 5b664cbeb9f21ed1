-- One row per item of a good page.
SELECT * EXCLUDE (body, items), unnest(items) AS item, generate_subscripts(items, 1) AS item_no
FROM (SELECT *, json_extract(body, '$.items[*]') AS items FROM {{good_pages}})

WITH RECURSIVE tree(form_id, path, depth, parent_id, field) AS (
    SELECT form_id, generate_subscripts(fields, 1)::VARCHAR, 1, NULL::VARCHAR, unnest(fields)
    FROM (SELECT form_id, json_extract(body, '$.fields[*]') AS fields FROM {{newest_definitions}})
    UNION ALL
    SELECT form_id, path || '.' || generate_subscripts(fields, 1), depth + 1, field ->> '$.id',
        unnest(fields)
    FROM (SELECT *, json_extract(field, '$.properties.fields[*]') AS fields FROM tree)
)
SELECT form_id, path, depth,
    field ->> '$.id' AS question_id,
    field ->> '$.ref' AS question_ref,
    field ->> '$.title' AS question_title,
    field ->> '$.type' AS question_type,
    parent_id,
    (SELECT count(*)::INT FROM tree below
     WHERE below.form_id = tree.form_id
         AND starts_with(below.path, tree.path || '.')) AS descendants
FROM tree

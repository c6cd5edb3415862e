WITH a AS (SELECT fields, unnest(answers, recursive := true) FROM (SELECT fields, unnest(answers) AS answers FROM forms)),
f AS (SELECT *, list_filter(fields, lambda x: x.field_id = a.field_id)[1] AS field FROM a),
c AS (
    SELECT answer_id, submission_id,
           CASE WHEN field IS NULL THEN 'unknown_field' WHEN page_number IS DISTINCT FROM field.page_number THEN 'wrong_page'
                WHEN field.field_type <> 'text' AND value IS NOT NULL AND NOT coalesce(list_contains(field.options, value), false)
                THEN 'invalid_value' END AS failure
    FROM f
)
SELECT * FROM c WHERE failure IS NOT NULL

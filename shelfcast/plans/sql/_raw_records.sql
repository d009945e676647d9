-- The raw records, each as a JSON value rather than as text, whose spelling is free.
WITH pages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document,
           CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
                ELSE json_extract(document, '$.results[*]') END AS elements
    FROM api_pages
), listed AS (
    SELECT page_id, (generate_subscripts(elements, 1) - 1)::INT AS record_pos, snapshot_at, resource,
           unnest(elements) AS record
    FROM pages
)
SELECT * FROM listed WHERE json_type(record) = 'OBJECT'

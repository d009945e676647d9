-- uses: processed_failures
WITH pages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN 'ARRAY' IN (json_type(payload), json_type(payload, '$.results')) END
               AS is_page,
           (SELECT count(*) FROM _raw_records r WHERE r.page_id = p.page_id) AS records,
           (SELECT count(DISTINCT record_pos) FROM processed_failures f WHERE f.page_id = p.page_id) AS invalid
    FROM api_pages p
    WHERE resource IN ('parts', 'stock_records', 'categories', 'companies')
)
SELECT snapshot_at, resource, strftime(snapshot_at, '%Y%m%dT%H%M%SZ') AS snapshot_id, count(*) AS page_count,
       count(*) FILTER (is_page IS NOT true) AS bad_pages, sum(records)::BIGINT AS raw_records,
       sum(invalid)::BIGINT AS invalid_records,
       snapshot_at = max(snapshot_at) OVER (PARTITION BY resource) AS is_current
FROM pages
GROUP BY snapshot_at, resource

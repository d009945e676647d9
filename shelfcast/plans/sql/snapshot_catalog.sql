SELECT count(DISTINCT snapshot_at) AS snapshot_count,
       strftime(max(snapshot_at), '%Y%m%dT%H%M%SZ') AS latest_snapshot_id,
       coalesce(string_agg(DISTINCT resource, ',' ORDER BY resource), '') AS resources, count(*) AS page_count
FROM api_pages

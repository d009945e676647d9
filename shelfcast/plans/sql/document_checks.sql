-- uses: _documents
WITH named AS (
    SELECT *, CASE WHEN json_type(document, '$.primary_metric') = 'VARCHAR' THEN document ->> 'primary_metric'
                   ELSE 'mae' END AS metric
    FROM _documents
)
SELECT artifact_id, site_id, artifact,
       CASE WHEN artifact = 'decision_recommendations'
                THEN CASE WHEN len(regexp_extract_all(body, '[^\r\n]+')) >= 2 THEN 'ok' ELSE 'empty' END
            WHEN document IS NULL THEN 'unparseable'
            WHEN json(document)::VARCHAR IN ('{}', '[]', 'null') THEN 'empty'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN artifact = 'decision_summary'
                AND json_type(document, '$.recommendation_rows') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                AND try_cast(document ->> 'recommendation_rows' AS DOUBLE) <= 0 THEN 'no_recommendations'
            WHEN artifact = 'champion_challenger_comparison'
                AND json_extract_string(document, '/champion/metrics/' || metric) IS NULL
                AND json_extract_string(document, '/challenger/metrics/' || metric) IS NULL THEN 'no_metrics'
            ELSE 'ok' END AS status
FROM named

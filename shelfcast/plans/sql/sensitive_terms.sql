SELECT artifact_id, term, site_id, artifact
FROM (
    SELECT *, unnest(['api_key', 'apikey', 'password', 'secret', 'token', 'bearer ', 'aws_secret',
           'private_key']) AS term
    FROM job_artifacts
)
WHERE contains(lower(body), term)

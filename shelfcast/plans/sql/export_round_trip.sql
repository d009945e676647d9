-- uses: normalize_parts
SELECT unnest(['csv', 'jsonl']) AS file_format, * FROM normalize_parts

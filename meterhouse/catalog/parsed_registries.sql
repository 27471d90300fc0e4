-- The registries with their paths, which are null if the body is unreadable.
SELECT table_name, CASE
    WHEN NOT json_valid(body) OR regexp_matches(body, ',\s*\]\s*$') THEN NULL
    WHEN json_type(body) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(body, '$[*]'))
    THEN json_extract_string(body, '$[*]')
END AS registered
FROM file_registries

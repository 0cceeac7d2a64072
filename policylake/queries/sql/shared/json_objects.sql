-- The messages whose payload is one JSON object. DuckDB alone would accept NaN and trailing commas.
SELECT * FROM topic_messages
WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
  AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'),
    '(?i)nan|inf|,\s*[}\]]')

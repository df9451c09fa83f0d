-- Types of the properties of events, for texts that do not repeat a key.
WITH parsed AS (
  SELECT event_type, props, CASE WHEN json_valid(props) THEN props::JSON END AS j FROM events
), keys AS (
  SELECT event_type, unnest(json_keys(j)) AS key, j FROM parsed WHERE json_type(j) = 'OBJECT'
)
SELECT event_type, key,
       CASE json_type(j, '$."' || key || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS value_type,
       COUNT(*) AS occurrences
FROM keys GROUP BY ALL
UNION ALL
SELECT event_type, NULL, CASE WHEN props IS NULL THEN 'missing' WHEN j IS NULL THEN 'malformed' ELSE 'no_object' END, COUNT(*)
FROM parsed WHERE json_type(j) IS DISTINCT FROM 'OBJECT' GROUP BY ALL

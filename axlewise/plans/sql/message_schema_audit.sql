WITH known AS (
  SELECT topic, fields, doc, malformed, to_json(struct_pack(${fields})) AS typed
  FROM ${messages} JOIN ${topic_fields} USING (topic))
SELECT topic, field_name, finding, count(*) AS messages
FROM (
  SELECT topic, '' AS field_name, 'malformed' AS finding FROM known WHERE malformed
  UNION ALL
  SELECT topic, name, CASE
      WHEN NOT list_contains(fields, name) THEN 'unknown'
      WHEN NOT list_contains(json_keys(doc), name) THEN 'missing'
      WHEN json_type(doc, '$.' || name) = 'NULL' THEN 'null'
      WHEN json_type(typed, '$.' || name) = 'NULL' THEN 'mistyped'
      ELSE 'ok' END
  FROM (SELECT *, unnest(list_distinct(fields || json_keys(doc))) AS name FROM known WHERE NOT malformed))
GROUP BY ALL

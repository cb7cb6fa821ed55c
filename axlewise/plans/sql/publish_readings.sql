SELECT topic, array_to_string(list_sort(fields), ',') AS field_names, ${carried_fields}
FROM (SELECT *, unnest(['database', 'aggregation_car', 'aggregation_general', 'diagnostics']) AS topic FROM ${stamped})
JOIN ${topic_fields} USING (topic)

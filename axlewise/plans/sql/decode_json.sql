SELECT topic, partition_no, offset_no, malformed, ${carried_fields} FROM ${messages} JOIN ${topic_fields} USING (topic)

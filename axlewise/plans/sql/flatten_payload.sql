SELECT ${fields} FROM ${messages} WHERE topic = 'database' AND NOT malformed

SELECT DISTINCT ${fields} FROM ${events} WHERE topic = 'database'

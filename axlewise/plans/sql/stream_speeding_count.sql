SELECT ${window}, count(*) AS count FROM ${events} WHERE topic = 'aggregation_general' AND ${speeding} GROUP BY ALL

count(*) FILTER (${speeding}) AS speed_fuel_count, ${fault_means}, ${overall_tire_means}, ${engine_means}

avg(engine_temperature) AS avg_engine_temperature, avg(battery_voltage) AS avg_battery_voltage

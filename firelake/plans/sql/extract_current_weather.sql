SELECT * FROM current_weather

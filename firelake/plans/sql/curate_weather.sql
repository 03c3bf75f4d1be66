SELECT * FROM curated_weather

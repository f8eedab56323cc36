-- uses: fact_weather
SELECT "Date", city, max(MaxTemperature) AS MaxTemperature, min(MinTemperature) AS MinTemperature
FROM fact_weather
WHERE "Date" BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
GROUP BY ALL

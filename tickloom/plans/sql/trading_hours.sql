-- When the market opens and closes on each trading day.
SELECT day::DATE AS local_date, timezone('America/New_York', day + INTERVAL 570 MINUTE) AS opens,
       timezone('America/New_York', day + INTERVAL 16 HOUR) AS closes
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2030-01-01', INTERVAL 1 DAY) days(day)
WHERE isodow(day) <= 5 AND day::DATE NOT IN ('2024-01-01', '2024-01-15', '2024-02-19')

-- Bronze rows stored under the date partitions 2025-05-01 .. 2025-05-31.
SELECT *
FROM coin_quotes
WHERE try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d')::DATE
      BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'

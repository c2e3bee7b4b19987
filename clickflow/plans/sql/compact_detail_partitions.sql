-- Rows, surviving rows and ids per landed partition.
SELECT date, hour, count(*) AS rows_before, count(DISTINCT id) AS rows_after, count(DISTINCT id) AS ids
FROM detail_landed GROUP BY ALL

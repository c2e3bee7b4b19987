-- First three comma-separated fields of each non-empty line.
SELECT string_split(line, ',')[1] AS c1,
       CASE WHEN len(string_split(line, ',')) >= 2 THEN string_split(line, ',')[2] END AS c2,
       CASE WHEN len(string_split(line, ',')) >= 3 THEN string_split(line, ',')[3] END AS c3
FROM socket_lines WHERE length(line) > 0

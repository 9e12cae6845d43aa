SELECT split, count(*) AS runs FROM run_table GROUP BY split
UNION ALL SELECT 'all', count(*) FROM run_table

SELECT * FROM run_table

SELECT *, dense_rank() OVER (ORDER BY uid) AS run_ord FROM firing_runs

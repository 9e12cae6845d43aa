SELECT uid, cumulated_throughput / (cumulated_on_time + 0.000001) AS throughput_per_hour,
       cumulated_pulses / (cumulated_on_time + 0.000001) AS pulses_per_hour
FROM run_table

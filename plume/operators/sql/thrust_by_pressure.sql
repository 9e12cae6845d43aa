SELECT split, test_pressure, count(*) AS runs, avg(thrust_mean) AS mean_thrust, avg(mfr_mean) AS mean_mfr,
       avg(pulses_count) AS mean_pulses, avg(duty_cycle) AS mean_duty_cycle,
       avg(avg_pulse_duration) AS mean_pulse_duration
FROM run_table GROUP BY split, test_pressure

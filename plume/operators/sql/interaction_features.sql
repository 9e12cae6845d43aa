SELECT uid, test_pressure * cumulated_throughput AS pressure_throughput_interaction,
       test_pressure * duty_cycle AS pressure_duty_interaction,
       cumulated_pulses * avg_pulse_duration AS pulses_duration_interaction
FROM run_table

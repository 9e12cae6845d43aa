SELECT uid, on_time_test, duty_cycle, pulses_count, avg_pulse_duration, max_pulse_duration, min_pulse_duration
FROM summary

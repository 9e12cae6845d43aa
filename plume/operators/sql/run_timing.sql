SELECT uid, duration, anomaly_duration FROM summary

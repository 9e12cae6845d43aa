SELECT uid, pos, timestamp, ton, thrust, mfr, vl, anomaly_code FROM clean

SELECT uid, pos, anomaly_code, vl FROM coded

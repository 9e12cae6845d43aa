SELECT uid, pos, split, time_s, time_text, ton, thrust, mfr, vl, anomaly_code FROM rd

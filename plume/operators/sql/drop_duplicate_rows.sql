SELECT uid, min(pos) AS pos, time_s, time_text, ton, thrust, mfr, vl, anomaly_code
FROM rd GROUP BY uid, time_s, time_text, ton, thrust, mfr, vl, anomaly_code

, acc AS (
    SELECT sn, avg(thrust_mean) AS tm, stddev_samp(thrust_mean) AS ts,
           CASE WHEN regr_count(thrust_mean, test_id) >= 2 AND regr_sxx(thrust_mean, test_id) > 0 THEN regr_slope(thrust_mean, test_id) ELSE 0.0 END AS tt,
           avg(mfr_mean) AS mm, stddev_samp(mfr_mean) AS ms, CASE WHEN regr_count(mfr_mean, test_id) >= 2 AND regr_sxx(mfr_mean, test_id) > 0 THEN regr_slope(mfr_mean, test_id) ELSE 0.0 END AS mt
    FROM run_table WHERE split = 'test' AND test_id BETWEEN 1 AND 12 GROUP BY sn
)
SELECT r.uid, r.sn, a.tm AS acceptance_thrust_mean, a.ts AS acceptance_thrust_std, a.tt AS acceptance_thrust_trend,
       a.mm AS acceptance_mfr_mean, a.ms AS acceptance_mfr_std, a.mt AS acceptance_mfr_trend
FROM run_table r LEFT JOIN acc a ON a.sn = r.sn

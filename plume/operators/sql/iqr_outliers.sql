, long_values AS (
    SELECT uid, 'thrust' AS channel, thrust AS value FROM clean
    UNION ALL SELECT uid, 'mfr', mfr FROM clean
), fences AS (
    SELECT uid, channel, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM long_values GROUP BY uid, channel
)
SELECT f.uid, f.channel, f.q1, f.q3, f.q1 - 1.5 * (f.q3 - f.q1) AS lower, f.q3 + 1.5 * (f.q3 - f.q1) AS upper,
       count(*) FILTER (WHERE v.value < f.q1 - 1.5 * (f.q3 - f.q1) OR v.value > f.q3 + 1.5 * (f.q3 - f.q1)) AS n_outliers,
       min(v.value) FILTER (WHERE v.value < f.q1 - 1.5 * (f.q3 - f.q1) OR v.value > f.q3 + 1.5 * (f.q3 - f.q1)) AS min_outlier,
       max(v.value) FILTER (WHERE v.value < f.q1 - 1.5 * (f.q3 - f.q1) OR v.value > f.q3 + 1.5 * (f.q3 - f.q1)) AS max_outlier
FROM fences f JOIN long_values v ON v.uid = f.uid AND v.channel = f.channel
GROUP BY f.uid, f.channel, f.q1, f.q3

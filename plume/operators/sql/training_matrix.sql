, malformed AS (
    SELECT DISTINCT uid FROM sensor_samples WHERE len(string_split(bad_line, ',')) > 6
), rows_lagged AS (
    SELECT rd.uid, rd.pos, rd.split, CAST(rd.ton AS DOUBLE) AS ton,
        lag(thrust, 2) OVER w AS thrust_lag2, lag(thrust, 3) OVER w AS thrust_lag3,
        lag(thrust, 4) OVER w AS thrust_lag4, lag(thrust, 5) OVER w AS thrust_lag5,
        lag(thrust, 6) OVER w AS thrust_lag6, lag(thrust, 7) OVER w AS thrust_lag7,
        lag(thrust, 8) OVER w AS thrust_lag8, lag(thrust, 9) OVER w AS thrust_lag9,
        lag(thrust, 10) OVER w AS thrust_lag10,
        CAST(lag(rd.ton, 3) OVER w AS DOUBLE) AS ton_lag3, CAST(lag(rd.ton, 5) OVER w AS DOUBLE) AS ton_lag5,
        lag(mfr, 1) OVER w AS mfr_lag1,
        avg(thrust) OVER f AS rm, stddev_pop(thrust) OVER f AS rs, count(thrust) OVER f AS nk,
        row_number() OVER w AS rn, thrust AS label
    FROM rd WHERE rd.uid NOT IN (SELECT uid FROM malformed)
    WINDOW w AS (PARTITION BY rd.uid ORDER BY rd.pos),
           f AS (PARTITION BY rd.uid ORDER BY rd.pos ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT l.uid, l.pos, l.split, l.ton, thrust_lag2, thrust_lag3, thrust_lag4, thrust_lag5, thrust_lag6,
       thrust_lag7, thrust_lag8, thrust_lag9, thrust_lag10, ton_lag3, ton_lag5, mfr_lag1,
       CASE WHEN nk = 10 THEN rm END AS rolling_mean, CASE WHEN nk = 10 THEN rs END AS rolling_std,
       r.test_pressure AS pressure, r.cumulated_on_time AS on_time, r.cumulated_pulses AS pulses, l.label
FROM rows_lagged l JOIN reg r ON r.uid = l.uid WHERE l.rn > 10

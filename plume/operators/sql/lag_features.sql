SELECT uid, pos, CAST(ton AS DOUBLE) AS ton,
    lag(thrust, 2) OVER w AS thrust_lag2, lag(thrust, 3) OVER w AS thrust_lag3,
    lag(thrust, 4) OVER w AS thrust_lag4, lag(thrust, 5) OVER w AS thrust_lag5,
    lag(thrust, 6) OVER w AS thrust_lag6, lag(thrust, 7) OVER w AS thrust_lag7,
    lag(thrust, 8) OVER w AS thrust_lag8, lag(thrust, 9) OVER w AS thrust_lag9,
    lag(thrust, 10) OVER w AS thrust_lag10,
    CAST(lag(ton, 3) OVER w AS DOUBLE) AS ton_lag3, CAST(lag(ton, 5) OVER w AS DOUBLE) AS ton_lag5,
    lag(mfr, 1) OVER w AS mfr_lag1
FROM rd WINDOW w AS (PARTITION BY uid ORDER BY pos)

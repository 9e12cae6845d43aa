, framed AS (
    SELECT uid, pos,
        avg(thrust) OVER w AS m, stddev_pop(thrust) OVER w AS s,
        count(thrust) OVER w AS n_known, count(*) OVER w AS n_frame
    FROM rd WINDOW w AS (PARTITION BY uid ORDER BY pos ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT uid, pos,
    CASE WHEN n_frame > 0 AND n_known = n_frame THEN m END AS rolling_mean,
    CASE WHEN n_frame > 0 AND n_known = n_frame THEN s END AS rolling_std
FROM framed

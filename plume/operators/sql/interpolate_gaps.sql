, all_neighbours AS (
    SELECT uid, pos, thrust, mfr,
        last_value(CASE WHEN thrust IS NOT NULL THEN pos END IGNORE NULLS) OVER w_prev AS tp_pos,
        last_value(thrust IGNORE NULLS) OVER w_prev AS tp_val,
        first_value(CASE WHEN thrust IS NOT NULL THEN pos END IGNORE NULLS) OVER w_next AS tn_pos,
        first_value(thrust IGNORE NULLS) OVER w_next AS tn_val,
        last_value(CASE WHEN mfr IS NOT NULL THEN pos END IGNORE NULLS) OVER w_prev AS mp_pos,
        last_value(mfr IGNORE NULLS) OVER w_prev AS mp_val,
        first_value(CASE WHEN mfr IS NOT NULL THEN pos END IGNORE NULLS) OVER w_next AS mn_pos,
        first_value(mfr IGNORE NULLS) OVER w_next AS mn_val
    FROM rd
    WINDOW w_prev AS (PARTITION BY uid ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           w_next AS (PARTITION BY uid ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT uid, pos,
    CASE WHEN thrust IS NOT NULL THEN thrust
         WHEN tp_val IS NOT NULL AND tn_val IS NOT NULL THEN tp_val + (tn_val - tp_val) * (pos - tp_pos) / (tn_pos - tp_pos)
         ELSE coalesce(tp_val, tn_val) END AS thrust,
    CASE WHEN mfr IS NOT NULL THEN mfr
         WHEN mp_val IS NOT NULL AND mn_val IS NOT NULL THEN mp_val + (mn_val - mp_val) * (pos - mp_pos) / (mn_pos - mp_pos)
         ELSE coalesce(mp_val, mn_val) END AS mfr
FROM all_neighbours

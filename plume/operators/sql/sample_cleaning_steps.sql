-- Shared steps for the reference SQL: registered runs, sample lines of
-- registered runs, the file audit and the cleaned samples of usable runs.
WITH
reg AS (
    SELECT uid, any_value(sn) AS sn, any_value(filename) AS filename,
           any_value(test_pressure) AS test_pressure, any_value(cumulated_on_time) AS cumulated_on_time,
           any_value(cumulated_pulses) AS cumulated_pulses,
           CASE WHEN any_value(sn) BETWEEN 1 AND 12 THEN 'train' ELSE 'test' END AS split
    FROM firing_runs GROUP BY uid
),
rd AS (
    SELECT s.uid, s.pos, r.split, s.time_s, s.time_text, s.ton,
           CASE WHEN isnan(s.thrust) THEN NULL ELSE s.thrust END AS thrust,
           CASE WHEN isnan(s.mfr) THEN NULL ELSE s.mfr END AS mfr,
           s.vl, s.anomaly_code
    FROM sensor_samples s JOIN reg r ON r.uid = s.uid
    WHERE s.bad_line IS NULL
),
line_stats AS (
    SELECT uid, count(*) AS n_lines, count(bad_line) AS n_bad_lines,
           bool_or(len(string_split(coalesce(bad_line, ''), ',')) > 6) AS long_line
    FROM sensor_samples GROUP BY uid
),
audit AS (
    SELECT r.uid, r.filename, r.split, r.split || '/' || r.filename AS expected_path,
           coalesce(l.n_lines, 0) AS n_lines, coalesce(l.n_bad_lines, 0) AS n_bad_lines,
           CASE WHEN f.path IS NULL THEN 'missing'
                WHEN coalesce(l.n_lines, 0) = 0 THEN 'empty'
                WHEN coalesce(l.long_line, false) THEN 'malformed'
                ELSE 'ok' END AS status
    FROM reg r
    LEFT JOIN (SELECT DISTINCT path FROM series_files) f ON f.path = r.split || '/' || r.filename
    LEFT JOIN line_stats l ON l.uid = r.uid
),
first_text AS (
    SELECT uid, first(time_text ORDER BY pos) AS t0 FROM rd GROUP BY uid
),
timed AS (
    SELECT rd.*,
           CASE WHEN rd.time_s IS NOT NULL THEN rd.time_s
                ELSE (epoch_us(CASE WHEN regexp_full_match(rd.time_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                                    THEN TRY_CAST(rd.time_text AS TIMESTAMP) END)
                      - epoch_us(CASE WHEN regexp_full_match(f.t0, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                                      THEN TRY_CAST(f.t0 AS TIMESTAMP) END)) / 1e6 END AS timestamp
    FROM rd JOIN first_text f ON f.uid = rd.uid
),
coded AS (
    SELECT uid, pos, split, time_s, time_text, timestamp, ton, thrust, mfr,
           coalesce(vl, 0) AS vl,
           CASE WHEN isfinite(TRY_CAST(trim(anomaly_code) AS DOUBLE)) THEN TRY_CAST(trim(anomaly_code) AS DOUBLE)
                ELSE 0.0 END AS anomaly_code
    FROM timed
),
ok_coded AS (
    SELECT c.* FROM coded c JOIN audit a ON a.uid = c.uid WHERE a.status = 'ok'
),
neighbours AS (
    SELECT *,
        last_value(CASE WHEN thrust IS NOT NULL THEN pos END IGNORE NULLS) OVER w_prev AS tp_pos,
        last_value(thrust IGNORE NULLS) OVER w_prev AS tp_val,
        first_value(CASE WHEN thrust IS NOT NULL THEN pos END IGNORE NULLS) OVER w_next AS tn_pos,
        first_value(thrust IGNORE NULLS) OVER w_next AS tn_val,
        last_value(CASE WHEN mfr IS NOT NULL THEN pos END IGNORE NULLS) OVER w_prev AS mp_pos,
        last_value(mfr IGNORE NULLS) OVER w_prev AS mp_val,
        first_value(CASE WHEN mfr IS NOT NULL THEN pos END IGNORE NULLS) OVER w_next AS mn_pos,
        first_value(mfr IGNORE NULLS) OVER w_next AS mn_val
    FROM ok_coded
    WINDOW w_prev AS (PARTITION BY uid ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           w_next AS (PARTITION BY uid ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
interp AS (
    SELECT uid, pos, timestamp, ton, vl, anomaly_code,
        CASE WHEN thrust IS NOT NULL THEN thrust
             WHEN tp_val IS NOT NULL AND tn_val IS NOT NULL
                  THEN tp_val + (tn_val - tp_val) * (pos - tp_pos) / (tn_pos - tp_pos)
             ELSE coalesce(tp_val, tn_val) END AS thrust,
        CASE WHEN mfr IS NOT NULL THEN mfr
             WHEN mp_val IS NOT NULL AND mn_val IS NOT NULL
                  THEN mp_val + (mn_val - mp_val) * (pos - mp_pos) / (mn_pos - mp_pos)
             ELSE coalesce(mp_val, mn_val) END AS mfr
    FROM neighbours
),
run_medians AS (
    SELECT uid, quantile_cont(timestamp, 0.5) AS ts_med, quantile_cont(ton, 0.5) AS ton_med
    FROM interp GROUP BY uid
),
filled AS (
    SELECT i.uid, i.pos, coalesce(i.timestamp, m.ts_med, 0.0) AS timestamp,
           coalesce(i.ton, CAST(floor(m.ton_med) AS BIGINT), 0) AS ton,
           i.thrust, i.mfr, i.vl, i.anomaly_code
    FROM interp i JOIN run_medians m ON m.uid = i.uid
),
clean AS (
    SELECT uid, min(pos) AS pos, timestamp, ton, thrust, mfr, vl, anomaly_code
    FROM filled GROUP BY uid, timestamp, ton, thrust, mfr, vl, anomaly_code
),
pulses AS (
    SELECT *,
        lag(ton) OVER (PARTITION BY uid ORDER BY pos) AS prev_ton,
        first_value(CASE WHEN ton <> 1 THEN pos END IGNORE NULLS)
            OVER (PARTITION BY uid ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_off,
        max(pos) OVER (PARTITION BY uid) AS last_pos
    FROM clean
),
pulse_marks AS (
    SELECT *,
        ton = 1 AND (prev_ton IS NULL OR prev_ton <> 1) AS is_start,
        ton = 1 AND prev_ton = 0 AS is_step,
        coalesce(next_off, last_pos) - pos AS dur
    FROM pulses
),
summary AS (
    SELECT uid,
        avg(CASE WHEN ton = 1 THEN thrust END) AS thrust_mean,
        stddev_samp(CASE WHEN ton = 1 THEN thrust END) AS thrust_std,
        min(CASE WHEN ton = 1 THEN thrust END) AS thrust_min,
        max(CASE WHEN ton = 1 THEN thrust END) AS thrust_max,
        quantile_cont(CASE WHEN ton = 1 THEN thrust END, 0.5) AS thrust_median,
        avg(CASE WHEN ton = 1 THEN mfr END) AS mfr_mean,
        stddev_samp(CASE WHEN ton = 1 THEN mfr END) AS mfr_std,
        min(CASE WHEN ton = 1 THEN mfr END) AS mfr_min,
        max(CASE WHEN ton = 1 THEN mfr END) AS mfr_max,
        quantile_cont(CASE WHEN ton = 1 THEN mfr END, 0.5) AS mfr_median,
        count(*) FILTER (WHERE ton = 1) / 100.0 AS on_time_test,
        count(*) FILTER (WHERE is_step) AS pulses_count,
        avg(CASE WHEN is_start AND dur > 0 THEN dur / 100.0 END) AS avg_pulse_duration,
        max(CASE WHEN is_start AND dur > 0 THEN dur / 100.0 END) AS max_pulse_duration,
        min(CASE WHEN is_start AND dur > 0 THEN dur / 100.0 END) AS min_pulse_duration,
        count(*) FILTER (WHERE ton = 1) / count(*) AS duty_cycle,
        max(timestamp) - min(timestamp) AS duration,
        count(*) FILTER (WHERE anomaly_code > 0) / 100.0 AS anomaly_duration
    FROM pulse_marks GROUP BY uid
),
typed AS (
    SELECT uid, filename, test_id, sn, test_pressure, test_mode,
        CASE lower(trim(vl1)) WHEN 'true' THEN true WHEN 'false' THEN false END AS vl1,
        CASE lower(trim(vl2)) WHEN 'true' THEN true WHEN 'false' THEN false END AS vl2,
        CASE lower(trim(vl3)) WHEN 'true' THEN true WHEN 'false' THEN false END AS vl3,
        CASE lower(trim(anomalous)) WHEN 'true' THEN true WHEN 'false' THEN false END AS anomalous,
        CASE WHEN isfinite(TRY_CAST(trim(anomaly_code) AS DOUBLE)) THEN TRY_CAST(trim(anomaly_code) AS DOUBLE)
             ELSE 0.0 END AS anomaly_code,
        cumulated_throughput, cumulated_on_time, cumulated_pulses
    FROM firing_runs
),
register_medians AS (
    SELECT quantile_cont(test_pressure, 0.5) AS m_p, quantile_cont(cumulated_throughput, 0.5) AS m_t,
           quantile_cont(cumulated_on_time, 0.5) AS m_o, quantile_cont(cumulated_pulses, 0.5) AS m_u,
           quantile_cont(test_id, 0.5) AS m_id
    FROM typed
),
imputed AS (
    SELECT uid, coalesce(filename, 'unknown') AS filename,
        coalesce(test_id, CAST(floor(m_id) AS BIGINT), 0) AS test_id, sn,
        coalesce(test_pressure, m_p, 0.0) AS test_pressure, coalesce(test_mode, 'unknown') AS test_mode,
        coalesce(vl1, false) AS vl1, coalesce(vl2, false) AS vl2, coalesce(vl3, false) AS vl3,
        coalesce(anomalous, false) AS anomalous, coalesce(anomaly_code, 0.0) AS anomaly_code,
        coalesce(cumulated_throughput, m_t, 0.0) AS cumulated_throughput,
        coalesce(cumulated_on_time, m_o, 0.0) AS cumulated_on_time,
        coalesce(cumulated_pulses, m_u, 0.0) AS cumulated_pulses
    FROM typed, register_medians
),
clean_register AS (
    SELECT DISTINCT *, CASE WHEN sn BETWEEN 1 AND 12 THEN 'train' ELSE 'test' END AS split FROM imputed
),
run_table AS (
    SELECT c.*, s.* EXCLUDE (uid) FROM clean_register c JOIN summary s ON s.uid = c.uid
)

SELECT t.uid, t.pos, t.split, t.timestamp, t.ton, t.thrust, t.mfr,
       r.test_pressure AS pressure, r.cumulated_on_time AS on_time, r.cumulated_pulses AS pulses
FROM timed t JOIN reg r ON r.uid = t.uid

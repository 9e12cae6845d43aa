SELECT uid, pos, thrust, mfr FROM rd
WHERE thrust BETWEEN -0.1 AND 15 AND mfr BETWEEN -10 AND 3000

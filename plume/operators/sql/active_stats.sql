SELECT uid, thrust_mean, thrust_std, thrust_min, thrust_max, thrust_median,
       mfr_mean, mfr_std, mfr_min, mfr_max, mfr_median FROM summary

"""Column expressions: codes, flags, split labels, guarded statistics, normal quantiles."""

from plume.functions.columns import (
    SAMPLE_RATE_HZ,
    adjusted_skewness,
    code_value,
    guarded_corr,
    lenient_number,
    nan_to_null,
    normal_quantile,
    safe_ratio,
    seconds_between,
    sn_label,
    split_of,
    text_flag,
    time_text_micros,
)

__all__ = [
    "SAMPLE_RATE_HZ", "adjusted_skewness", "code_value", "guarded_corr", "lenient_number",
    "nan_to_null", "normal_quantile", "safe_ratio", "seconds_between", "sn_label",
    "split_of", "text_flag", "time_text_micros",
]

"""Column-level expressions: casts, dates, surrogate keys and decoders."""

from starmart.functions.expressions import (
    FEET_TO_METRES,
    SAS_EPOCH,
    TRAVEL_MODES,
    VISA_REASONS,
    concat_as_text,
    decode_small_code,
    decode_travel_mode,
    decode_visa_reason,
    excluded_country_label,
    feet_to_metres,
    null_safe_key,
    nullify_non_positive,
    parse_compact_date,
    region_to_state,
    rounded_ratio,
    sas_day,
    split_coordinates,
    surrogate_key,
    to_double,
    to_int,
    to_long,
)

__all__ = [
    "FEET_TO_METRES",
    "SAS_EPOCH",
    "TRAVEL_MODES",
    "VISA_REASONS",
    "concat_as_text",
    "decode_small_code",
    "decode_travel_mode",
    "decode_visa_reason",
    "excluded_country_label",
    "feet_to_metres",
    "null_safe_key",
    "nullify_non_positive",
    "parse_compact_date",
    "region_to_state",
    "rounded_ratio",
    "sas_day",
    "split_coordinates",
    "surrogate_key",
    "to_double",
    "to_int",
    "to_long",
]

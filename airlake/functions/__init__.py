"""Column-level expressions (parsing, cleaning, formatting)."""

from airlake.functions.text import (
    MISSING_MARKERS,
    PLAIN_NUMBER,
    clean_reading,
    display_number,
    hour_of,
    location_city,
    location_loc,
    location_station,
    month_label,
    month_start,
    name_from_file,
    parse_day,
    plain_number,
    signed_number,
    squeeze_ws,
    strip_ws,
    without_markers,
)

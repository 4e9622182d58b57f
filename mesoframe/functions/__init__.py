"""Column expressions shared by every report (all JVM-side built-ins)."""

from mesoframe.functions.numeric import (
    cents,
    exact_mean,
    ingest_round,
    ratio_half_away,
)
from mesoframe.functions.text import natural_key, observation_url
from mesoframe.functions.time import (
    as_of_instant,
    iso_instant,
    previous_week,
    utc_text,
)

__all__ = [
    "as_of_instant",
    "cents",
    "exact_mean",
    "ingest_round",
    "iso_instant",
    "natural_key",
    "observation_url",
    "previous_week",
    "ratio_half_away",
    "utc_text",
]

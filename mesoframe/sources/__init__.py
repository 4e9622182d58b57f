"""Readers and writers of the tables the library works on."""

from mesoframe.sources.tables import (
    Tables,
    empty,
    read_catalog_pages,
    read_obs_responses,
    read_observations,
    read_roster,
    read_stations,
)

__all__ = [
    "Tables",
    "empty",
    "read_catalog_pages",
    "read_obs_responses",
    "read_observations",
    "read_roster",
    "read_stations",
]

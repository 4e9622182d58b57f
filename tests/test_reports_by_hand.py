"""Reports over a few made-up readings, with every row worked out by hand.

Rows are written as text: values by ``|``, instants in UTC, nulls as ``-``. The two
reports of ten rows are compared in order, the others sorted.
"""

from __future__ import annotations

import pytest

from mesoframe import jobs
from mesoframe.session import fresh_path
from tests.hand_made import AS_OF, TIMED, as_text, write_tables

EXPECTED = {
    "weekly_mean_temperature": """
Hill|0.1
""",
    "weekly_mean_temperature_by_id": """
a|2.34|3
b|-3.25|2
""",
    "recent_mean_temperature": """
a|7.0
b|-2.17
c|5.0
""",
    "wind_changes": """
a_2025-05-18T23:59:59Z|a|2025-05-18T23:59:59|10.0|-
a_2025-05-19T00:00:00Z|a|2025-05-19T00:00:00|7.5|2.5
a_2025-05-20T06:00:00Z|a|2025-05-20T06:00:00|0.0|7.5
b_2025-05-18T12:00:00+00:00|b|2025-05-18T12:00:00|21.0|-
b_2025-05-18T12:00:00Z|b|2025-05-18T12:00:00|20.0|1.0
b_2025-05-20T06:30:00Z|b|2025-05-20T06:30:00|1.0|19.0
c_2025-05-21T11:00:00Z|c|2025-05-21T11:00:00|30.25|-
""",
    "max_wind_change": """
Hill|19.0
New|-
Old|-
""",
    "max_change_by_measure": """
a|6.0|2
b|3.0|3
c|-|1
""",
    "daily_humidity_top10": """
2025-05-21|New|20.0|20.0
2025-05-20|Hill|40.0|101.0
2025-05-19|Hill|70.0|70.0
2025-05-18|Hill|55.0|55.0
2025-05-12|Hill|50.0|60.0
2025-05-01|Old|10.0|10.0
""",
    "daily_range_by_measure": """
a|2025-05-12|1.0|2.01|2
a|2025-05-18|4.0|4.0|1
a|2025-05-19|10.0|10.0|1
b|2025-05-18|-3.5|-3.0|2
b|2025-05-20|0.0|0.0|1
c|2025-05-01|99.0|99.0|1
c|2025-05-21|5.0|5.0|1
""",
    "daily_means": """
a|2025-05-12|Hill|1.51|55.0|2
a|2025-05-18|Hill|4.0|55.0|1
a|2025-05-19|Hill|10.0|70.0|1
a|2025-05-20|Hill|-|101.0|1
b|2025-05-18|Hill|-3.25|-|2
b|2025-05-20|Hill|0.0|40.0|1
c|2025-05-01|Old|99.0|10.0|1
c|2025-05-21|New|5.0|20.0|1
""",
    "daily_change_top10": """
b|Hill|2025-05-20|3.25|-
a|Hill|2025-05-19|6.0|15.0
a|Hill|2025-05-18|2.5|0.0
c|New|2025-05-21|-94.0|10.0
""",
    "station_daily_summary": """
a|2025-05-12|Hill|2|1.51|1.0|2.01|5.0|5.0|5.0|55.0|50.0|60.0
a|2025-05-18|Hill|1|4.0|4.0|4.0|10.0|10.0|10.0|55.0|55.0|55.0
a|2025-05-19|Hill|1|10.0|10.0|10.0|7.5|7.5|7.5|70.0|70.0|70.0
a|2025-05-20|Hill|1|-|-|-|0.0|0.0|0.0|101.0|101.0|101.0
b|2025-05-18|Hill|2|-3.25|-3.5|-3.0|20.5|20.0|21.0|-|-|-
b|2025-05-20|Hill|1|0.0|0.0|0.0|1.0|1.0|1.0|40.0|40.0|40.0
c|2025-05-01|Old|1|99.0|99.0|99.0|-|-|-|10.0|10.0|10.0
c|2025-05-21|New|1|5.0|5.0|5.0|30.25|30.25|30.25|20.0|20.0|20.0
""",
    "reject_summary": """
a|bad_timestamp|1
b|invalid_json|1
x|http_error|1
""",
    "response_outcomes": """
a|2|0|0|0|2|5
b|1|0|1|0|0|0
c|1|0|0|0|1|1
x|2|1|0|1|0|0
""",
    "lookback_filter": """
1|0|a|Hill|2025-05-21T09:00:00Z|41.25|-70.5|2025-05-21T09:00:00|7.0|1.0|30.0|a_2025-05-21T09:00:00Z|2025-05-21
1|1|a|Hill|2025-05-12T00:00:00Z|41.25|-70.5|2025-05-12T00:00:00|1.5|5.0|50.0|a_2025-05-12T00:00:00Z|2025-05-12
2|0|a|Hill|2025-05-21T09:00:00Z|41.25|-70.5|2025-05-21T09:00:00|8.0|0.0|0.0|a_2025-05-21T09:00:00Z|2025-05-21
6|0|c|New|2025-05-21T08:00:00.5Z|41.25|-70.5|2025-05-21T08:00:00|6.0|2.67|0.0|c_2025-05-21T08:00:00.5Z|2025-05-21
""",
    "late_features": """
1|2|a|2025-04-30T09:59:58|2025-04-30T10:00:00|2
""",
    "ignored_corrections": """
1|1|a_2025-05-12T00:00:00Z|1.0|1.5|5.0|5.0|50.0|50.0
""",
    "unknown_station_requests": """
c|1|1
x|2|1
""",
    "rebuild_from_responses": """
a_2025-05-12T00:00:00Z|a|Hill|2025-05-12T00:00:00Z|41.25|-70.5|2025-05-12T00:00:00|1.5|5.0|50.0|2025-05-12
a_2025-05-21T09:00:00Z|a|Hill|2025-05-21T09:00:00Z|41.25|-70.5|2025-05-21T09:00:00|7.0|1.0|30.0|2025-05-21
c_2025-05-21T08:00:00.5Z|c|New|2025-05-21T08:00:00.5Z|41.25|-70.5|2025-05-21T08:00:00|6.0|2.67|0.0|2025-05-21
""",
    "delivery_delay": """
a|2|3600|813600
c|1|7199|7199
""",
    "catalog_duplicates": """
a|2|1|False
b|2|2|True
""",
    "catalog_changes": """
a|renamed|Hill|Hilltop
b|renamed|Dale,Hill|Hill
e|removed|Empty|
n|added||Newest
""",
    "catalog_stations_without_data": """
e|Empty
""",
    "station_freshness": """
a|2025-05-20T06:00:00|5|30.0
b|2025-05-20T06:30:00|3|29.5
c|2025-05-21T11:00:00|2|1.0
""",
    "stale_roster_stations": """
a|2025-05-20T06:00:00
b|2025-05-20T06:30:00
e|-
""",
    "roster_coverage": """
a|5|2025-05-12T00:00:00|2025-05-20T06:00:00
b|3|2025-05-18T12:00:00|2025-05-20T06:30:00
e|0|-|-
""",
    "daily_completeness": """
a|2025-05-12|2|2|2|2|1|2
a|2025-05-18|1|1|1|1|1|1
a|2025-05-19|1|1|1|1|1|1
a|2025-05-20|1|1|1|0|1|1
b|2025-05-18|2|1|1|2|2|0
b|2025-05-20|1|1|1|1|1|1
c|2025-05-01|1|1|1|1|0|1
c|2025-05-21|1|1|1|1|1|1
""",
    "station_name_history": """
c|New|2025-05-21T11:00:00|2025-05-21T11:00:00|1
c|Old|2025-05-01T00:00:00|2025-05-01T00:00:00|1
""",
    "shared_station_names": """
Hill|2|a,b
""",
    "instant_spelling_duplicates": """
b|2025-05-18T12:00:00|2|b_2025-05-18T12:00:00+00:00,b_2025-05-18T12:00:00Z|True
""",
    "observations_with_zone": """
a_2025-05-12T00:00:00Z|a|Europe/Zurich|2025-05-12T00:00:00|2025-05-12
a_2025-05-12T12:00:00Z|a|Europe/Zurich|2025-05-12T12:00:00|2025-05-12
a_2025-05-18T23:59:59Z|a|Europe/Zurich|2025-05-18T23:59:59|2025-05-18
a_2025-05-19T00:00:00Z|a|Europe/Zurich|2025-05-19T00:00:00|2025-05-19
a_2025-05-20T06:00:00Z|a|Europe/Zurich|2025-05-20T06:00:00|2025-05-20
b_2025-05-18T12:00:00+00:00|b|-|2025-05-18T12:00:00|2025-05-18
b_2025-05-18T12:00:00Z|b|-|2025-05-18T12:00:00|2025-05-18
b_2025-05-20T06:30:00Z|b|-|2025-05-20T06:30:00|2025-05-20
c_2025-05-01T00:00:00Z|c|-|2025-05-01T00:00:00|2025-05-01
c_2025-05-21T11:00:00Z|c|-|2025-05-21T11:00:00|2025-05-21
""",
    "out_of_range_readings": """
a_2025-05-20T06:00:00Z|a|2025-05-20T06:00:00|humidity|101.0
c_2025-05-01T00:00:00Z|c|2025-05-01T00:00:00|temperature|99.0
""",
    "streaming_latest_observation": """
a|2025-05-20T06:00:00|5
b|2025-05-20T06:30:00|3
c|2025-05-21T11:00:00|2
""",
    "streaming_reject_counts": """
bad_timestamp|1
http_error|1
invalid_json|1
""",
    "full_run_results": """
daily_change|a|Hill|2025-05-12|humidity_change|-|-
daily_change|a|Hill|2025-05-12|temperature_change|-|-
daily_change|a|Hill|2025-05-18|humidity_change|0.0|-
daily_change|a|Hill|2025-05-18|temperature_change|2.5|-
daily_change|a|Hill|2025-05-19|humidity_change|15.0|-
daily_change|a|Hill|2025-05-19|temperature_change|6.0|-
daily_change|a|Hill|2025-05-20|humidity_change|31.0|-
daily_change|a|Hill|2025-05-20|temperature_change|-|-
daily_change|a|Hill|2025-05-21|humidity_change|-71.0|-
daily_change|a|Hill|2025-05-21|temperature_change|-|-
daily_change|b|Hill|2025-05-18|humidity_change|-|-
daily_change|b|Hill|2025-05-18|temperature_change|-|-
daily_change|b|Hill|2025-05-20|humidity_change|-|-
daily_change|b|Hill|2025-05-20|temperature_change|3.25|-
daily_change|c|New|2025-05-21|humidity_change|10.0|-
daily_change|c|New|2025-05-21|temperature_change|-94.0|-
daily_change|c|Old|2025-05-01|humidity_change|-|-
daily_change|c|Old|2025-05-01|temperature_change|-|-
daily_humidity_range|-|Hill|2025-05-12|max_humidity|60.0|-
daily_humidity_range|-|Hill|2025-05-12|min_humidity|50.0|-
daily_humidity_range|-|Hill|2025-05-18|max_humidity|55.0|-
daily_humidity_range|-|Hill|2025-05-18|min_humidity|55.0|-
daily_humidity_range|-|Hill|2025-05-19|max_humidity|70.0|-
daily_humidity_range|-|Hill|2025-05-19|min_humidity|70.0|-
daily_humidity_range|-|Hill|2025-05-20|max_humidity|101.0|-
daily_humidity_range|-|Hill|2025-05-20|min_humidity|40.0|-
daily_humidity_range|-|Hill|2025-05-21|max_humidity|30.0|-
daily_humidity_range|-|Hill|2025-05-21|min_humidity|30.0|-
daily_humidity_range|-|New|2025-05-21|max_humidity|20.0|-
daily_humidity_range|-|New|2025-05-21|min_humidity|20.0|-
daily_humidity_range|-|Old|2025-05-01|max_humidity|10.0|-
daily_humidity_range|-|Old|2025-05-01|min_humidity|10.0|-
latest_observation|-|-|-|latest_observed_at|-|2025-05-21T11:00:00
max_wind_change|-|Hill|-|max_wind_change|19.0|-
max_wind_change|-|New|-|max_wind_change|-|-
max_wind_change|-|Old|-|max_wind_change|-|-
recent_mean_temperature|a|-|-|mean_temperature|7.0|-
recent_mean_temperature|b|-|-|mean_temperature|-2.17|-
recent_mean_temperature|c|-|-|mean_temperature|5.0|-
station_counts|a|-|-|n_observations|6.0|-
station_counts|b|-|-|n_observations|3.0|-
station_counts|c|-|-|n_observations|2.0|-
total_records|-|-|-|n_observations|11.0|-
weekly_mean_temperature|-|Hill|-|mean_temperature|0.1|-
""",
}


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, fresh_path(spark, "by-hand"))


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, folder, name):
    instant = {"as_of": AS_OF} if name in TIMED else {}
    found = [as_text(row) for row in getattr(jobs, name)(spark, folder, **instant).collect()]
    in_order = found if name.endswith("top10") else sorted(found)
    assert in_order == EXPECTED[name].strip().split("\n")

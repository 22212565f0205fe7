"""City rules and defaults. Each is a parameter of the functions that use it."""

from __future__ import annotations

# Line codes below this are not regular service.
MIN_LINE_CODE = 1000
# Signs containing one of these (case-sensitive) are tow trucks or test vehicles.
NON_SERVICE_SIGNS = "GUIN|TEST|TST"
# Signs containing one of these (any case) belong to metro or suburban rail.
RAIL_SIGNS = "metr|cptm"
# GTFS route type of buses.
BUS_ROUTE_TYPE = 3
# Catalogue direction of outbound lines (the timetable uses 0 for outbound; never join the two).
OUTBOUND_DIRECTION = 1
# Service day the packaged report jobs show unless given another.
REPORT_DAY = "2025-09-15"

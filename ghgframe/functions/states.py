"""State codes, names and FIPS codes as one small lookup table.

The table has a fixed size (56 rows), so it is written into the plan as a map.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-letter postal code, upper-case English name and two-digit FIPS state code
# of the 50 states, the District of Columbia and the five inhabited territories.
STATES = [
    ("AL", "ALABAMA", "01"),
    ("AK", "ALASKA", "02"),
    ("AZ", "ARIZONA", "04"),
    ("AR", "ARKANSAS", "05"),
    ("CA", "CALIFORNIA", "06"),
    ("CO", "COLORADO", "08"),
    ("CT", "CONNECTICUT", "09"),
    ("DE", "DELAWARE", "10"),
    ("FL", "FLORIDA", "12"),
    ("GA", "GEORGIA", "13"),
    ("HI", "HAWAII", "15"),
    ("ID", "IDAHO", "16"),
    ("IL", "ILLINOIS", "17"),
    ("IN", "INDIANA", "18"),
    ("IA", "IOWA", "19"),
    ("KS", "KANSAS", "20"),
    ("KY", "KENTUCKY", "21"),
    ("LA", "LOUISIANA", "22"),
    ("ME", "MAINE", "23"),
    ("MD", "MARYLAND", "24"),
    ("MA", "MASSACHUSETTS", "25"),
    ("MI", "MICHIGAN", "26"),
    ("MN", "MINNESOTA", "27"),
    ("MS", "MISSISSIPPI", "28"),
    ("MO", "MISSOURI", "29"),
    ("MT", "MONTANA", "30"),
    ("NE", "NEBRASKA", "31"),
    ("NV", "NEVADA", "32"),
    ("NH", "NEW HAMPSHIRE", "33"),
    ("NJ", "NEW JERSEY", "34"),
    ("NM", "NEW MEXICO", "35"),
    ("NY", "NEW YORK", "36"),
    ("NC", "NORTH CAROLINA", "37"),
    ("ND", "NORTH DAKOTA", "38"),
    ("OH", "OHIO", "39"),
    ("OK", "OKLAHOMA", "40"),
    ("OR", "OREGON", "41"),
    ("PA", "PENNSYLVANIA", "42"),
    ("RI", "RHODE ISLAND", "44"),
    ("SC", "SOUTH CAROLINA", "45"),
    ("SD", "SOUTH DAKOTA", "46"),
    ("TN", "TENNESSEE", "47"),
    ("TX", "TEXAS", "48"),
    ("UT", "UTAH", "49"),
    ("VT", "VERMONT", "50"),
    ("VA", "VIRGINIA", "51"),
    ("WA", "WASHINGTON", "53"),
    ("WV", "WEST VIRGINIA", "54"),
    ("WI", "WISCONSIN", "55"),
    ("WY", "WYOMING", "56"),
    ("DC", "DISTRICT OF COLUMBIA", "11"),
    ("PR", "PUERTO RICO", "72"),
    ("VI", "VIRGIN ISLANDS", "78"),
    ("GU", "GUAM", "66"),
    ("AS", "AMERICAN SAMOA", "60"),
    ("MP", "NORTHERN MARIANA ISLANDS", "69"),
]


def _lookup(code: Column, field: int) -> Column:
    pairs = [F.lit(x) for row in STATES for x in (row[0], row[field])]
    return F.try_element_at(F.create_map(*pairs), code)


def state_name(code: Column) -> Column:
    """Upper-case name of a state code; an unknown code is its own name."""
    return F.coalesce(_lookup(code, 1), code)


def state_fips(code: Column) -> Column:
    """Two-digit FIPS code of a state code, null when unknown."""
    return _lookup(code, 2)

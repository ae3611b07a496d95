"""Shared definitions for the case data: case types, key columns and job parameter bounds."""

from typing import NamedTuple

CONFIRMED = "Confirmed"
DEATHS = "Deaths"
CASE_TYPES = (CONFIRMED, DEATHS, "Recovered", "Active")

COUNTRY_KEY = ("country_region",)
COUNTY_KEY = ("country_region", "fips")
SERIES_KEY = ("country_region", "case_type")
NATIONAL_KEY = ("country_region", "case_type", "date")
REPORT_KEY = ("country_region", "province_state", "fips", "date", "case_type")


class IntParameter(NamedTuple):
    """An integer parameter with a default value and inclusive bounds."""

    name: str
    default: int
    least: int
    most: int

    def check(self, value: int) -> None:
        if not isinstance(value, int) or not self.least <= value <= self.most:
            raise ValueError(
                f"{self.name} must be from {self.least} to {self.most}: {value!r}"
            )


WINDOW_PARAM = IntParameter("window", default=7, least=1, most=30)
HORIZON_PARAM = IntParameter("horizon", default=14, least=1, most=90)
N_CLUSTERS_PARAM = IntParameter("n_clusters", default=4, least=2, most=10)

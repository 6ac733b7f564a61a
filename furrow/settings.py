"""Default study settings: weather measures, date ranges and holdout sizes."""

from dataclasses import dataclass
from datetime import date

# The daily measures: growing degree days, high and low temperature, precipitation,
# solar radiation, soil temperature and soil moisture.
MEASURES = (
    "gdd_50_86",
    "high",
    "low",
    "precip",
    "era5land_srad",
    "era5land_soilt4_avg",
    "era5land_soilm4_avg",
)

# Weekly and monthly aggregates computed for each measure.
STATISTICS = ("mean", "std", "min", "max")

TEST_YEARS = 5
VALIDATION_YEARS = 5
N_FOLDS = 5
SEED = 7

# Tuning experiment number for each algorithm, also used by the ensemble to look it up.
EXPERIMENT_NUMBERS = {"linear": 0, "forest": 1, "boosted": 2, "lasso": 3}


@dataclass(frozen=True)
class DateRange:
    """A date range with inclusive start and end."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"The period starts on {self.start}, after its end on {self.end}"
            )


# A station must be in service throughout this period to represent a county.
STUDY_PERIOD = DateRange(date(1951, 1, 1), date(2024, 8, 5))

# Date range used to build features. Later dates still lack solar radiation and soil readings.
SETTLED_PERIOD = DateRange(date(1951, 1, 1), date(2024, 7, 31))

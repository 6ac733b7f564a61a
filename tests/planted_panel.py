"""A small synthetic panel whose yields are generated from a known formula."""

from itertools import product

import numpy as np
import pyarrow as pa

from tests.support import create_data_dir

# Additive yield effect per county. The last county appears only in the held-out years.
COUNTY_EFFECTS = {
    "O'Hara": 30,
    "${x}\\": -30,
    "Ash": 0,
    "ash": 2,
    "Ÿpres": -2,
    " Elm": 0,
    "New": 0,
}


def write_synthetic_panel(data_dir) -> str:
    """Write a panel where yield increases with year and rain and decreases with high heat.

    The ``noise`` column is unrelated to yield.
    """
    rng = np.random.default_rng(0)
    rows = []
    for year, (county, county_effect) in product(
        range(1961, 2011), COUNTY_EFFECTS.items()
    ):
        rain, heat, night_noise, yield_noise = rng.normal(size=4).tolist()
        weather_effect = 15 * rain - 20 * max(heat, 0)
        if year != 1980 and (county != "New" or year > 2007):
            rows.append(
                {
                    "county": county,
                    "crop_year": year,
                    "rain": 0.1 + 0.01 * rain,
                    "heat": 85 + 3 * heat,
                    "night heat": 65 + 3 * heat + 2 * night_noise,
                    "noise": 1e6 + rng.normal(),
                    "constant": 0.1,
                    "yield_value": year
                    - 1860
                    + county_effect
                    + weather_effect
                    + 3 * yield_noise,
                }
            )
    for row_index, column, missing_value in [
        (20, "rain", None),
        (90, "noise", np.inf),
        (130, "heat", np.nan),
    ]:
        rows[row_index][column] = rows[row_index + 100]["yield_value"] = missing_value
    return create_data_dir(data_dir, season_panel=pa.Table.from_pylist(rows))

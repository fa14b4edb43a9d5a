"""Wind and humidity categories used by the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bound of each wind category, in metres per second.
LIGHT_BREEZE_THRESHOLD = 3
MODERATE_WIND_THRESHOLD = 8
STRONG_WIND_THRESHOLD = 14

# Lower bound of each humidity category, in percent.
MODERATE_HUMIDITY_THRESHOLD = 50
HIGH_HUMIDITY_THRESHOLD = 80

_WIND_UPPER_BOUNDS = {
    LIGHT_BREEZE_THRESHOLD: "Calm",
    MODERATE_WIND_THRESHOLD: "Light Breeze",
    STRONG_WIND_THRESHOLD: "Moderate Wind",
}
_HUMIDITY_LOWER_BOUNDS = {
    HIGH_HUMIDITY_THRESHOLD: "High Humidity",
    MODERATE_HUMIDITY_THRESHOLD: "Moderate Humidity",
}
_OTHER_WIND = "Strong Wind"
_OTHER_HUMIDITY = "Low Humidity"


def wind_category(speed: Column) -> Column:
    """Categorize an unrounded wind speed. Null matches no threshold and falls through to 'Strong Wind'."""
    return F.coalesce(
        *(F.when(speed < bound, label) for bound, label in _WIND_UPPER_BOUNDS.items()),
        F.lit(_OTHER_WIND),
    )


def humidity_category(humidity: Column) -> Column:
    """Categorize an unrounded humidity. Null matches no threshold and falls through to 'Low Humidity'."""
    branches = (
        F.when(humidity >= bound, label)
        for bound, label in _HUMIDITY_LOWER_BOUNDS.items()
    )
    return F.coalesce(*branches, F.lit(_OTHER_HUMIDITY))


def _build_case_sql(comparison: str, labels: dict[int, str], default: str) -> str:
    branches = " ".join(
        f"WHEN mean {comparison} {bound} THEN '{label}'"
        for bound, label in labels.items()
    )
    return f"CASE {branches} ELSE '{default}' END"


# Equivalent SQL CASE expressions over a column named ``mean``.
WIND_CATEGORY_SQL = _build_case_sql("<", _WIND_UPPER_BOUNDS, _OTHER_WIND)
HUMIDITY_CATEGORY_SQL = _build_case_sql(">=", _HUMIDITY_LOWER_BOUNDS, _OTHER_HUMIDITY)

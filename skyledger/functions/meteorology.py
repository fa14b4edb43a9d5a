"""Physical range checks for sensor readings, and derived weather metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_CELSIUS_IN_KELVIN = 273.15

# The range of each sensor's values at the Earth's surface: degrees Celsius, percent and metres per second.
VALID_RANGES = {"temperature": (-90, 60), "humidity": (0, 100), "wind_speed": (0, 115)}

# The Magnus formula for the saturation pressure of water vapour, with the constants of Sonntag (1990).
_MAGNUS_HECTOPASCALS = 6.112
_MAGNUS_FACTOR = 17.62
_MAGNUS_CELSIUS = 243.12


def is_in_valid_range(sensor: str, value: Column | None = None) -> Column:
    """Check whether ``value`` (by default the sensor's column) is within the sensor's valid range."""
    return (F.col(sensor) if value is None else value).between(*VALID_RANGES[sensor])


def normalize_to_celsius(temperature: Column) -> Column:
    """Convert temperatures that are only plausible in kelvin to Celsius, leaving other values unchanged."""
    celsius = temperature - ZERO_CELSIUS_IN_KELVIN
    # Rounding only removes floating-point error from the subtraction.
    return F.when(
        is_in_valid_range("temperature", celsius), F.round(celsius, 9)
    ).otherwise(temperature)


def null_if_out_of_range(sensor: str) -> Column:
    """Return the sensor's value, or null if it is outside the valid range."""
    return F.when(is_in_valid_range(sensor), F.col(sensor))


def vapour_pressure(temperature: Column, humidity: Column) -> Column:
    """Compute the water vapour pressure in hectopascals."""
    return (
        humidity
        / 100
        * _MAGNUS_HECTOPASCALS
        * F.exp(_MAGNUS_FACTOR * temperature / (_MAGNUS_CELSIUS + temperature))
    )


def dew_point(temperature: Column, humidity: Column) -> Column:
    """Compute the dew point in degrees Celsius, or null at zero humidity."""
    gamma = F.log(vapour_pressure(temperature, humidity) / _MAGNUS_HECTOPASCALS)
    return _MAGNUS_CELSIUS * gamma / (_MAGNUS_FACTOR - gamma)


def apparent_temperature(
    temperature: Column, humidity: Column, wind_speed: Column
) -> Column:
    """Compute the apparent temperature in the shade, following Steadman (1994)."""
    return (
        temperature
        + 0.33 * vapour_pressure(temperature, humidity)
        - 0.7 * wind_speed
        - 4.0
    )


def comfort_category(feels_like: Column) -> Column:
    """Return the comfort category for an apparent temperature, or null for null input."""
    return (
        F.when(feels_like < 0, "Freezing")
        .when(feels_like < 10, "Cold")
        .when(feels_like < 18, "Cool")
        .when(feels_like < 26, "Comfortable")
        .when(feels_like.isNotNull(), "Hot")
    )

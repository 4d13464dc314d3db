"""Great-circle distance and the map projection used for census data."""

import math
from dataclasses import dataclass

from cornerlot.functions.values import double_literal

EARTH_RADIUS_M = 6_371_000


def haversine(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> str:
    """Return the distance in metres between two points given in degrees, or NULL if any coordinate is NULL."""
    half_chord = (
        f"sqrt(abs(pow(sin(radians({latitude_b} - {latitude_a}) / 2), 2)"
        f" + cos(radians({latitude_a})) * cos(radians({latitude_b}))"
        f" * pow(sin(radians({longitude_b} - {longitude_a}) / 2), 2)))"
    )
    # For antipodal points, rounding error can push the half chord just above 1, where asin returns NaN.
    return f"({2 * EARTH_RADIUS_M} * nanvl(asin({half_chord}), pi() / 2))"


@dataclass(frozen=True)
class LambertConic:
    """A Lambert conformal conic projection with two standard parallels, from degrees to metres.

    The formulas follow Snyder, *Map Projections: A Working Manual* (1987), chapter 15. Points are first
    converted to polar coordinates around the cone's apex, so callers can evaluate the expensive part once.
    """

    parallels: tuple[float, float]
    origin_latitude: float
    origin_longitude: float
    false_easting: float = 0.0
    false_northing: float = 0.0
    semi_major_axis: float = 6_378_137.0
    inverse_flattening: float = 298.257222101

    def radius(self, latitude: str) -> str:
        """Return the distance in metres from the apex to the parallel at ``latitude``."""
        eccentricity = double_literal(self._eccentricity)
        isometric_latitude = (
            f"-ln(greatest(tan(pi() / 4 - radians({latitude}) / 2), 1e-300))"
            f" - {eccentricity} * atanh({eccentricity} * sin(radians({latitude})))"
        )
        return f"({double_literal(self._equator_radius)} * exp({double_literal(-self._cone)} * ({isometric_latitude})))"

    def bearing(self, longitude: str) -> str:
        """Return the polar angle in radians from the central meridian, wrapping the longitude offset to [-180, 180]."""
        delta_lon = f"({longitude} - {double_literal(self.origin_longitude)})"
        return f"({double_literal(self._cone)} * radians({delta_lon} - 360 * rint({delta_lon} / 360)))"

    def easting(self, radius: str, bearing: str) -> str:
        """Convert polar coordinates to the projected x coordinate."""
        return f"({double_literal(self.false_easting)} + {radius} * sin({bearing}))"

    def northing(self, radius: str, bearing: str) -> str:
        """Convert polar coordinates to the projected y coordinate."""
        origin_radius = self._equator_radius * math.exp(
            -self._cone * self._isometric(self.origin_latitude)
        )
        return f"({double_literal(self.false_northing + origin_radius)} - {radius} * cos({bearing}))"

    @property
    def _eccentricity(self) -> float:
        flattening = 1 / self.inverse_flattening
        return math.sqrt(flattening * (2 - flattening))

    @property
    def _cone(self) -> float:
        lat_1, lat_2 = self.parallels
        if lat_1 == lat_2:
            return math.sin(math.radians(lat_1))
        log_radius_ratio = math.log(
            self._parallel_radius(lat_1) / self._parallel_radius(lat_2)
        )
        return log_radius_ratio / (self._isometric(lat_2) - self._isometric(lat_1))

    @property
    def _equator_radius(self) -> float:
        lat_1 = self.parallels[0]
        return (
            self._parallel_radius(lat_1)
            / self._cone
            * math.exp(self._cone * self._isometric(lat_1))
        )

    def _parallel_radius(self, latitude: float) -> float:
        angle = math.radians(latitude)
        return (
            self.semi_major_axis
            * math.cos(angle)
            / math.sqrt(1 - (self._eccentricity * math.sin(angle)) ** 2)
        )

    def _isometric(self, latitude: float) -> float:
        sin_lat = math.sin(math.radians(latitude))
        return math.atanh(sin_lat) - self._eccentricity * math.atanh(
            self._eccentricity * sin_lat
        )


# EPSG:3347, the projected CRS of the Canadian census (metres, GRS80 ellipsoid).
CANADA_LAMBERT = LambertConic(
    parallels=(49.0, 77.0),
    origin_latitude=63.390675,
    origin_longitude=-(91 + 52 / 60),
    false_easting=6_200_000.0,
    false_northing=3_000_000.0,
)

"""Coordinate and distance functions using a spherical Earth model."""

EARTH_RADIUS_M = 6_371_000


def is_valid_position(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Check that the coordinates are in range and not (0, 0), which feeds use as a placeholder for "unknown"."""
    return (
        f"coalesce({latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180"
        f" AND ({latitude} != 0 OR {longitude} != 0), false)"
    )


def distance_m(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> str:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = f"pow(sin(radians({latitude_b} - {latitude_a}) / 2), 2)"
    lon_term = f"pow(sin(radians({longitude_b} - {longitude_a}) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({latitude_a})) * cos(radians({latitude_b})) * {lon_term}"
    return f"({2 * EARTH_RADIUS_M} * asin(sqrt(least(1D, {haversine}))))"


def to_cartesian(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, str]:
    """Convert latitude and longitude to Earth-centred x, y and z coordinates in metres."""
    xy_radius = f"{EARTH_RADIUS_M} * cos(radians({latitude}))"
    return {
        "x": f"{xy_radius} * cos(radians({longitude}))",
        "y": f"{xy_radius} * sin(radians({longitude}))",
        "z": f"{EARTH_RADIUS_M} * sin(radians({latitude}))",
    }

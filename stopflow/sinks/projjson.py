"""PROJJSON definitions of the supported coordinate reference systems, for GeoParquet metadata."""

from stopflow.functions import projection as p

# The registered names of the two projected CRSs.
_PROJECTED_NAMES = {
    p.ALBERS_METRES: "NAD83 / California Albers",
    p.ALBERS_FEET: "NAD_1983_California_Teale_Albers_FtUS",
}


def _identifier(crs: str) -> dict:
    authority, code = crs.split(":")
    return {"authority": authority, "code": int(code)}


def _axes(subtype: str, unit: str | dict, *axes: tuple[str, str, str]) -> dict:
    fields = ("name", "abbreviation", "direction")
    return {
        "subtype": subtype,
        "axis": [dict(zip(fields, axis), unit=unit) for axis in axes],
    }


def _geographic_crs(
    crs: str, name: str, datum: str, ellipsoid: str, inverse_flattening: float
) -> dict:
    ellipsoid_params = {
        "semi_major_axis": p.SEMI_MAJOR_AXIS,
        "inverse_flattening": inverse_flattening,
    }
    axes = ("Geodetic latitude", "Lat", "north"), ("Geodetic longitude", "Lon", "east")
    return {
        "type": "GeographicCRS",
        "name": name,
        "datum": {
            "type": "GeodeticReferenceFrame",
            "name": datum,
            "ellipsoid": {"name": ellipsoid, **ellipsoid_params},
        },
        "coordinate_system": _axes("ellipsoidal", "degree", *axes),
        "id": _identifier(crs),
    }


def _albers_crs(crs: str) -> dict:
    metres_per_unit = p.METRES_PER_UNIT[crs]
    us_survey_foot = {
        "type": "LinearUnit",
        "name": "US survey foot",
        "conversion_factor": metres_per_unit,
    }
    unit = "metre" if crs == p.ALBERS_METRES else us_survey_foot
    parameters = [
        ("Latitude of false origin", p.ORIGIN_LAT, "degree", "EPSG:8821"),
        ("Longitude of false origin", p.ORIGIN_LON, "degree", "EPSG:8822"),
        (
            "Latitude of 1st standard parallel",
            p.STANDARD_PARALLELS[0],
            "degree",
            "EPSG:8823",
        ),
        (
            "Latitude of 2nd standard parallel",
            p.STANDARD_PARALLELS[1],
            "degree",
            "EPSG:8824",
        ),
        ("Easting at false origin", 0.0, unit, "EPSG:8826"),
        (
            "Northing at false origin",
            p.FALSE_NORTHING / metres_per_unit,
            unit,
            "EPSG:8827",
        ),
    ]
    axes = ("Easting", "X", "east"), ("Northing", "Y", "north")
    return {
        "type": "ProjectedCRS",
        "name": _PROJECTED_NAMES[crs],
        "base_crs": _geographic_crs(
            "EPSG:4269",
            "NAD83",
            "North American Datum 1983",
            "GRS 1980",
            p.INVERSE_FLATTENING,
        ),
        "conversion": {
            "name": "California Albers",
            "method": {"name": "Albers Equal Area", "id": _identifier("EPSG:9822")},
            "parameters": [
                {
                    "name": name,
                    "value": value,
                    "unit": param_unit,
                    "id": _identifier(code),
                }
                for name, value, param_unit, code in parameters
            ],
        },
        "coordinate_system": _axes("Cartesian", unit, *axes),
        "id": _identifier(crs),
    }


def projjson(crs: str) -> dict:
    """Return the full PROJJSON definition of a supported CRS."""
    if crs == p.WGS84:
        return _geographic_crs(
            crs, "WGS 84", "World Geodetic System 1984", "WGS 84", 298.257223563
        )
    return _albers_crs(crs)

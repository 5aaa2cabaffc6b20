"""Convert Arrow batches of points, lines and GeoJSON to and from 2D well-known binary (WKB)."""

import io
import json
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

POINT = "Point"
LINE = "LineString"

# Generic type used when reading GeoJSON: any geometry, with its coordinates as a JSON string.
MIXED = "Geometry"

# WKB geometry type codes and the little-endian byte order flag.
_TYPE_CODES = {
    POINT: 1,
    LINE: 2,
    "Polygon": 3,
    "MultiPoint": 4,
    "MultiLineString": 5,
    "MultiPolygon": 6,
}
_LITTLE_ENDIAN = 1

_SPARK_TYPES = {
    POINT: "struct<x:double,y:double>",
    LINE: "array<struct<x:double,y:double>>",
    MIXED: "struct<type:string,coordinates:string>",
}


def point_matrix(points: pa.StructArray) -> np.ndarray:
    """Convert point structs to a matrix with one (x, y) row per point."""
    axes = [points.field(axis).to_numpy(zero_copy_only=False) for axis in "xy"]
    return np.column_stack(axes).astype("<f8", copy=False)


def line_matrices(lines: pa.ListArray) -> list[np.ndarray]:
    """Return one ``point_matrix`` per line. A null line yields an empty matrix."""
    ends = np.cumsum(pc.list_value_length(lines).fill_null(0).to_numpy())
    return np.split(point_matrix(lines.flatten()), ends)[:-1]


def _encode_header(geom_type: str) -> bytes:
    return struct.pack("<BI", _LITTLE_ENDIAN, _TYPE_CODES[geom_type])


def _encode_with_count(members: list[bytes]) -> bytes:
    return struct.pack("<I", len(members)) + b"".join(members)


def _encode_positions(line) -> bytes:
    return struct.pack("<I", len(line)) + np.asarray(line, "<f8").tobytes()


def _encode_shape(geom_type: str, coordinates: list) -> bytes:
    if geom_type == POINT:
        return _encode_header(geom_type) + struct.pack("<dd", *coordinates)
    if geom_type == LINE:
        return _encode_header(geom_type) + _encode_positions(coordinates)
    if geom_type == "Polygon":
        return _encode_header(geom_type) + _encode_with_count(
            [_encode_positions(ring) for ring in coordinates]
        )
    return _encode_header(geom_type) + _encode_with_count(
        [_encode_shape(geom_type.removeprefix("Multi"), part) for part in coordinates]
    )


def _decode_shape(stream: io.BytesIO) -> tuple[str, list]:
    byte_order = "<" if stream.read(1)[0] == _LITTLE_ENDIAN else ">"

    def read_uint32() -> int:
        return struct.unpack(f"{byte_order}I", stream.read(4))[0]

    def read_positions(n: int) -> list:
        return (
            np.frombuffer(stream.read(16 * n), f"{byte_order}f8").reshape(n, 2).tolist()
        )

    geom_type = dict(map(reversed, _TYPE_CODES.items())).get(read_uint32())
    if geom_type is None:
        raise ValueError("a geometry is a collection or has more than two dimensions")
    if geom_type == POINT:
        return geom_type, read_positions(1)[0]
    if geom_type == LINE:
        return geom_type, read_positions(read_uint32())
    members = range(read_uint32())
    return (
        geom_type,
        [
            (
                read_positions(read_uint32())
                if geom_type == "Polygon"
                else _decode_shape(stream)[1]
            )
            for _ in members
        ],
    )


def encode(geometries: pa.Array, geom_type: str) -> pa.Array:
    """Encode 2D geometries as little-endian WKB, preserving nulls."""
    if geom_type == POINT:
        headers = np.broadcast_to(
            np.frombuffer(_encode_header(geom_type), np.uint8), (len(geometries), 5)
        )
        data = np.hstack([headers, point_matrix(geometries).view(np.uint8)])
        values = pa.Array.from_buffers(
            pa.binary(21), len(data), [None, pa.py_buffer(data.tobytes())]
        )
    elif geom_type == LINE:
        values = [_encode_shape(geom_type, line) for line in line_matrices(geometries)]
    else:
        shapes = geometries.to_pylist()
        values = [
            shape and _encode_shape(shape["type"], json.loads(shape["coordinates"]))
            for shape in shapes
        ]
    return pc.if_else(geometries.is_valid(), pa.array(values, pa.binary()), None)


def _decode_coordinates(value: bytes | None, geom_type: str) -> np.ndarray:
    if value is None:
        return np.zeros(2 if geom_type == POINT else 0)
    byte_order = "<" if value[0] == _LITTLE_ENDIAN else ">"
    if struct.unpack_from(f"{byte_order}I", value, 1)[0] != _TYPE_CODES[geom_type]:
        raise ValueError(f"a geometry is not a two-dimensional {geom_type}")
    return np.frombuffer(
        value, f"{byte_order}f8", offset=5 if geom_type == POINT else 9
    )


def decode(values: pa.Array, geom_type: str) -> pa.Array:
    """Decode WKB of either byte order into geometries of ``geom_type``, preserving nulls."""
    if geom_type == MIXED:
        shapes = [
            _decode_shape(io.BytesIO(value)) if value else ("", [])
            for value in values.to_pylist()
        ]
        columns = (
            [name for name, _ in shapes],
            [json.dumps(coordinates) for _, coordinates in shapes],
        )
        return pa.StructArray.from_arrays(
            columns, ["type", "coordinates"], mask=values.is_null()
        )
    coord_arrays = [
        _decode_coordinates(value, geom_type) for value in values.to_pylist()
    ]
    flat = np.concatenate([np.zeros(0), *coord_arrays])
    axes = [flat[0::2], flat[1::2]]
    if geom_type == POINT:
        return pa.StructArray.from_arrays(axes, ["x", "y"], mask=values.is_null())
    offsets = pa.array(
        np.cumsum([0, *(len(line) // 2 for line in coord_arrays)]), pa.int32()
    )
    points = pa.StructArray.from_arrays(axes, ["x", "y"])
    return pa.ListArray.from_arrays(offsets, points, mask=values.is_null())


def from_wkb(column: Column | str, geom_type: str) -> Column:
    """Decode a WKB column into points, lines or mixed geometries."""

    def read_wkb(values: pa.Array) -> pa.Array:
        return decode(values, geom_type)

    return F.arrow_udf(read_wkb, _SPARK_TYPES[geom_type])(column)

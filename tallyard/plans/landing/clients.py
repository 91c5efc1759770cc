"""Parsing for fixed-width client files, which have one line per owner and car."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyard.sources.fixed_width import Layout, parse_fixed_width

# Character offsets of each field, and the markers that identify header and type lines.
CLIENT_LAYOUT = Layout(
    fields={
        "full_client_name": (0, 34),
        "passport": (34, 44),
        "license": (44, 50),
        "vin": (52, 69),
    },
    markers=("FULL_CLIENT_NAME", "varchar"),
)

# Field validation patterns.
NAME_PATTERN = "[^ ]+ [^ ]+ [^ ]+"
PASSPORT_PATTERN = "[0-9]{10}"
LICENSE_PATTERN = "[0-9]{6}"
VIN_LENGTH = 17
VIN_PATTERN = f"[A-Z0-9]{{{VIN_LENGTH}}}"

# The VIN that shops enter for a walk-in job on an unregistered car.
PLACEHOLDER_VIN = "0" * VIN_LENGTH


def parse_clients(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each data line into line_no, full_client_name, passport, license and vin."""
    return parse_fixed_width(lines, CLIENT_LAYOUT, keep)

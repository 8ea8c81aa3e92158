"""Column expressions for colours, labels and paths; all evaluated in the JVM."""

from pixelstats.functions.colour import (
    QUANTISE_MASK,
    blue,
    coverage_label,
    green,
    hex_colour,
    pack_rgb,
    parse_hex_colour,
    quantise,
    red,
    rgb_label,
)
from pixelstats.functions.paths import collection_of, file_name, glob_to_regex, uri_to_path

__all__ = [
    "QUANTISE_MASK",
    "blue",
    "collection_of",
    "coverage_label",
    "file_name",
    "glob_to_regex",
    "green",
    "hex_colour",
    "pack_rgb",
    "parse_hex_colour",
    "quantise",
    "red",
    "rgb_label",
    "uri_to_path",
]

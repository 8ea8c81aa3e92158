"""Colour expressions over a packed ``int`` colour, ``r * 65536 + g * 256 + b``.

Grouping and joining on one integer is cheaper than on two label strings, so the library keeps
colours packed until the last projection and formats labels there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flooring every channel to a multiple of 16 keeps the top four bits of each byte.
QUANTISE_MASK = 0xF0F0F0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pack_rgb(r: Column | str, g: Column | str, b: Column | str) -> Column:
    """Pack three 0-255 channels into r * 65536 + g * 256 + b."""
    return (
        F.shiftleft(_col(r).cast("int"), 16)
        .bitwiseOR(F.shiftleft(_col(g).cast("int"), 8))
        .bitwiseOR(_col(b).cast("int"))
    )


def red(colour: Column | str) -> Column:
    return F.shiftright(_col(colour), 16).bitwiseAND(0xFF)


def green(colour: Column | str) -> Column:
    return F.shiftright(_col(colour), 8).bitwiseAND(0xFF)


def blue(colour: Column | str) -> Column:
    return _col(colour).bitwiseAND(0xFF)


def quantise(colour: Column | str) -> Column:
    """Floor each channel to a multiple of 16: 0-15 give 0, 16 stays 16, 255 gives 240."""
    return _col(colour).bitwiseAND(QUANTISE_MASK)


def hex_colour(colour: Column | str) -> Column:
    """Lower-case, zero-padded '#rrggbb' label, such as '#f00800'."""
    return F.format_string("#%06x", _col(colour))


def rgb_label(colour: Column | str) -> Column:
    """Decimal '(r,g,b)' label without spaces, such as '(240,8,0)'."""
    c = _col(colour)
    return F.format_string("(%d,%d,%d)", red(c), green(c), blue(c))


def coverage_label(percentage: Column | str) -> Column:
    """Percentage to one decimal with a '%' suffix, such as '12.0%'.

    format_number rounds half to even on the exact binary value of the double, so 6.25 gives
    '6.2' and 0.35 gives '0.3'. Coverage never reaches 1,000, so no grouping comma appears.
    """
    return F.concat(F.format_number(_col(percentage), 1), F.lit("%"))


def parse_hex_colour(text: Column | str) -> Column:
    """Packed colour of a '#rrggbb' text in either case; null for anything else."""
    t = _col(text)
    return F.when(
        t.rlike("^#[0-9A-Fa-f]{6}$"), F.conv(F.substring(t, 2, 6), 16, 10).cast("int")
    )

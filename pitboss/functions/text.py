"""Formatting of labels, numbers and message templates for alerts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    floor,
    get,
    lit,
    nullif,
    printf,
    regexp_replace,
    replace,
    split,
    substring_index,
    when,
)

# The SI prefixes from 1e-30 to 1e30, one for each power of 1000.
SI_PREFIXES = "q,r,y,z,a,f,p,n,u,m,,k,M,G,T,P,E,Z,Y,R,Q"


def format_number_label(number: float) -> str:
    """Format a setting as a label, e.g. 25.0 as ``'25'``. Labels identify an alert, so the format must be stable."""
    return f"{number:.10g}"


def format_labels(labels: Mapping[str, Column]) -> Column:
    """Format the non-null labels as comma-separated ``name=value`` pairs, sorted by name."""
    return concat_ws(
        ",", *(concat(lit(f"{name}="), labels[name]) for name in sorted(labels))
    )


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def format_fixed_decimals(value: Column, decimal_places: int) -> Column:
    """Format a value with a fixed number of decimal places, rounding half away from zero."""
    return F.format_string(f"%.{decimal_places}f", value + 0.0)


def format_si_number(value: Column) -> Column:
    """Format a value to four significant digits with an SI prefix, e.g. 0.8 as ``800m``, 12345.6 as ``12.35k``."""
    magnitude = F.abs(value)
    power_of_1000 = floor(
        _parse_exponent(F.format_string("%.17e", magnitude)) / 3
    ).cast("int")
    rounded = F.format_string("%.3e", magnitude)
    scale = F.pow(lit(10), _parse_exponent(rounded) - 3 * power_of_1000).cast("int")
    mantissa = (substring_index(rounded, "e", 1).cast("decimal(4,3)") * scale).cast(
        "string"
    )
    prefix = get(
        split(lit(SI_PREFIXES), ","), power_of_1000 + SI_PREFIXES.split(",").index("")
    )
    return concat(
        when(value < 0, "-").otherwise(""),
        regexp_replace(mantissa, r"\.?0*$", ""),
        coalesce(prefix, F.format_string("e%d", 3 * power_of_1000)),
    )


def _parse_exponent(scientific_notation: Column) -> Column:
    return substring_index(scientific_notation, "e", -1).cast("int")


def compile_template(template: Column, names: Sequence[str]) -> Column:
    """Compile ``{name}`` placeholders to a printf format for ``render_template``, treating a null template as empty."""
    format_string = replace(coalesce(template, lit("")), lit("%"), lit("%%"))
    for position, name in enumerate(names, start=1):
        format_string = replace(
            format_string, lit(f"{{{name}}}"), lit(f"%{position}$s")
        )
    return format_string


def render_template(format_string: Column, values: Sequence[Column]) -> Column:
    """Render a compiled template, with ``values`` in the order of the names passed to ``compile_template``.

    Nulls render as empty strings. Substitution is single-pass, so placeholders inside values are not expanded.
    """
    return printf(format_string, *(coalesce(value, lit("")) for value in values))

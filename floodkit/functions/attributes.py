"""Column expressions for layer classes and return periods.

All of these are built-in Spark expressions, so they are compiled into the
surrounding stage and need no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The national mosaic layers and the class each one holds.
NATIONAL_LAYERS = {"mosaico_HPH_2020": "H", "mosaico_MPH_2020": "M", "mosaico_LPH_2020": "L"}

# Return periods in years given to the national classes in the district map.
NATIONAL_CLASS_RP = {"H": 20, "M": 100, "L": 200}

# Return periods in years given to district classes that carry none.
FIXED_CLASS_RP = {"H": 30, "M": 100, "L": 300}

# Default and cap of a cleaned return period, per class (years).
CLASS_RP_DEFAULT = {"H": 10.0, "M": 50.0, "L": 200.0}
CLASS_RP_CAP = {"H": 50.0, "M": 200.0, "L": 500.0}

# Values that mark a missing return period in delivered layers.
RP_SENTINELS = (-9999.0, -7777.0, 9999.0, 7777.0)

# Name suffix of district layers that hold every class with a per-row return period.
MERGED_LAYER_SUFFIX = "_merge_cum_prob_RP"

# Attribute fields wanted from a delivered layer, in output order.
WANTED_FIELDS = (
    "fid",
    "competentAuthority",
    "nomeElIdr",
    "sourceOfFlooding",
    "characteristicOfFlooding",
    "mechanismOfFlooding",
    "returnPeriod",
    "determinationMethod",
    "legenda",
)

# Shapefile field names are cut to this many characters.
SHAPEFILE_FIELD_WIDTH = 10


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def class_from_layer_name(name) -> Column:
    """H, M or L from a literal ``_L_``, ``_M_`` or ``_H_`` marker, tested in that order."""
    n = _c(name)
    return (
        F.when(F.contains(n, F.lit("_L_")), F.lit("L"))
        .when(F.contains(n, F.lit("_M_")), F.lit("M"))
        .when(F.contains(n, F.lit("_H_")), F.lit("H"))
    )


def national_class(name) -> Column:
    """Class of a national mosaic layer, NULL for other layers."""
    n = _c(name)
    expr = None
    for layer, risk in NATIONAL_LAYERS.items():
        expr = (F.when(n == layer, risk) if expr is None else expr.when(n == layer, risk))
    return expr


def is_merged_layer(name) -> Column:
    return _c(name).endswith(MERGED_LAYER_SUFFIX)


def declares_field(fields, file_format, field: str) -> Column:
    """True when a layer's field list holds ``field``, or its Shapefile-cut name for shp layers."""
    short = field[:SHAPEFILE_FIELD_WIDTH]
    return F.array_contains(_c(fields), field) | (
        (_c(file_format) == "shp") & F.array_contains(_c(fields), short)
    )


def smallest_digit_run(text) -> Column:
    """Smallest maximal run of ASCII digits in ``text`` as a double; NULL when it has none."""
    runs = F.regexp_extract_all(_c(text), F.lit("[0-9]+"), 0)
    return F.array_min(F.transform(runs, lambda r: r.try_cast("double")))


def parse_return_period(text, number) -> Column:
    """The number when present (NaN gives NULL), else the smallest digit run of the text."""
    num = _c(number)
    return F.when(num.isNotNull(), F.when(F.isnan(num), F.lit(None).cast("double")).otherwise(num)).otherwise(
        smallest_digit_run(text)
    )


def is_rp_sentinel(value) -> Column:
    """True for NULL-worthy values: sentinels, NaN and values at or below zero."""
    v = _c(value)
    return v.isin(*RP_SENTINELS) | F.isnan(v) | (v <= 0)


def valid_rp(value) -> Column:
    """``value`` unless it is NULL, NaN, a sentinel or not positive."""
    v = _c(value)
    return F.when(v.isNull() | is_rp_sentinel(v), F.lit(None).cast("double")).otherwise(v.cast("double"))


def _by_class(risk, table: dict) -> Column:
    r = _c(risk)
    expr = None
    for k, v in table.items():
        expr = F.when(r == k, F.lit(v)) if expr is None else expr.when(r == k, F.lit(v))
    return expr


def clean_return_period(parsed, risk, declared=None) -> Column:
    """Drop sentinels, cap by class, then fill the class default.

    ``least`` skips NULLs, so the fill is decided before the cap is applied.
    A layer that does not declare a return-period field gets the default.
    """
    v = valid_rp(parsed)
    cap = _by_class(risk, CLASS_RP_CAP)
    default = _by_class(risk, CLASS_RP_DEFAULT)
    cleaned = F.when(v.isNull(), default).otherwise(F.least(v, cap))
    if declared is not None:
        cleaned = F.when(_c(declared), cleaned).otherwise(default)
    return cleaned.cast("double")


def declares_return_period(fields, file_format) -> Column:
    return declares_field(fields, file_format, "returnPeriod")

"""Column expressions that read log lines: trimming, timestamps, severities, metrics and templates.

All of them are built-in Spark expressions (JVM side, inside whole-stage code generation).
Regular expressions use ``(?U)`` so that digits, word characters and word boundaries follow
Unicode, as Python's ``re`` does for text.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names that are never metrics, in any case.
RESERVED_METRIC_NAMES = ("ERROR", "WARNING")
# A metric: word boundary, ASCII name, '=', a run of decimal digits of any script, word boundary.
METRIC_RE = rf"(?U)\b(?!(?i:{'|'.join(RESERVED_METRIC_NAMES)})=)([a-zA-Z_][a-zA-Z0-9_]*+)=(\d++)\b"
# Leading 'YYYY-MM-DD HH:MM:SS ' removed before templating.
LEADING_TS_RE = r"(?U)^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} "
# A whole-word run of digits, replaced by a slot.
NUMBER_RE = r"(?U)\b(\d+)\b"
SLOT = "{num}"
ELLIPSIS = "…"
# A leading templated timestamp: '{num}-{num}-{num}', white space, '{num}:{num}:{num}', white space.
TEMPLATED_TS_RE = r"(?U)^\{num\}-\{num\}-\{num\}\s+\{num\}:\{num\}:\{num\}\s+"

_SPACE_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ISO_RE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:T([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)

# White space as Python's str.strip() sees it: that of Unicode and the four information separators.
WHITE_SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() or 0x1C <= c <= 0x1F)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, keeping everything else."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def line_time(line: Column) -> Column:
    """Event time of a stripped line, as timestamp_ntz, or null.

    The line is split on single spaces. With fewer than two tokens there is no time. The first two
    tokens may read exactly 'YYYY-MM-DD HH:MM:SS'; else the first token may be an extended ISO 8601
    date or date-time, whose zone designator is dropped without conversion.
    """
    has_two = F.instr(line, " ") > 0
    first = F.substring_index(line, " ", 1)
    pair = F.substring_index(line, " ", 2)
    spaced = F.when(pair.rlike(_SPACE_TS_RE), pair.try_cast("timestamp_ntz"))
    # One regex guards the ISO shape; the cast then reads it and drops a zone offset unconverted.
    iso = F.when(first.rlike(_ISO_RE), first.try_cast("timestamp_ntz"))
    return F.when(has_two, F.coalesce(spaced, iso))


def severity_array(line: Column) -> Column:
    """array<string> of 'error' and/or 'warning', in that order, by case-sensitive substring."""
    error, warning = line.contains("ERROR"), line.contains("WARNING")
    names = lambda *found: F.array(*[F.lit(name) for name in found]).cast("array<string>")
    return F.when(error & warning, names("error", "warning")).when(error, names("error")).when(warning, names("warning")).otherwise(names())


def metric_texts(line: Column) -> Column:
    """array<string> of every discovered metric as 'name=digits', reserved names left out."""
    # A line without '=' is not searched.
    return F.when(line.contains("="), F.regexp_extract_all(line, F.lit(METRIC_RE), 0)).otherwise(F.array().cast("array<string>"))


def metric_name(metric: Column) -> Column:
    """The name in 'name=digits'."""
    return F.substring(metric, F.lit(1), F.length(metric) - F.length(metric_digits(metric)) - 1)


def metric_digits(metric: Column) -> Column:
    """The digits in 'name=digits'."""
    return F.substring_index(metric, "=", -1)


def metric_matches(line: Column) -> Column:
    """array<struct<event, digits>> of every discovered metric, reserved names left out."""
    return F.transform(metric_texts(line), lambda m: F.struct(metric_name(m).alias("event"), metric_digits(m).alias("digits")))


def tracked_matches(line: Column, variables: Sequence[str] | Mapping[str, str]) -> Column:
    """array<struct<event, digits>>: the first match of each tracked metric, in their order.

    A name matches as in ``name=12``; a mapping gives each name a pattern of its own, whose one group holds the digits.
    """
    patterns = variables if isinstance(variables, Mapping) else {v: r"(?U)\b" + re.escape(v) + r"=(\d+)\b" for v in variables}
    digits = {name: F.regexp_extract(line, pattern, 1) for name, pattern in patterns.items()}
    items = [F.when(found != "", F.struct(F.lit(name).alias("event"), found.alias("digits"))) for name, found in digits.items()]
    if not items:
        return F.array().cast("array<struct<event:string,digits:string>>")
    return F.array_compact(F.array(*items))


def to_value(digits: Column) -> Column:
    """The number a digit run denotes as decimal(18,2); null when it has more than 16 integer digits."""
    return digits.try_cast("decimal(18,2)")


def template_text(msg: Column) -> Column:
    """Message without a leading timestamp, with every whole-word digit run replaced by '{num}'."""
    return F.regexp_replace(F.regexp_replace(msg, LEADING_TS_RE, ""), NUMBER_RE, SLOT)


def template_values(msg: Column) -> Column:
    """The digit runs the template replaced, in order, as strings; null when there are none."""
    vals = F.regexp_extract_all(F.regexp_replace(msg, LEADING_TS_RE, ""), F.lit(NUMBER_RE), 1)
    return F.when(F.size(vals) > 0, vals)


def fill_slots(template: Column, values: Column) -> Column:
    """Replace the k-th '{num}' of the template by the k-th value, or by '…' past the values."""
    parts = F.split(template, r"\{num\}", -1)
    return F.array_join(
        F.transform(
            parts,
            lambda part, i: F.concat(
                F.when(i == 0, F.lit("")).otherwise(F.coalesce(F.get(values, i - 1), F.lit(ELLIPSIS))),
                part,
            ),
        ),
        "",
    )


def render_text(template: Column, values: Column, value: Column, msg: Column | None = None) -> Column:
    """Display text of a stored event: filled template, else the value with two decimals, else msg."""
    no_values = F.regexp_replace(F.regexp_replace(template, TEMPLATED_TS_RE, ""), r"\{num\}", ELLIPSIS)
    fallback = msg if msg is not None else F.lit("")
    return (
        F.when(template.isNotNull() & values.isNotNull() & (F.size(values) > 0), fill_slots(template, values))
        .when(template.isNotNull(), no_values)
        .when(value.isNotNull(), value.cast("decimal(18,2)").cast("string"))
        .otherwise(F.coalesce(fallback, F.lit("")))
    )

"""Text normalization for ids, banners, addresses, ZIPs, money and names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_text(col: Column | str) -> Column:
    """Remove every kind of surrounding white space (``trim`` leaves tabs)."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


# White space removed by ``trim_cell``: ASCII white space and the no-break space.
CELL_SPACE = " \t\n\r\x0b\x0c\u00a0"


def trim_cell(col: Column | str) -> Column:
    """Trim surrounding white space without a regular expression (cheap inside array lambdas)."""
    return F.trim(_c(col), F.lit(CELL_SPACE))


def underscore_spaces(col: Column | str) -> Column:
    """Replace each run of white space by a single ``_``."""
    return F.regexp_replace(_c(col), r"(?U)\s+", "_")


def standard_banner(col: Column | str) -> Column:
    """A chain's storefront name as a key: trimmed, lower case, spaces as ``_``."""
    return underscore_spaces(F.lower(strip_text(col)))


def standard_address(col: Column | str) -> Column:
    """Lower case, trimmed, runs of two or more white-space characters to one space."""
    return F.regexp_replace(F.lower(strip_text(col)), r"(?U)\s{2,}", " ")


def remove_trailing_zip(col: Column | str) -> Column:
    """Drop a trailing space plus digits from an address."""
    return F.regexp_replace(_c(col), r"\s+\d+$", "")


def standard_zip(col: Column | str, size: int = 5) -> Column:
    """Normalize raw ZIP text to ``size`` characters.

    '1234.0' reads as the integer 1234; then the part before the first '-' is
    kept, left-padded with zeros and cut to ``size`` characters.
    """
    c = _c(col).cast("string")
    as_int = F.when(c.rlike(r"^[+-]?\d+\.0*$"), F.regexp_extract(c, r"^[+-]?(\d+)\.", 1)).otherwise(c)
    return F.lpad(F.substring_index(as_int, "-", 1), size, "0")


def _plain_number(cleaned: Column) -> Column:
    """Digits with an optional sign and decimal point as a double; any other text gives null."""
    return F.when(cleaned.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"), cleaned.try_cast("double"))


def parse_money(col: Column | str) -> Column:
    """Money text to a double: '$' and ',' removed, sign kept; '' and other unreadable text give null."""
    return _plain_number(strip_text(F.translate(_c(col), "$,", "")))


def bad_money(col: Column | str) -> Column:
    """True when non-empty money text cannot be read as a number."""
    cleaned = strip_text(F.translate(_c(col), "$,", ""))
    return F.coalesce((cleaned != "") & _plain_number(cleaned).isNull(), F.lit(False))


def parse_number(col: Column | str) -> Column:
    """A decimal number from text; '' and unreadable text give null."""
    return _plain_number(strip_text(_c(col)))


def product_stem(col: Column | str) -> Column:
    """Text before the first '-', untrimmed; the whole name when there is none."""
    return F.substring_index(_c(col), "-", 1)


def to_java_replacement(replacement: str) -> str:
    r"""Python-style back-references (\1, \g<1>) to Java's ($1)."""
    out = re.sub(r"\\g<(\d+)>", r"$\1", replacement)
    return re.sub(r"\\(\d)", r"$\1", out)


def _replace_first(text: Column, pattern: str, parts: list[str], count: int) -> Column:
    """Replace the first ``count`` matches; ``parts`` are the texts of the replacement with group numbers between them."""
    def all_of(group: str) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(int(group)))

    matches, groups = all_of("0"), {group: all_of(group) for group in parts[1::2]}
    between = F.split(text, pattern, -1)
    # Splitting leaves out the empty text before an empty match at the start.
    between = F.when(F.size(between) == F.size(matches), F.concat(F.array(F.lit("")), between)).otherwise(between)

    def with_match_before(gap: Column, i: Column) -> Column:
        new = F.concat(*[F.get(groups[part], i - 1) if place % 2 else F.lit(part) for place, part in enumerate(parts)])
        return F.concat(F.when(i == 0, "").when(i <= count, new).otherwise(F.get(matches, i - 1)), gap)

    return F.array_join(F.transform(between, with_match_before), "")


def replace_pattern(col: Column | str, pattern: str, replacement: str, ignore_case: bool = True,
                    literal: bool = False, count: int | None = None) -> Column:
    """Regex or literal replacement of all matches, or of the first ``count``; regexes ignore case by default."""
    parts = [replacement] if literal else re.split(r"\\g<(\d+)>", re.sub(r"\\(\d)", r"\\g<\1>", replacement))
    if literal:
        pattern = re.escape(pattern)
        replacement = replacement.replace("\\", "\\\\").replace("$", "\\$")
    else:
        replacement = to_java_replacement(replacement)
    if ignore_case:
        pattern = "(?i)" + pattern
    if count is not None:
        return _replace_first(_c(col), pattern, parts, count)
    return F.regexp_replace(_c(col), pattern, replacement)


# Header vocabulary: whole-name renames applied after lower-casing.
WHOLE_NAME_RENAMES = {"zip": "zipcode", "zip_code": "zipcode", "banner": "store_banner"}
# A measure is named in either word order; the first such name and all that follows it become the standard one.
MEASURE_PATTERNS = tuple((f"(?:{measure}_sales|sales_{measure}).*$", standard) for measure, standard in (
    ("dollar", "sales_dollars"), ("unit", "sales_units"), ("volume", "sales_volume")))


def standard_column_name(name: str) -> str:
    """The project's standard name for one report header (plain Python, for schemas)."""
    out = re.sub(r"\s+", "_", name.strip().lower())
    out = re.sub(r"^sto_", "", out)
    out = WHOLE_NAME_RENAMES.get(out, out)
    for pattern, target in MEASURE_PATTERNS:
        out = re.sub(pattern, target, out, count=1)
    return out


def standard_column_name_expr(col: Column | str) -> Column:
    """The same mapping as a Column, for header cells held as data."""
    out = F.regexp_replace(underscore_spaces(F.lower(strip_text(col))), r"^sto_", "")
    for source, target in WHOLE_NAME_RENAMES.items():
        out = F.when(out == source, F.lit(target)).otherwise(out)
    for pattern, target in MEASURE_PATTERNS:
        out = F.regexp_replace(out, pattern, target)
    return out

"""Column operations on report tables: rename, select, copy, cast, split, affix, strip, replace, dates."""

from __future__ import annotations

import difflib
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelift.functions.dates import fiscal_week_end, format_date, parse_date, week_end
from storelift.functions.text import (parse_money, replace_pattern, standard_address, standard_banner,
                                      standard_column_name, standard_zip, strip_text)
from storelift.operators.stores import with_standard_ids


def rename_columns(df: DataFrame, mapping: Mapping[str, str], ignore_case: bool = False) -> DataFrame:
    """Rename all at once; unknown keys are ignored."""
    lookup = {k.lower(): v for k, v in mapping.items()} if ignore_case else dict(mapping)
    names = [lookup.get(c.lower() if ignore_case else c, c) for c in df.columns]
    return df.toDF(*names)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ordered projection; a missing name raises with the closest existing names."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        hints = {c: difflib.get_close_matches(c, df.columns, n=3) for c in missing}
        raise KeyError(f"unknown columns {missing}; closest: {hints}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def copy_columns(df: DataFrame, pairs: Mapping[str, str]) -> DataFrame:
    """Copy source → target, in order."""
    for source, target in pairs.items():
        df = df.withColumn(target, F.col(f"`{source}`"))
    return df


def cast_columns(df: DataFrame, types: str | Mapping[str, str], strict: bool = True) -> DataFrame:
    """One type for every column, or one per named column; strict casts raise on bad input."""
    mapping = {c: types for c in df.columns} if isinstance(types, str) else dict(types)

    def cast(c: str):
        col = F.col(f"`{c}`")
        return (col.cast(mapping[c]) if strict else col.try_cast(mapping[c])).alias(c) if c in mapping else col

    return df.select(*[cast(c) for c in df.columns])


def split_column(df: DataFrame, column: str, names: Sequence[str], separator: str = ":",
                 drop_original: bool = True) -> DataFrame:
    """Split one column into len(names) untrimmed columns; short rows get nulls, extra pieces raise."""
    parts = F.split(F.col(f"`{column}`"), re.escape(separator))
    checked = F.when(F.size(parts) > len(names),
                     F.raise_error(F.concat(F.lit(f"{column} has more than {len(names)} pieces: "), F.col(f"`{column}`"))))
    out = df.withColumn("_parts", F.coalesce(checked, parts))
    for i, name in enumerate(names):
        out = out.withColumn(name, F.try_element_at("_parts", F.lit(i + 1)))
    out = out.drop("_parts")
    return out.drop(column) if drop_original and column not in names else out


def affix_column(df: DataFrame, column: str, text: str, new_column: str | None = None, sep: str = "_",
                 location: str = "prefix") -> DataFrame:
    """Constant prefix or suffix on the text of a column."""
    value = F.col(f"`{column}`").cast("string")
    out = F.concat(F.lit(text + sep), value) if location == "prefix" else F.concat(value, F.lit(sep + text))
    return df.withColumn(new_column or column, out)


def strip_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove surrounding white space of every kind."""
    for c in columns:
        df = df.withColumn(c, strip_text(F.col(f"`{c}`")))
    return df


def replace_in_column(df: DataFrame, column: str, pattern: str, replacement: str, ignore_case: bool = True,
                      literal: bool = False, new_column: str | None = None, count: int | None = None) -> DataFrame:
    """Regex (or literal) replacement with back-references, of all matches or the first ``count``; case is ignored by default."""
    return df.withColumn(new_column or column, replace_pattern(F.col(f"`{column}`"), pattern, replacement,
                                                               ignore_case, literal, count))


def filter_rows(df: DataFrame, condition: str) -> DataFrame:
    """Keep rows matching a Spark SQL boolean expression."""
    return df.filter(F.expr(condition))


def to_date_column(df: DataFrame, column: str, fmt: str, new_column: str | None = None) -> DataFrame:
    """Parse a text column with a strftime format."""
    return df.withColumn(new_column or column, parse_date(F.col(f"`{column}`"), fmt))


def format_date_column(df: DataFrame, column: str, fmt: str, new_column: str | None = None) -> DataFrame:
    """Write a date column as text in a strftime format."""
    return df.withColumn(new_column or column, format_date(F.col(f"`{column}`"), fmt))


def add_fiscal_week_end(df: DataFrame, year_column: str, week_column: str, new_column: str = "week") -> DataFrame:
    """Last day of a retail fiscal week, from its year and number."""
    return df.withColumn(new_column, fiscal_week_end(F.col(f"`{year_column}`"), F.col(f"`{week_column}`")))


def add_week_end(df: DataFrame, column: str, new_column: str = "week", day: str = "sat") -> DataFrame:
    """Per row, the given weekday on or after the date."""
    return df.withColumn(new_column, week_end(F.col(f"`{column}`"), day))


def add_columns(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add or overwrite columns with constants or Columns."""
    for name, value in values.items():
        df = df.withColumn(name, value if hasattr(value, "alias") else F.lit(value))
    return df


def standardize_names(df: DataFrame) -> DataFrame:
    """Rename columns to the standard vocabulary; duplicate names before or after raise."""
    names = [standard_column_name(c) for c in df.columns]
    for label, checked in (("before", [c.strip().lower() for c in df.columns]), ("after", names)):
        dupes = sorted({n for n in checked if checked.count(n) > 1})
        if dupes:
            raise ValueError(f"duplicate column names {label} standardizing: {dupes}")
    return df.toDF(*names)


def standardize_zip_column(df: DataFrame, column: str = "zipcode", new_column: str | None = None,
                           size: int = 5) -> DataFrame:
    return df.withColumn(new_column or column, standard_zip(F.col(f"`{column}`"), size))


def standardize_table(df: DataFrame) -> DataFrame:
    """Standard names, then store id, address, banner, ZIP and money normalization where those columns exist.

    A store id that names another chain's banner becomes null.
    """
    df = standardize_names(df)
    if "store_id" in df.columns and "store_banner" in df.columns:
        df = with_standard_ids(df, "store_id", "store_banner").withColumn("store_id", F.col("_sid")).select(df.columns)
    if "store_address" in df.columns:
        df = df.withColumn("store_address", standard_address("store_address"))
    if "store_banner" in df.columns:
        df = df.withColumn("store_banner", standard_banner("store_banner"))
    for c in ("zipcode", "zipcode_expanded"):
        if c in df.columns:
            df = df.withColumn(c, standard_zip(c))
    if "sales_dollars" in df.columns and dict(df.dtypes)["sales_dollars"] == "string":
        df = df.withColumn("sales_dollars", parse_money("sales_dollars"))
    return df


def split_headers(df: DataFrame, pattern: str, separator: str = "|") -> DataFrame:
    """Cut column names that pack several header levels at ``pattern`` and join the levels by ``separator``.

    A name without the pattern stands on every level. Names cut into different numbers of levels raise.
    """
    levels = {c: [part.strip() for part in re.split(pattern, c)] for c in df.columns}
    depths = {len(parts) for parts in levels.values()} - {1}
    if len(depths) > 1:
        raise ValueError(f"column names have different numbers of header levels: {sorted(depths)}")
    depth = depths.pop() if depths else 1
    return df.toDF(*[separator.join(parts if len(parts) == depth else parts * depth) for parts in levels.values()])


def unpivot_headers(df: DataFrame, fixed: Sequence[str], levels: Sequence[int], names: Sequence[str],
                    separator: str = "|") -> DataFrame:
    """Turn header levels into rows.

    Column names hold their levels joined by ``separator``, such as 'Store 1|Dollar Sales'.
    The levels numbered in ``levels`` become the columns ``names``; what is left
    of a name is the column that its values go to ('value' if nothing is). ``fixed`` columns repeat on each row.
    """
    groups: dict[tuple[str, ...], dict[str, str]] = {}
    for column in df.columns:
        if column not in fixed:
            parts = column.split(separator)
            rest = separator.join(part for i, part in enumerate(parts) if i not in levels) or "value"
            groups.setdefault(tuple(parts[i] for i in levels), {})[rest] = column
    measures = list(dict.fromkeys(rest for columns in groups.values() for rest in columns))
    rows = [F.struct(*[F.lit(text).alias(name) for name, text in zip(names, texts)],
                     *[(F.col(f"`{columns[m]}`") if m in columns else F.lit(None)).alias(m) for m in measures])
            for texts, columns in groups.items()]
    return df.select(*[F.col(f"`{c}`") for c in fixed], F.inline(F.array(*rows)))


def include_values(df: DataFrame, lists: Mapping[str, Sequence[object] | None]) -> DataFrame:
    """Keep rows whose column is in its list, for every listed column (AND). An empty list keeps nothing."""
    missing = [c for c in lists if c not in df.columns]
    if missing:
        raise KeyError(f"unknown columns {missing}")
    for column, values in lists.items():
        if values is not None:
            df = df.filter(F.col(f"`{column}`").isin(list(values))) if values else df.limit(0)
    return df


def exclude_values(df: DataFrame, lists: Mapping[str, Sequence[object] | None]) -> DataFrame:
    """Drop rows whose column is in its list, for every listed column; nulls survive."""
    missing = [c for c in lists if c not in df.columns]
    if missing:
        raise KeyError(f"unknown columns {missing}")
    for column, values in lists.items():
        if values:
            df = df.filter(~F.coalesce(F.col(f"`{column}`").isin(list(values)), F.lit(False)))
    return df


def union_tables(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; columns absent from a frame become null."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out

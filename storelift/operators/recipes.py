"""Recipes: JSON lists of column and table steps, and small expressions over recipe variables.

A recipe is plain JSON:
  {"metadata": [{"id": "week", "from": "period", "steps": [{"function": ..., ...}]}],
   "steps": [{"function": "rename_headers", "rename": {...}}, ...]}
Metadata chains turn one metadata cell per table into a column; table steps
transform the table in order. A step can keep its result under a name
("function_output") that later steps use as ``$name``, so a recipe can hold several
tables and values. Keys starting with "_comment" are ignored. Expressions are Spark
SQL in which ``$name`` refers to a variable.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from inspect import signature
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelift.functions.dates import first_weekday_of_month, parse_date
from storelift.functions.text import parse_money, replace_pattern, strip_text
from storelift.operators import columns as ops
from storelift.operators.dates import to_inferred_dates
from storelift.operators.sql import stage_table

VARIABLE = re.compile(r"\$(\w+)")
TABLE_KEYS = ("file_path", "sheet_key", "table_no")
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def derive_value(expression: str, variables: dict[str, str]) -> Column:
    """Evaluate an expression such as '$year - 1' where each $name is a column of the frame.

    ``variables`` maps variable names to column names. The expression is
    Spark SQL, so only SQL operators and functions are available.
    """
    def column_of(match: re.Match) -> str:
        name = match.group(1)
        if name not in variables:
            raise KeyError(f"unknown recipe variable ${name}")
        return "`" + variables[name].replace("`", "``") + "`"

    return F.expr(VARIABLE.sub(column_of, expression))


def _args(step: dict) -> dict:
    return {k: v for k, v in step.items() if k not in ("function", "function_output") and not k.startswith("_comment")}


TABLE_STEPS: dict[str, Callable[..., DataFrame]] = {
    "rename_headers": lambda df, rename, ignorecase=False: ops.rename_columns(df, rename, ignorecase),
    "filter_and_order_columns": lambda df, columns: ops.select_columns(df, columns),
    "copy_columns": lambda df, columns_to_copy: ops.copy_columns(df, columns_to_copy),
    "change_datatype": lambda df, dtype, strict=True: ops.cast_columns(df, dtype, strict),
    "split_to_columns": lambda df, column_to_split, column_names, separator=":", drop_original=True:
        ops.split_column(df, column_to_split, column_names, separator, drop_original),
    "concatenate_values_to_column": lambda df, column_name, string, new_column_name=None, sep="_", location="prefix":
        ops.affix_column(df, column_name, string, new_column_name, sep, location),
    "strip_df": lambda df, column_names: ops.strip_columns(df, column_names),
    "regex_replace_df": lambda df, column_name, pattern, replacement, case=False, regex=True, new_column_name=None, n=None:
        ops.replace_in_column(df, column_name, pattern, replacement, not case, not regex, new_column_name, n),
    "filter_query": lambda df, expr: ops.filter_rows(df, expr),
    "convert_column_to_date": lambda df, column_name, date_format, new_column_name=None:
        ops.to_date_column(df, column_name, date_format, new_column_name),
    "convert_date_to_text": lambda df, column_name, date_format, new_column_name=None:
        ops.format_date_column(df, column_name, date_format, new_column_name),
    "add_fiscal_week_end": lambda df, year_column, week_column, output_column="week":
        ops.add_fiscal_week_end(df, year_column, week_column, output_column),
    "add_end_of_week": lambda df, date_column, output_column="week", day="sat":
        ops.add_week_end(df, date_column, output_column, day),
    "standardize_column_names": lambda df: ops.standardize_names(df),
    "standardize_dataframe": lambda df: ops.standardize_table(df),
    "get_dataframe_with_standard_length_zipcode": lambda df, zipcode_actual="zipcode", zipcode_standard=None, size=5:
        ops.standardize_zip_column(df, zipcode_actual, zipcode_standard, size),
    "convert_to_multi_header": lambda df, regex_to_split, separator="|": ops.split_headers(df, regex_to_split, separator),
    "transpose": lambda df, fixed_columns, headers_to_transpose, transposed_header_names, separator="|":
        ops.unpivot_headers(df, fixed_columns, headers_to_transpose, transposed_header_names, separator),
    "find_date_format_df": lambda df, date_col="date", max_diff=1, keys=TABLE_KEYS: to_inferred_dates(df, date_col, keys, max_diff),
    "read_sql": lambda df, sql, table_name="df": _sql_step(df, sql, table_name),
    "execute_sql": lambda df, sql, table_name="df": _run_statement(df, sql, table_name),
    "parse_money": lambda df, column_names: df.withColumns({name: parse_money(name) for name in column_names}),
    "aggregate": lambda df, by, values: df.groupBy(*by).agg(*[F.expr(sql).alias(name) for name, sql in values.items()]),
    "join_frames": lambda df, other, on, how="inner": df.join(other, on, how),
    "add_dataframe_to_db": lambda df, table_name, if_exists="replace": stage_table(df.sparkSession, table_name, df, if_exists),
}

# Steps that work on names or metadata and not only on one table: the settings they take, and those they need.
CONTROL_STEPS = {
    "skip": (set(), set()),
    "add_column": ({"column_name", "value"}, {"column_name"}),
    "add_metadata_values": ({"df", "metadata_columns"}, set()),
    "evaluate_expression": ({"expression"}, {"expression"}),
    "derive_column": ({"df", "column_name", "expression"}, {"column_name", "expression"}),
    "query_frames": ({"sql"}, {"sql"}),
}

META_STEPS: dict[str, Callable] = {
    "regex_replace": lambda col, pattern, replacement, case=False: replace_pattern(col, pattern, replacement, not case),
    "strip": lambda col: strip_text(col),
    "get_date": lambda col, date_format: parse_date(col, date_format),
    "get_first_day_date": lambda col, month="apr", day="sun":
        first_weekday_of_month(col.cast("int"), MONTHS.index(month[:3].lower()) + 1, day),
    "add_days": lambda col, days: F.date_add(col, days),
    "add_weeks": lambda col, no_of_weeks: F.date_add(col, 7 * no_of_weeks),
    "convert_to_int": lambda col: col.try_cast("int"),
    "convert_to_float": lambda col: col.try_cast("double"),
}


def _sql_step(df: DataFrame, sql: str, table_name: str) -> DataFrame:
    df.createOrReplaceTempView(table_name)
    return df.sparkSession.sql(sql)


def _run_statement(df: DataFrame, sql: str, table_name: str) -> DataFrame:
    """Run a statement for its effect, such as creating a view; the table stays as it is."""
    _sql_step(df, sql, table_name)
    return df


def _references(value: object) -> list[str]:
    """Names that a step's setting refers to: the whole text is ``$name``."""
    return [value[1:]] if isinstance(value, str) and re.fullmatch(r"\$\w+", value) else []


def _frames_in(sql: str) -> list[str]:
    """Names of the frames that a statement reads, written ``{name}``."""
    return [name for _, name, _, _ in Formatter().parse(sql) if name]


def _check_step(step: dict, steps: dict[str, Callable], known: set[str], first: str) -> None:
    """Raise if a step, one of its settings, or a name that it refers to does not exist."""
    name, args = step.get("function", "skip"), _args(step)
    if name in CONTROL_STEPS:
        allowed, needed = CONTROL_STEPS[name]
    elif name in steps:
        parameters = dict(list(signature(steps[name]).parameters.items())[1:])
        allowed, needed = {first, *parameters}, {x for x, p in parameters.items() if p.default is p.empty}
    else:
        raise KeyError(f"unknown step {name}")
    if set(args) - allowed or needed - set(args):
        raise KeyError(f"step {name} has no setting {sorted(set(args) - allowed)} or lacks {sorted(needed - set(args))}")
    names = [x for value in args.values() for x in _references(value)]
    names += VARIABLE.findall(args.get("expression", ""))
    names += _frames_in(args["sql"]) if name == "query_frames" else []
    for unknown in set(names) - known:
        raise KeyError(f"step {name} refers to an unknown name ${unknown}")


def check_recipe(recipe: dict, frames: Sequence[str] = ()) -> None:
    """Raise a KeyError for any unknown step, setting, frame or variable of a recipe; reads no data."""
    chains = recipe.get("metadata", [])
    ids = set()
    for chain in chains:
        known = {"x", *ids}
        for name in set(VARIABLE.findall(chain.get("expression", ""))) - ids:
            raise KeyError(f"metadata {chain['id']} refers to an unknown name ${name}")
        for step in chain.get("steps", []):
            _check_step(step, META_STEPS, known, "value")
            if step.get("function", "skip") == "skip":
                break
            known.add(step.get("function_output", "x"))
        ids.add(chain["id"])
    known = {"x", *frames, *recipe.get("variables", {})}
    for step in recipe.get("steps", []):
        _check_step(step, TABLE_STEPS, known, "df")
        known.add(step.get("function_output", "x"))


def metadata_values(cells: DataFrame, chains: Sequence[dict], keys: Sequence[str]) -> tuple[DataFrame, dict[str, str]]:
    """One row per table with the value of every metadata chain, and the chains' columns by the names they are to get.

    A chain starts from the cell named by ``from``, or from the last one that fits
    the pattern ``matching`` (by the cells' ``position``), or is an ``expression``.
    """
    value = F.col("value")
    sources = []
    for chain in chains:
        if "matching" in chain:
            fitting = F.when(value.rlike(chain["matching"]), F.struct("position", "value"))
            sources.append(F.max(fitting)["value"].alias(chain["id"]))
        elif "from" in chain:
            sources.append(F.first(F.when(F.col("meta_id") == chain["from"], value), ignorenulls=True).alias(chain["id"]))
    wide = cells.groupBy(*keys).agg(*(sources or [F.count("*").alias("_cells")]))
    columns, done = {}, {}
    for chain in chains:
        own, known = chain["id"], {**done, "x": chain["id"]}
        added = {}
        if "expression" in chain:
            wide = wide.withColumn(own, derive_value(chain["expression"], done))
        for number, step in enumerate(chain.get("steps", [])):
            name, args = step.get("function", "skip"), _args(step)
            if name == "skip":
                added = None
                break
            source = known[args.pop("value", "$x")[1:]]
            if name == "add_column":
                added[args["column_name"]] = source
                continue
            result = f"{own}:{number}"
            found = derive_value(args["expression"], known) if name == "evaluate_expression" else META_STEPS[name](F.col(f"`{source}`"), **args)
            wide = wide.withColumn(result, found)
            known[step.get("function_output", "x")] = result
        done[own] = known["x"]
        if added is not None:
            columns |= added or {own: known["x"]}
    return wide, columns


def apply_recipe(table: DataFrame, recipe: dict, metadata: DataFrame | None = None,
                 keys: Sequence[str] = TABLE_KEYS, frames: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run a recipe over a table whose rows carry ``keys``.

    A step takes the last unnamed result, or the frame that its setting ``df`` names,
    and its own result replaces the former or is kept under the name ``function_output``.
    Any setting can be a ``$name``: an earlier result, one of ``frames``, or one of the
    recipe's ``variables``. The last step's result is returned.

    ``metadata`` holds (keys…, meta_id, value) cells; each metadata chain reads one
    cell and applies its steps, which can name their results too, and becomes a column
    joined on ``keys``, named by the chain's id or by ``add_column`` steps. A ``skip`` step
    ends a chain, and its cell gives no column. The columns are joined before the
    table steps, or by the step ``add_metadata_values``, which can name those it
    wants. The whole recipe is checked before any data is read: see check_recipe.
    """
    check_recipe(recipe, list(frames or {}))
    known = {"x": table, **(frames or {}), **recipe.get("variables", {})}
    steps, chains = recipe.get("steps", []), recipe.get("metadata", [])
    if chains:
        if metadata is None:
            raise ValueError("the recipe has metadata chains but no metadata cells were given")
        wide, columns = metadata_values(metadata, chains, keys)
        values = wide.select(*keys, *[F.col(f"`{source}`").alias(name) for name, source in columns.items()])
        if all(step.get("function") != "add_metadata_values" for step in steps):
            known["x"] = table.join(values, list(keys), "left")
    output = "x"
    for step in steps:
        name, args = step.get("function", "skip"), {k: known[_references(v)[0]] if _references(v) else v for k, v in _args(step).items()}
        if name == "skip":
            continue
        output, df = step.get("function_output", "x"), args.pop("df", known["x"])
        if name == "add_metadata_values":
            wanted = args.get("metadata_columns", "all")
            known[output] = df.join(values if wanted == "all" else values.select(*keys, *wanted), list(keys), "left")
        elif name == "evaluate_expression":
            known[output] = df.sparkSession.range(1).select(F.expr(_with_variables(args["expression"], known))).first()[0]
        elif name == "query_frames":
            known[output] = df.sparkSession.sql(args["sql"], **{x: known[x] for x in _frames_in(args["sql"])})
        elif name == "derive_column":
            known[output] = df.withColumn(args["column_name"], F.expr(_with_variables(args["expression"], known)))
        else:
            known[output] = TABLE_STEPS[name](df, **args)
    return known[output]


def _with_variables(expression: str, known: Mapping[str, object]) -> str:
    """The expression with the value of each ``$name`` written out."""

    def literal(match: re.Match) -> str:
        value = known[match[1]]
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" if isinstance(value, str) else str(value)

    return VARIABLE.sub(literal, expression)

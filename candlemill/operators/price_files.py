"""Price file parsing: each file is parsed using its own header, within the task that holds its text.

File-level properties, such as the date range or the presence of an invalid cell, are computed on arrays before the
rows are exploded. This propagates them to every row without a join or shuffle, however many distinct headers exist.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from candlemill.functions import cells
from candlemill.functions.csv_lines import csv_line, quoted_if_needed
from candlemill.functions.sql import with_columns, with_columns_evaluated_once
from candlemill.layout import VALUE_COLUMNS, to_ddl

# Columns holding a converted file's typed rows: a struct of file-level values and an array of per-row records.
CONTENT_COLUMNS = ("shared", "records")

_DATE_CELL = "get(cells, date_at)"

# Expressions over the output of locate_columns: each row's date, and whether any populated date cell fails to parse.
FILE_DATES = f"transform(rows, cells -> {cells.as_date(_DATE_CELL)})"
HAS_BAD_DATE = f"exists(rows, cells -> {cells.as_date(_DATE_CELL)} IS NULL AND {cells.has_value(_DATE_CELL)}) IS TRUE"


def split_files(files: DataFrame) -> DataFrame:
    """Replace ``file_text`` with ``header_line``, the ``header`` names, the data ``lines`` and their count.

    Files read from a table rather than a directory have no ``read_error`` column, so a null one is added.
    """
    if "read_error" not in files.columns:
        files = with_columns(files, read_error="string(NULL)")
    with_lines = with_columns_evaluated_once(
        files, all_lines=cells.split_lines("file_text")
    ).drop("file_text")
    return with_columns(
        with_lines,
        header_line="get(all_lines, 0)",
        header=f"coalesce({cells.split_csv_line('get(all_lines, 0)')}, array())",
        first_row=cells.split_csv_line("get(all_lines, 1)"),
        lines="slice(all_lines, 2, size(all_lines))",
        data_rows="bigint(greatest(size(all_lines) - 1, 0))",
    ).drop("all_lines")


def locate_columns(
    files: DataFrame, column_names: Iterable[str], **custom_index_exprs: str
) -> DataFrame:
    """Add each column's header index as ``<name>_at`` and split the lines into ``rows`` of cells.

    Matching is case-insensitive and treats underscores as spaces. Keyword arguments supply custom index expressions.
    """
    normalized = with_columns(
        files,
        header_keys=f"transform(header, name -> {cells.normalize_header('name')})",
    )
    index_exprs = {
        f"{name}_at": cells.column_index("header_keys", f"'{name}'")
        for name in column_names
    }
    indexed = with_columns_evaluated_once(
        normalized, **index_exprs, **custom_index_exprs
    )
    return with_columns(
        indexed, rows=f"transform(lines, line -> {cells.split_csv_line('line')})"
    )


def typed_cells(types: Mapping[str, str], row_expr: str = "cells") -> dict[str, str]:
    """Map each located column to an expression that parses its cell in ``row_expr`` as the given type."""
    return {
        name: cells.CELL_PARSERS[dtype](f"get({row_expr}, {name}_at)")
        for name, dtype in types.items()
    }


def explode_data_rows(
    files: DataFrame, condition: str, keep_empty: bool = False
) -> DataFrame:
    """Explode files matching ``condition`` into data rows, each with its ``cells`` and a 1-based ``row_no``.

    The condition is applied inside the generator because a filter would make Spark split each file twice. With
    ``keep_empty``, a file with no matching rows produces a single row of nulls.
    """
    explode_func = "posexplode_outer" if keep_empty else "posexplode"
    exploded = files.selectExpr(
        "*", f"{explode_func}(IF({condition}, rows, NULL)) AS (row_index, cells)"
    )
    return with_columns(exploded, row_no="bigint(row_index + 1)")


def explode_content(
    converted: DataFrame, key_col: str, column_names: Iterable[str]
) -> DataFrame:
    """Explode the ``CONTENT_COLUMNS`` of converted files into rows, with ``key_col`` first. ``row_no`` is 1-based."""
    rows = converted.selectExpr(
        key_col, "shared", "posexplode(records) AS (row_index, record)"
    )
    return rows.selectExpr(
        key_col, "row_index + 1L AS row_no", "shared.*", "record.*"
    ).select(key_col, *column_names)


@dataclass(frozen=True)
class TargetLayout:
    """Target schema for converting files that have been through ``locate_columns`` and have status ``ok``.

    Attributes:
        types: Column types in order, date first. Columns not in ``per_file`` are read from the cell at ``<name>_at``.
        per_file: File-level columns that are copied to every row.
        defaults: Maps string columns to the file-level column used when a cell is null.
        headers: Header name for each column. If set, output files also omit columns missing from their input.
    """

    types: Mapping[str, str]
    per_file: Collection[str]
    defaults: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, str] | None = None

    def rows(self, files: DataFrame) -> DataFrame:
        """Return the converted rows, with ``file_name`` as the first column.

        Metadata columns, if any, are parsed in a separate step from the bar columns. With twenty columns in one
        step, codegen would produce a method too large for the JVM to compile.
        """
        value_exprs = {
            name: self._value(name) for name in self.types if name not in self.per_file
        }
        metadata_exprs = {
            name: value_exprs.pop(name)
            for name in list(value_exprs)
            if name not in ("date", *VALUE_COLUMNS)
        }
        rows = explode_data_rows(files, "status = 'ok'")
        typed = (
            with_columns_evaluated_once(
                with_columns_evaluated_once(rows, **metadata_exprs), **value_exprs
            )
            if metadata_exprs
            else with_columns(rows, **value_exprs)
        )
        return typed.select("file_name", *self.types)

    def convert(self, files: DataFrame) -> DataFrame:
        """Add each file's converted rows as ``CONTENT_COLUMNS`` and as CSV ``output_text``, parsing each cell once.

        The CSV is sorted by date descending, and ``row_order`` holds the input row number of each line. Failed
        files have no rows or text.
        """
        row_types = {
            name: dtype
            for name, dtype in self.types.items()
            if name not in self.per_file
        }
        struct_fields = ", ".join(
            f"'{name}', {self._readable(name)}" for name in row_types
        )
        formatted = with_columns_evaluated_once(
            files,
            **{
                f"{name}_text": csv_line([(name, self.types[name])])
                for name in self.per_file
            },
            readable=f"IF(status = 'ok', transform(rows, cells -> named_struct({struct_fields})), NULL)",
        )
        line_expr = self._joined({name: self._text(name) for name in self.types})
        header_expr = self._joined(
            {name: f"'{(self.headers or {}).get(name, name)}'" for name in self.types}
        )
        sort_struct = "struct(IF(date_at < 0, '', substring_index(line, ',', 1)), -index AS rank, line AS line)"
        sortable_lines = f"transform(transform(readable, record -> {line_expr}), (line, index) -> {sort_struct})"
        return with_columns(
            with_columns(
                formatted,
                ordered=f"IF(status = 'ok', sort_array({sortable_lines}, false), NULL)",
            ),
            output_text=rf"concat({header_expr}, '\n', array_join(ordered.line, '\n'), '\n')",
            row_order="transform(ordered.rank, rank -> 1L - rank)",
            shared=f"struct({', '.join(self.per_file)})",
            records=f"cast(readable AS array<struct<{to_ddl(row_types)}>>)",
        )

    def _joined(self, text_exprs: Mapping[str, str]) -> str:
        optional_cols = self.types.keys() - self.per_file if self.headers else ()
        field_exprs = (
            f"IF({name}_at < 0, NULL, {expr})" if name in optional_cols else expr
            for name, expr in text_exprs.items()
        )
        return f"concat_ws(',', {', '.join(field_exprs)})"

    def _value(self, name: str) -> str:
        value = cells.CELL_PARSERS[self.types[name]](f"get(cells, {name}_at)")
        return (
            f"coalesce({value}, {self.defaults[name]})"
            if name in self.defaults
            else value
        )

    def _readable(self, name: str) -> str:
        """Build an expression for a cell as castable text, or null. Raw text is reused where possible for speed.

        The ``date`` column is not revalidated because the file status already guarantees that its values parse.
        """
        cell = f"get(cells, {name}_at)"
        dtype = self.types[name]
        if dtype == "date":
            is_valid_date = (
                cells.has_value(cell)
                if name == "date"
                else f"{cells.as_date(cell)} IS NOT NULL"
            )
            return f"IF({is_valid_date}, substring({cell}, 1, 10), NULL)"
        return (
            cells.as_number_text(cell)
            if dtype == "double"
            else f"string({self._value(name)})"
        )

    def _text(self, name: str) -> str:
        if name in self.per_file:
            return f"coalesce({name}_text, '')"
        cell = f"record.{name}"
        return f"coalesce({quoted_if_needed(cell) if self.types[name] == 'string' else cell}, '')"

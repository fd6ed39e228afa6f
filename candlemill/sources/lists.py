"""Reader for symbol lists stored as per-file headers and one large table of lines."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from candlemill.functions import cells
from candlemill.functions.sql import with_columns, with_columns_evaluated_once

IS_LIST_FILE = "(endswith(file_path, '.csv') OR endswith(file_path, '.txt'))"


def _split(line: str) -> str:
    return f"IF(endswith(file_path, '.txt'), {cells.split_tsv_line(line)}, {cells.split_csv_line(line)})"


@dataclass(frozen=True)
class SymbolLists:
    """Symbol lists backed by ``files`` (file_id, file_path, header_line) and ``lines`` (line_id, file_id, line_text).

    Lines are parsed without grouping by file, so even a large list keeps the parallelism of the lines table. If
    ``NA`` is a valid ticker, restrict ``null_markers`` to the empty string.
    """

    files: DataFrame
    lines: DataFrame
    null_markers: Sequence[str] = cells.NULL_MARKERS

    def headers(self) -> DataFrame:
        """Return one row per file, with its column names in the ``header`` array."""
        line = cells.strip_carriage_return(cells.strip_bom("header_line"))
        header = f"IF(line = '', array(), {_split('line')})"
        return with_columns_evaluated_once(
            with_columns(self.files, line=line), header=header
        ).select("file_id", "file_path", "header")

    def read(self, headers_df: DataFrame, **names: str) -> DataFrame:
        """Read the data rows of the selected lists, extracting the requested columns.

        ``headers_df`` contains the selected rows of ``headers``; any extra columns are passed through. Each keyword
        maps an output column to a SQL expression over ``headers_df`` that gives the source column name. Missing
        columns, short rows and null markers produce null.
        """
        column_indexes_df = with_columns(
            headers_df,
            **{
                f"{column}_at": cells.column_index("header", name)
                for column, name in names.items()
            },
        )
        lines_df = with_columns(
            self.lines, line_text=cells.strip_carriage_return("line_text")
        ).filter("line_text != ''")
        parsed_df = with_columns(
            lines_df.join(column_indexes_df.drop("header"), "file_id"),
            cells=_split("line_text"),
        )
        column_exprs = {
            column: cells.as_text(f"get(cells, {column}_at)", self.null_markers)
            for column in names
        }
        return with_columns_evaluated_once(parsed_df, **column_exprs).drop(
            "line_text", "cells", *[f"{column}_at" for column in names]
        )

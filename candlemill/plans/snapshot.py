"""Constants describing the data snapshot used by the predefined queries."""

from datetime import date

from candlemill.stamp import LineageMetadata

AS_OF = date(2025, 6, 1)
STAMP = LineageMetadata.on(AS_OF)

# Locations of the exchange lists and stock files at snapshot time. Paths in the snapshot use these prefixes.
RAW_LIST_FOLDER = "data/symbol_lists/raw_symbol_lists"
STOCK_TREE = "output"

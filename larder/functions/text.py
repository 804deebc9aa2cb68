"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character (tab, no-break space, ideographic
# space and the rest), by the same rule Python's str.strip() uses.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def strip_space(col: Column) -> Column:
    """Remove Unicode white space at both ends; inner white space is kept."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def clean_text(col: Column) -> Column:
    """Strip and lower-case a name. Null stays null; all-blank becomes ''."""
    return F.lower(strip_space(col))


def normalize_column_name(name: str) -> str:
    """A header's words in snake case, without dots or byte-order mark: ``' Qty. Sold '`` becomes ``'qty_sold'``."""
    return "_".join(name.lower().replace(".", "").replace("\ufeff", "").split())

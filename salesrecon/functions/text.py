"""Text helpers: white-space stripping, cell access and spreadsheet-safe export."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes: the white-space code points of Unicode's
# Basic Multilingual Plane (tab, line breaks, separators 0x1c-0x1f, space, NEL, no-break
# space and the Unicode space separators); there are none above it.
WHITE_SPACE = "".join(chr(i) for i in range(0x10000) if chr(i).isspace())


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces, case and accents stay.

    A character-set trim, not a regular expression, so it stays cheap on long cells.
    """
    return F.btrim(c, F.lit(WHITE_SPACE))


def blank_to_null(c: Column) -> Column:
    """Empty text becomes NULL."""
    return F.nullif(c, F.lit(""))


def cell(cells: Column, position: int) -> Column:
    """Cell at a 1-based spreadsheet column, NULL when the row is shorter."""
    return F.get(cells, position - 1)


def kind(kinds: Column, position: int) -> Column:
    """Kind character of the cell at a 1-based column: s text, n number, d date, - empty."""
    return F.when(F.length(kinds) >= position, F.substring(kinds, position, 1))


def formula_safe(c: Column) -> Column:
    """Prefix a quote to text starting with '=' so a spreadsheet keeps it as text."""
    return F.when(c.startswith("="), F.concat(F.lit("'"), c)).otherwise(c)

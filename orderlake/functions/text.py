"""String expressions for cleaning and auditing stored text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space under Unicode rules (blanks, tabs, newlines, no-break spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """The text without leading and trailing white space; NULL stays NULL."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_token(c) -> Column:
    """Stripped and upper-cased text, to compare stage names or codes across spellings."""
    return F.upper(strip_whitespace(c))


def bounded_string(c, length: int) -> Column:
    """The first ``length`` characters, as a bounded ``VARCHAR(length)`` cast keeps them."""
    return F.substring(_col(c), 1, length)


def is_clean_code(c, length: int = 3) -> Column:
    """True when the value is exactly ``length`` letters A-Z; NULL for NULL."""
    return (F.length(_col(c)) == F.lit(length)) & _col(c).rlike(f"^[A-Z]{{{length}}}$")

"""Parse the order-descriptor CSV seed from its raw lines, quarantining lines that do not parse.

The file arrives as one row per line (``line_no``, ``line``). Parsing runs as column
expressions on every line in parallel; no line passes through the driver.

Rules: line 1 is the header and yields no row. A trailing carriage return is dropped and empty
lines are skipped. A line splits at commas; each field loses surrounding blanks, then one pair
of surrounding double quotes. A line is valid with exactly two fields: the first empty or a
decimal integer that fits 64 bits, the second empty or a ``yyyy-MM-dd`` date. Empty fields
become NULL. Every other non-empty line goes to the quarantine with its number and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANKS = r"^[ \t]+|[ \t]+$"
_INTEGER = r"^[+-]?[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _unquote(field: Column) -> Column:
    stripped = F.regexp_replace(field, _BLANKS, "")
    quoted = (F.length(stripped) >= 2) & stripped.startswith('"') & stripped.endswith('"')
    return F.when(quoted, stripped.substr(F.lit(2), F.length(stripped) - 2)).otherwise(stripped)


def parse_descriptor_lines(lines: DataFrame, header_lines: int = 1) -> tuple[DataFrame, DataFrame]:
    """(parsed rows ``line_no, order_id, p_creation_month``, quarantine ``line_no, line``)."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    fields = F.split(text, ",", -1)
    first = _unquote(F.try_element_at(fields, F.lit(1)))
    second = _unquote(F.try_element_at(fields, F.lit(2)))
    order_id = F.when(first == "", F.lit(None)).otherwise(first.try_cast("bigint"))
    month = F.when(second == "", F.lit(None)).otherwise(F.try_to_date(second, "yyyy-MM-dd"))
    valid = (
        (F.size(fields) == 2)
        & ((first == "") | (first.rlike(_INTEGER) & order_id.isNotNull()))
        & ((second == "") | (second.rlike(_DATE) & month.isNotNull()))
    )
    body = lines.where((F.col("line_no") > header_lines) & (text != "")).select(
        "line_no", "line", valid.alias("_valid"), order_id.alias("order_id"), month.alias("p_creation_month")
    )
    parsed = body.where("_valid").select(
        F.col("line_no").cast("bigint"), F.col("order_id").cast("bigint"), F.col("p_creation_month").cast("date")
    )
    quarantine = body.where(~F.col("_valid")).select("line_no", "line")
    return parsed, quarantine

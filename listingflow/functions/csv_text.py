"""Split CSV text into records and fields.

Raw snapshots need columns matched by name, record numbers and per-record field counts. Spark's CSV
reader supports none of these, so the text is split with regular expressions. Possessive quantifiers
keep matching linear and avoid stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?:\A\uFEFF)?+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def split_records(body: Column) -> Column:
    """Split a file into records, header first, dropping empty lines and the byte-order mark."""
    return F.array_remove(F.regexp_extract_all(body, F.lit(_RECORD), 1), "")


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)

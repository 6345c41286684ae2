r"""Lossless reader and writer for delimited text files with a header row.

Values are quoted as in RFC 4180. An empty field is null, and ``""`` is the empty string.

Quoted values may span lines, so these files are not splittable: each is read by one task. In the
*escaped* dialect used by database dumps, line feeds, carriage returns and backslashes are written
as ``\n``, ``\r`` and ``\\``. Each record is then a single line, which makes the file splittable.
"""

from __future__ import annotations

import csv
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cataloom.sources.schemas import TableSchema

MALFORMED_COLUMN = "malformed_record"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_ESCAPE_EXPR = (
    r"replace(replace(replace(`{0}`, '\\', '\\\\'), '\n', '\\n'), '\r', '\\r')"
)
# Split on escaped backslashes first, so every remaining backslash starts another escape sequence.
_UNESCAPE_EXPR = r"""IF(NOT contains(`{0}`, '\\'), `{0}`, array_join(transform(
    split(`{0}`, '\\\\\\\\'), part -> replace(replace(part, '\\n', '\n'), '\\r', '\r')), '\\'))"""


def write_delimited(
    df: DataFrame, output_dir: str, delimiter: str = ",", escaped: bool = False
) -> None:
    """Write ``df`` to a new directory as delimited UTF-8 files, each with a header."""
    if escaped:
        df = _transform_string_columns(df, _ESCAPE_EXPR)
    df.write.options(**_CSV_OPTIONS, sep=delimiter, lineSep="\n").csv(output_dir)


def read_delimited(
    spark: SparkSession,
    location: str | list[str],
    schema: TableSchema,
    escaped: bool = False,
    **options: str | bool,
) -> DataFrame:
    """Read delimited files with a header into the declared columns plus ``MALFORMED_COLUMN``.

    Header names are matched case-insensitively in any order, and extra columns are ignored.
    ``MALFORMED_COLUMN`` holds the raw text of a record with the wrong field count or an invalid
    number, and is null otherwise.

    The line ending (LF or CRLF) is detected from the header. ``options`` are passed to Spark's CSV
    reader: use ``sep`` for another delimiter, and ``multiLine=False`` if no value has a line break.
    The latter makes large files splittable and is the default when ``escaped`` is set.
    """
    # Set the line ending explicitly: auto-detection would also normalize line breaks inside values.
    first_row = spark.read.text(location, lineSep="\n").first()
    first_line = first_row.value if first_row else ""
    line_sep = "\r\n" if first_line.endswith("\r") else "\n"
    options = {
        **_CSV_OPTIONS,
        "sep": ",",
        "multiLine": not escaped,
        "lineSep": line_sep,
        **options,
    }
    header = next(csv.reader([first_line], delimiter=options["sep"]), [])
    schema.match_columns(header)
    fields = [
        f"`{name}` {schema.columns.get(name.lower(), 'string')}" for name in header
    ]
    # Spark reads any field equal to nullValue as null, even if quoted. The default is the empty
    # string, so use a random sentinel to preserve empty strings.
    df = (
        spark.read.schema(", ".join([*fields, f"{MALFORMED_COLUMN} string"]))
        .options(**options, enforceSchema=False, nullValue=uuid.uuid4().hex)
        .csv(location, columnNameOfCorruptRecord=MALFORMED_COLUMN)
    )
    df = TableSchema(
        schema.name, {**schema.columns, MALFORMED_COLUMN: "string"}
    ).conform(df)
    return _transform_string_columns(df, _UNESCAPE_EXPR) if escaped else df


def _transform_string_columns(df: DataFrame, expr_template: str) -> DataFrame:
    string_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name != MALFORMED_COLUMN
    ]
    return df.withColumns(
        {name: expr(expr_template.format(name)) for name in string_columns}
    )

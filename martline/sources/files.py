"""Text, number and CSV files.

Readers return DataFrames and writers take them; paths always come from the
caller. CSV values are read as text and typed afterwards by name (see
`martline.operators.schema.conform`), so a file whose columns come in another
order still binds correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martline.functions.numbers import INTEGER_TOKEN
from martline.functions.text import blank_to_null, trim_space
from martline.operators.schema import conform


def read_lines(spark: SparkSession, path: str, name: str = "sentence") -> DataFrame:
    """One row per line of the UTF-8 text files at `path`, text unchanged."""
    return spark.read.text(path).withColumnRenamed("value", name)


def _mode(replace: bool) -> str:
    # Replacing deletes what is at the path, so it happens only when the caller asks.
    return "overwrite" if replace else "errorifexists"


# Most rows `write_lines` funnels through one task for a single output file.
SINGLE_FILE_ROWS = 1_000_000


def write_lines(df: DataFrame, path: str, replace: bool = False, single_file: bool = False) -> None:
    """Write one line per value of `df`'s single column to the folder at `path`.

    With `replace`, the folder's previous content is removed first; otherwise
    the write fails if the folder exists. `single_file` writes one file
    through one task, so it is refused for more than SINGLE_FILE_ROWS rows.
    """
    if len(df.columns) != 1:
        raise ValueError("write_lines takes a DataFrame with one column")
    out = df.select(F.col(df.columns[0]).cast("string"))
    if single_file:
        if out.limit(SINGLE_FILE_ROWS + 1).count() > SINGLE_FILE_ROWS:
            raise ValueError("too many rows for a single output file")
        out = out.coalesce(1)
    out.write.mode(_mode(replace)).text(path)


def number_tokens(lines: DataFrame, c: str = "line", sep: str = ";") -> DataFrame:
    """Every token of a number file: (line, token, value), value NULL when the token is bad.

    A line holds one or more `sep`-separated tokens; each is trimmed of white
    space and empty ones are skipped. A valid token is an optional sign and
    ASCII digits that fit a signed 64-bit integer.
    """
    pieces = F.explode(F.split(F.col(c), _regex_literal(sep)))
    tok = lines.select(F.col(c).alias("line"), pieces.alias("_raw"))
    tok = tok.select("line", trim_space("_raw").alias("token")).where(F.col("token") != "")
    value = F.when(F.col("token").rlike(INTEGER_TOKEN), F.col("token").try_cast("bigint"))
    return tok.withColumn("value", value)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def read_numbers(spark: SparkSession, path: str, sep: str = ";",
                 rejects: str | None = None, replace: bool = False) -> DataFrame:
    """The valid 64-bit values of a number file, one row per token, duplicates kept.

    When `rejects` is given, every bad token is written there with its line
    (as JSON lines; `replace` as in `write_lines`). The tokens are
    checkpointed to the shared folder first, so the file is parsed only once
    for both outputs.
    """
    toks = number_tokens(read_lines(spark, path, "line"), "line", sep)
    if rejects is not None:
        from martline.session import materialize
        toks = materialize(toks)
        (toks.where(F.col("value").isNull()).select("line", "token")
         .write.mode(_mode(replace)).json(rejects))
    return toks.where(F.col("value").isNotNull()).select("value")


#: Options under which values come back from a file as they were written: white space at
#: their ends stays, and a quote inside a value is doubled, so backslashes mean nothing.
EXACT_CSV = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "quote": '"', "escape": '"'}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             sep: str = ",", glob: str | None = None, empty_as_null: bool = True,
             multi_line: bool = False) -> DataFrame:
    """CSV files with a header line. Values keep their characters exactly.

    Without a schema every column is text, named from the header. With a
    schema, columns bind to its fields by name ignoring case, are cast, and
    non-nullable fields are checked. Empty values read as NULL by default.
    With `multi_line`, quoted values may hold line breaks; each file is then
    read by one task, since it cannot be split.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("inferSchema", False)
    reader = reader.options(**EXACT_CSV).option("multiLine", multi_line)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.csv(path)
    if empty_as_null:
        df = df.select(*[blank_to_null(F.col(f"`{c}`")).alias(c) for c in df.columns])
    return conform(df, schema) if schema is not None else df


def write_csv(df: DataFrame, path: str, sep: str = ",", replace: bool = False) -> None:
    """Write CSV files with a header line to the folder at `path` (`replace` as in `write_lines`)."""
    df.write.mode(_mode(replace)).option("header", True).option("sep", sep).options(**EXACT_CSV).csv(path)

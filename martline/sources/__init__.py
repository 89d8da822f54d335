"""Sources and sinks: text, number and CSV files, catalog tables, JDBC databases."""

from martline.sources.catalog import (
    append_table, read_snapshot, read_sql, read_table, read_table_by_parameter, write_even_table,
    write_snapshot, write_table)
from martline.sources.files import (
    number_tokens, read_csv, read_lines, read_numbers, write_csv, write_lines)

__all__ = [
    "append_table", "number_tokens", "read_csv", "read_lines",
    "read_numbers", "read_snapshot", "read_sql", "read_table", "read_table_by_parameter",
    "write_csv", "write_even_table", "write_lines",
    "write_snapshot", "write_table",
]

"""Column -> Column helpers. All are built-in Spark expressions (no Python UDFs),
so they stay inside whole-stage code generation."""

from shelfwise.functions.codes import normalize_upc
from shelfwise.functions.dates import (
    exact_week,
    format_week_label,
    parse_report_timestamp,
    parse_week_label,
    quarantine_reason,
    report_date_text,
    shift_date,
    week_label_kind,
)
from shelfwise.functions.text import csv_field, csv_record, dump_escape, dump_line, dump_unescape

__all__ = [
    "csv_field", "csv_record", "dump_escape", "dump_line", "dump_unescape", "exact_week",
    "format_week_label", "normalize_upc", "parse_report_timestamp", "parse_week_label",
    "quarantine_reason", "report_date_text", "shift_date",
    "week_label_kind",
]

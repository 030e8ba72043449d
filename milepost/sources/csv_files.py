"""Read CSV files in place, resolving columns by header name and casting them to declared types.

Spark applies an explicit schema by position, but column order varies between exports. A first pass therefore scans
the files, without parsing fields, for headers and for lines that end inside quotes. The resulting file metadata is
joined to the lines, so a single scan handles any number of column orders. Only files with multiline records go
through the more expensive parser in ``records``.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.sql import literal, quoted
from milepost.functions.text import (
    split_csv_fields,
    ends_inside_quotes,
    is_malformed_number,
    cast_field,
    strip_bom,
)
from milepost.operators.skew import join_lookup
from milepost.settings import DEFAULTS, ReportSettings
from milepost.sources.discovery import FileTree
from milepost.sources.records import Records, parse_multiline_records
from milepost.sources.schemas import Layout
from milepost.workspace import materialize


class InputError(ValueError):
    """A required input file, table, column or scenario is missing, or an input is invalid."""


def raise_on_invalid_rows(invalid_rows: DataFrame, message: str) -> None:
    """Raise ``InputError`` if there are invalid rows, formatting ``message`` with the first row in sort order."""
    if first_row := invalid_rows.orderBy(*invalid_rows.columns).first():
        raise InputError(message.format(**first_row.asDict()))


class CsvFiles:
    """Reader for ``files`` in a tree, each with a ``path``, ``scenario``, ``file_name`` and readable ``location``.

    ``column_name_sql`` is a SQL expression that maps a header field, referenced as ``heading``, to a column name.
    """

    def __init__(
        self, tree: FileTree, files: DataFrame, column_name_sql: str = "heading"
    ):
        self._tree, self._heading = tree, column_name_sql
        self._lines = tree.lines(files).selectExpr(
            "path",
            "struct(split, place, 0 AS nth) AS position",
            f"{strip_bom('line')} AS record",
        )
        has_open_quote = ends_inside_quotes("record")
        is_header_candidate = "position.split = 0 AND trim(record) != ''"
        lines_by_path = self._lines.filter(
            f"{is_header_candidate} OR {has_open_quote}"
        ).groupBy("path")
        header = F.expr(
            f"min_by(record, position) FILTER (WHERE {is_header_candidate}) AS header"
        )
        # collect_set makes Spark use hash aggregation. With only the header aggregate, it would sort the lines.
        file_metadata = lines_by_path.agg(
            header,
            F.expr(
                f"size(collect_set(if({has_open_quote}, true, NULL))) > 0 AS spans_lines"
            ),
        )
        self._skimmed = materialize(
            files.join(file_metadata, "path", "left").fillna({"spans_lines": False}),
            "csv-headers",
        )
        flag_exprs = (
            f"bool_or({condition})"
            for condition in (
                "spans_lines",
                "NOT spans_lines",
                ends_inside_quotes("header"),
            )
        )
        self._spanning, self._plain, self._open_header = self._skimmed.selectExpr(
            *flag_exprs
        ).first()

    @cached_property
    def described(self) -> DataFrame:
        """Per-file metadata: ``header``, ``columns``, and flags for multiline records and ``unclosed`` quotes."""
        files = self._skimmed.withColumn("unclosed", F.lit(False))
        if self._spanning:
            unclosed = self._records.unclosed.withColumn("unclosed", F.lit(True))
            files = self._skimmed.join(unclosed, "path", "left").fillna(
                {"unclosed": False}
            )
        if self._open_header:
            records_by_path = self._records.rows.filter("trim(record) != ''").groupBy(
                "path"
            )
            full_headers = materialize(
                records_by_path.agg(F.min_by("record", "position").alias("whole")),
                "csv-headers",
            )
            files = (
                files.join(full_headers, "path", "left")
                .withColumn("header", F.coalesce("whole", "header"))
                .drop("whole")
            )
        columns_sql = f"coalesce(transform({split_csv_fields('header')}, heading -> {self._heading}), array())"
        return files.selectExpr("*", f"{columns_sql} AS columns")

    def read(self, layout: Layout, settings: ReportSettings = DEFAULTS) -> DataFrame:
        """Read the layout's columns, plus ``scenario``, ``file_name`` and ``position``, a sort key for source order.

        Fails fast, naming the file, if one lacks a required column or ends inside quotes. Blank lines and repeated
        headers are skipped. Absent trailing fields, missing-value markers and malformed numbers become null.
        """
        self._check(layout, settings)
        positions_sql = ", ".join(
            f"int(array_position(columns, {literal(name)})) - 1"
            for name in layout.types
        )
        file_metadata = self.described.selectExpr(
            "*", f"array({positions_sql}) AS positions"
        )

        def get_data_records(records: DataFrame, file_filter: str) -> DataFrame:
            files = file_metadata.filter(file_filter).select(
                "path", "scenario", "file_name", "header", "positions"
            )
            return join_lookup(records, files, ["path"]).filter(
                "trim(record) != '' AND record != header"
            )

        records = (
            get_data_records(self._lines, "NOT spans_lines") if self._plain else None
        )
        if self._spanning:
            multiline_records = get_data_records(self._records.rows, "spans_lines")
            records = (
                multiline_records
                if records is None
                else records.union(multiline_records)
            )
        column_exprs = (
            f"{_parse_column_sql(name, layout, settings.strict)} AS {quoted(name)}"
            for name in layout.types
        )
        # The generator blocks predicate pushdown. With a plain column, each pushed filter would split the record again.
        with_fields = records.selectExpr(
            "*", f"explode_outer(array({split_csv_fields('record')})) AS fields"
        )
        return with_fields.selectExpr(
            *column_exprs, "scenario", "file_name", "struct(path, position) AS position"
        )

    @cached_property
    def _records(self) -> Records:
        files = self._skimmed.filter("spans_lines")
        return parse_multiline_records(self._tree.lines(files, "\n"), files)

    def _check(self, layout: Layout, settings: ReportSettings) -> None:
        if self._spanning and not settings.quoted_line_breaks:
            message = "A line ends inside quotes in {location}; if it goes on in the next, set quoted_line_breaks"
            raise_on_invalid_rows(
                self._skimmed.filter("spans_lines").select("location"), message
            )
        if self._spanning:
            raise_on_invalid_rows(
                self.described.filter("unclosed").select("location"),
                "{location} ends inside quotes",
            )
        missing_columns = F.array_join(
            F.array_except(F.lit(layout.required), "columns"), ", "
        ).alias("absent")
        invalid_files = self.described.select("location", missing_columns).filter(
            "absent != ''"
        )
        raise_on_invalid_rows(
            invalid_files, "{location} lacks the required columns {absent}"
        )


def _parse_column_sql(name: str, layout: Layout, strict: bool) -> str:
    field_sql = f"get(fields, positions[{list(layout.types).index(name)}])"
    value_sql = cast_field(field_sql, layout.types[name])
    if not (strict and name in layout.numeric):
        return value_sql
    message_sql = f"format_string('Unreadable number %s in column %s of %s', {field_sql}, {literal(name)}, path)"
    return (
        f"if({is_malformed_number(field_sql)}, raise_error({message_sql}), {value_sql})"
    )

"""Raw CSV files held in a table, one row per delivery, for scenarios too many to read folder by folder.

Every file brings its own header, so columns are bound by name inside the plan, with native expressions.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.hourly import (
    hourly_columns,
    hourly_array,
    zero_if_missing,
    sum_over_hours,
)
from milepost.functions.sql import inline_rows, literal, is_in_sql
from milepost.functions.text import (
    split_csv_fields,
    split_csv_records,
    ends_inside_quotes,
    is_malformed_number,
    cast_field,
)
from milepost.operators.links import LINK_KEY, PROFILE_KEY
from milepost.operators.report import union_by_name
from milepost.operators.skew import join_lookup
from milepost.settings import DEFAULTS, ReportSettings
from milepost.sources import schemas
from milepost.sources.schemas import Layout
from milepost.workspace import materialize, new_checkpoint_path

FILE_KEY = ["scenario", "file_name"]

# Of several deliveries of a file, the one that is greatest in these columns counts.
RECENCY_COLUMNS = ["received_at", "file_id"]

_LINES_PER_CHUNK = 1000

# A quoted field that never closes runs to the end of the file, so it lies in the last record.
_HAS_UNCLOSED_QUOTE = ends_inside_quotes("try_element_at(lines, -1)")


def get_latest_files(
    deliveries: DataFrame, quoted_line_breaks: bool = False
) -> DataFrame:
    """The latest delivery of each file with its records in ``lines``, and the first of them as its ``header``.

    The replaced deliveries are found without reading any content. As long as their ids are few enough to broadcast,
    no content is shuffled to leave them out.
    """
    latest = deliveries.groupBy(*FILE_KEY).agg(
        F.max_by("file_id", F.struct(*RECENCY_COLUMNS)).alias("file_id")
    )
    replaced = deliveries.join(latest, "file_id", "left_anti").selectExpr(
        "file_id", "true AS replaced"
    )
    return (
        join_lookup(deliveries, materialize(replaced, "replaced-files"), ["file_id"])
        .filter("replaced IS NULL")
        .selectExpr(
            *FILE_KEY, f"{split_csv_records('content', quoted_line_breaks)} AS lines"
        )
        .selectExpr("*", f"{split_csv_fields('get(lines, 0)')} AS header")
    )


def filter_by_file_name(files: DataFrame, *names: str) -> DataFrame:
    return files.filter(F.col("file_name").isin(*names))


def materialize_by_file_name(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Store split files with a partition for each of the ``names``, so that each later step reads only its own.

    Of any other file only the scenario is kept, with a null name.
    """
    wanted = F.col("file_name").isin(*names)
    kept = {
        column: F.when(wanted, F.col(column))
        for column in ("lines", "header", "file_name")
    }
    rows = files.withColumns(kept)
    path = new_checkpoint_path(files.sparkSession, "split-files")
    rows.write.parquet(path, partitionBy="file_name")
    return files.sparkSession.read.schema(rows.schema).parquet(path)


def parse_files(files: DataFrame, layout: Layout) -> DataFrame:
    """One typed row per data record, with ``scenario``, ``file_name`` and ``row_no`` from 1.

    A column that a file lacks, a short line and an unreadable number all give null. Files are cut into
    chunks of lines and dealt out anew, so that one very long file is parsed by many tasks.
    """
    positions = ", ".join(
        f"int(array_position(header, {literal(name)})) - 1" for name in layout.types
    )
    chunks = (
        files.selectExpr(*FILE_KEY, "lines", f"array({positions}) AS positions")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(lines) - 1, 1), {_LINES_PER_CHUNK})) AS first_row",
        )
        .selectExpr(
            *FILE_KEY,
            "positions",
            "first_row",
            f"slice(lines, first_row + 1, {_LINES_PER_CHUNK}) AS lines",
        )
        .repartition(*FILE_KEY, "first_row")
    )
    records = (
        chunks.selectExpr("*", "posexplode_outer(lines) AS (offset, line)")
        .filter("line IS NOT NULL")
        .selectExpr(
            *FILE_KEY,
            "bigint(first_row + offset) AS row_no",
            "positions",
            f"{split_csv_fields('line')} AS fields",
        )
    )
    return _cast_fields(records, layout)


def _cast_fields(records: DataFrame, layout: Layout) -> DataFrame:
    """The layout's columns, from a record's ``fields`` and the ``positions`` at which its file has them.

    One loop per type converts the fields, as two dozen conversions in a row are more than the JVM will compile.
    """
    picked, columns = defaultdict(list), []
    for position, (name, kind) in enumerate(layout.types.items()):
        columns.append(f"get({kind}s, {len(picked[kind])}) AS `{name}`")
        picked[kind].append(f"get(fields, positions[{position}])")
    converted = (
        f"transform(array({', '.join(fields)}), field -> {cast_field('field', kind)}) AS {kind}s"
        for kind, fields in picked.items()
    )
    return records.selectExpr(*FILE_KEY, "row_no", *converted).selectExpr(
        *FILE_KEY, "row_no", *columns
    )


def parse_links(files: DataFrame) -> DataFrame:
    layout = schemas.link_layout()
    return parse_files(filter_by_file_name(files, schemas.LINK_FILE), layout).drop(
        "file_name", *layout.optional
    )


def parse_trips(files: DataFrame) -> DataFrame:
    return parse_files(
        filter_by_file_name(files, schemas.TRIP_FILE), schemas.trip_layout()
    ).drop("file_name")


def parse_population(files: DataFrame) -> DataFrame:
    """Persons and households in one table, told apart by ``kind``, each with nulls in the other's columns."""
    layout = schemas.person_layout().plus(**schemas.household_layout().types)
    own_columns = {
        "person": ("student_status", "labour_force_status"),
        "household": ("household_id", "income_band"),
    }
    return (
        parse_files(
            filter_by_file_name(files, schemas.PERSON_FILE, schemas.HOUSEHOLD_FILE),
            layout,
        )
        .withColumn(
            "kind",
            F.when(F.col("file_name") == schemas.PERSON_FILE, "person").otherwise(
                "household"
            ),
        )
        .selectExpr(
            "scenario",
            "kind",
            "row_no",
            "regional_council_simplified AS regional_council",
            "sa2",
            *(
                f"if(kind = '{kind}', {name}, NULL) AS {name}"
                for kind, names in own_columns.items()
                for name in names
            ),
        )
    )


def parse_matrices(
    files: DataFrame, names: Sequence[str], layout: Layout = schemas.profile_layout()
) -> DataFrame:
    """The records of hourly matrices with their ``measure`` and ``mode``, the hours still in columns 0 to 23."""
    return (
        parse_files(filter_by_file_name(files, *names), layout)
        .withColumn(
            "measure", F.regexp_extract("file_name", schemas.PROFILE_FILE_PATTERN, 1)
        )
        .withColumn(
            "mode", F.regexp_extract("file_name", schemas.PROFILE_FILE_PATTERN, 2)
        )
    )


def get_matrix_file_names(
    modes_by_measure: Mapping[str, Sequence[str]] | None = None,
) -> list[str]:
    """The files of the given hourly matrices, or of all that a model run can have."""
    chosen = modes_by_measure or dict.fromkeys(
        schemas.PROFILE_MEASURES, schemas.NETWORK_MODES
    )
    return [
        schemas.profile_file_name(measure, mode)
        for measure, modes in chosen.items()
        for mode in modes
    ]


def parse_hourly(files: DataFrame) -> DataFrame:
    """All hourly matrices in long form: a ``value`` per record and ``hour``."""
    matrices = parse_matrices(files, get_matrix_file_names())
    cells = F.posexplode(hourly_array("`{h}`")).alias("hour", "value")
    return matrices.select("scenario", "measure", "mode", "row_no", "link_id", cells)


def audit_folders(files: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Whether each file that a scenario needs is ``missing``, ``empty``, has a ``bad_header`` or is ``ok``."""
    needed = schemas.required_file_layouts(settings)
    expected = inline_rows(
        {
            "file_name": literal(name),
            "required": f"array({', '.join(map(literal, layout.required))})",
        }
        for name, layout in needed.items()
    )
    found = filter_by_file_name(files, *needed).selectExpr(
        *FILE_KEY, "header", "size(lines) AS records"
    )
    status = (
        F.when(F.isnull("records"), "missing")
        .when(F.col("records") == 0, "empty")
        .when(F.col("missing_columns") > 0, "bad_header")
        .otherwise("ok")
    )
    return (
        files.select("scenario")
        .distinct()
        .selectExpr("scenario", expected)
        .join(found, FILE_KEY, "left")
        .withColumn(
            "missing_columns", F.array_size(F.array_except("required", "header"))
        )
        .select(
            *FILE_KEY,
            status.alias("status"),
            "missing_columns",
            F.expr("nullif(records, 0) - 1L AS data_rows"),
        )
    )


def find_incomplete_folders(
    files: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """The needed files that keep a scenario from being reported, with the audit's ``status`` or ``unclosed_quote``."""
    unclosed = _find_unclosed_quotes(
        filter_by_file_name(files, *schemas.required_file_layouts(settings))
    ).select(*FILE_KEY, "reason")
    audited = audit_folders(files, settings).join(unclosed, FILE_KEY, "left")
    return audited.selectExpr(*FILE_KEY, "coalesce(reason, status) AS status").filter(
        "status != 'ok'"
    )


def find_malformed_fields(files: DataFrame) -> DataFrame:
    """Each unreadable number with its record, ``column_name`` and ``field_text``, and each quote that never closes."""
    links = schemas.link_layout()
    numeric_columns = {
        (schemas.LINK_FILE,): [
            name for name in links.numeric if name in links.required
        ],
        tuple(get_matrix_file_names()): schemas.profile_layout().numeric,
        (schemas.TRIP_FILE,): schemas.trip_layout().numeric,
        (schemas.PERSON_FILE, schemas.HOUSEHOLD_FILE): schemas.person_layout().numeric,
    }
    files_with = {
        column: names
        for names, columns in numeric_columns.items()
        for column in columns
    }
    files = filter_by_file_name(
        files, *(name for names in numeric_columns for name in names)
    )
    closed = files.withColumn(
        "lines",
        F.expr(f"if({_HAS_UNCLOSED_QUOTE}, slice(lines, 1, size(lines) - 1), lines)"),
    )
    fields = inline_rows(
        {
            "column_name": literal(column),
            "field_text": f"if({is_in_sql('file_name', names)}, `{column}`, NULL)",
        }
        for column, names in files_with.items()
    )
    unreadable = (
        parse_files(closed, Layout(dict.fromkeys(files_with, "string")))
        .selectExpr(*FILE_KEY, "row_no", fields, "'unreadable_number' AS reason")
        .filter(is_malformed_number("field_text"))
    )
    return union_by_name(unreadable, _find_unclosed_quotes(files))


def _find_unclosed_quotes(files: DataFrame) -> DataFrame:
    return files.filter(_HAS_UNCLOSED_QUOTE).selectExpr(
        *FILE_KEY, "size(lines) - 1L AS row_no", "'unclosed_quote' AS reason"
    )


def run_totals(files: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Whole-day private vehicle and passenger travel, trips and persons of every delivered scenario.

    Link tables and matrices are parsed in one pass, and meet in aggregates by link instead of in joins. Trip and
    person files are only counted. A missing file adds nothing.
    """
    private = tuple(settings.private_modes)
    transit = tuple(settings.transit_modes)
    names = [
        schemas.LINK_FILE,
        *get_matrix_file_names(
            {"volumes": private + transit, "times": private, "passengers": transit}
        ),
    ]
    is_link = f"file_name = {literal(schemas.LINK_FILE)}"
    travel = (
        parse_matrices(
            files, names, schemas.profile_layout().plus(id="string", length="double")
        )
        .withColumn("id", F.expr(f"if({is_link}, id, link_id)"))
        .groupBy(*PROFILE_KEY)
        .agg(
            F.expr(f"count_if({is_link}) AS link_rows"),
            F.expr(f"sum(if({is_link}, length, NULL)) AS metres"),
            F.expr("count_if(measure = 'volumes') AS volume_rows"),
            F.sum(
                F.when(F.col("measure") == "passengers", sum_over_hours("`{h}`"))
            ).alias("passengers"),
            *hourly_columns("sum(if(measure = 'volumes', `{h}`, NULL)) AS volume_{h}"),
            *hourly_columns("sum(if(measure = 'times', `{h}`, NULL)) AS seconds_{h}"),
        )
        .groupBy(*LINK_KEY)
        .agg(
            *(
                F.expr(f"sum(if(id IS NULL, NULL, {name})) AS {name}")
                for name in ("link_rows", "metres")
            ),
            F.sum(
                F.when(F.col("mode").isin(*private), sum_over_hours("volume_{h}"))
            ).alias("vehicles"),
            F.sum(sum_over_hours("volume_{h} * seconds_{h}")).alias("vehicle_seconds"),
            F.expr("sum(passengers * volume_rows) AS passengers"),
        )
        .select(
            "scenario",
            zero_if_missing("vehicles * metres / 1000").alias("vehicle_km"),
            zero_if_missing("vehicle_seconds * link_rows / 3600").alias(
                "vehicle_hours"
            ),
            zero_if_missing("passengers * metres / 1000").alias("passenger_km"),
        )
    )
    parts = union_by_name(
        travel,
        _count_records(files, trips=schemas.TRIP_FILE, persons=schemas.PERSON_FILE),
    )
    return parts.groupBy("scenario").agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in parts.columns[1:])
    )


def _count_records(files: DataFrame, **file_names: str) -> DataFrame:
    """Every file's scenario, and its number of data records in the column for its name. Other files are not split."""
    records = f"if({is_in_sql('file_name', file_names.values())}, greatest(size(lines) - 1, 0), 0)"
    own = (
        f"if(file_name = {literal(name)}, records, 0) AS {column}"
        for column, name in file_names.items()
    )
    return files.selectExpr(*FILE_KEY, f"{records} AS records").selectExpr(
        "scenario", *own
    )

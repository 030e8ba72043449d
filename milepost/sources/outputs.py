"""Read the output tables of a set of model runs from Parquet or CSV."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.sql import is_in_sql
from milepost.settings import COUNCIL_NAMES, DEFAULTS, HOURS, ReportSettings
from milepost.sources import schemas
from milepost.sources.csv_files import InputError
from milepost.sources.folders import ScenarioFolders, read_shared_csv
from milepost.sources.schemas import Layout
from milepost.sources.storage import StoragePath
from milepost.workspace import materialize

_SCENARIO_TABLES = (
    "link_table",
    "synthetic_households",
    "synthetic_persons",
    "joined_trips",
    *(f"link_{measure}" for measure in schemas.PROFILE_MEASURES),
)

# GIS tools export uppercase headers and store the geometry in a column named WKT.
_MAP_HEADER_EXPR = "if(heading = 'WKT', 'geometry', lower(heading))"


def require_scenarios(scenarios: Sequence[str], dfs: Iterable[DataFrame]) -> None:
    """Raise ``InputError`` unless every scenario appears in at least one table. Stops scanning once all are found."""
    missing = set(scenarios)
    for df in dfs:
        present_df = (
            df.filter(F.col("scenario").isin(*missing)).select("scenario").distinct()
        )
        if not (missing := missing - {row.scenario for row in present_df.collect()}):
            return
    raise InputError(f"No input has the scenarios {', '.join(sorted(missing))}")


class ModelOutputs:
    """Reader for the model outputs under ``root``, optionally filtered by scenario.

    A table is read from ``root/NAME.parquet``, which contains all scenarios, falling back to one folder of CSV
    files per scenario, ``root/SCENARIO/NAME.csv``. Either way it has a ``scenario`` column and the declared
    types. The maps and council names are shared by all scenarios and stored directly under ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        scenarios: Sequence[str] | None = None,
        settings: ReportSettings = DEFAULTS,
    ):
        self.spark = spark
        self.root = StoragePath(spark, root)
        self.scenarios = scenarios
        self.settings = settings
        self._folders = ScenarioFolders(self.root, scenarios)

    def links(self) -> DataFrame:
        return self._per_scenario(
            schemas.LINK_FILE, schemas.link_layout(self.settings.boundaries)
        )

    def volumes(self, modes: Sequence[str] | None = None) -> DataFrame:
        """Return vehicle counts per link and hour for the given modes (all by default)."""
        return self._profiles("volumes", modes)

    def times(self, modes: Sequence[str] | None = None) -> DataFrame:
        """Return travel times in seconds per link and hour."""
        return self._profiles("times", modes)

    def passengers(self, modes: Sequence[str] | None = None) -> DataFrame:
        """Return passenger counts per link and hour."""
        return self._profiles("passengers", modes)

    def trips(self) -> DataFrame:
        return self._per_scenario(
            schemas.TRIP_FILE, schemas.trip_layout(self.settings.boundaries)
        )

    def persons(self) -> DataFrame:
        return self._per_scenario(
            schemas.PERSON_FILE, schemas.person_layout(self.settings.boundaries)
        )

    def households(self) -> DataFrame:
        return self._per_scenario(
            schemas.HOUSEHOLD_FILE, schemas.household_layout(self.settings.boundaries)
        )

    def deliveries(self) -> DataFrame:
        """Return the unparsed files, one row per delivery."""
        return self._narrowed(self._table("scenario_files", schemas.DELIVERIES))

    def zone_areas(self) -> DataFrame:
        return self._shared("sa2_areas", schemas.ZONE_AREAS)

    def council_areas(self) -> DataFrame:
        return self._shared("council_areas", schemas.COUNCIL_AREAS)

    def zone_lookup(self) -> DataFrame:
        """Return zone codes and names from the zone map, without requiring a geometry column."""
        return self._shared("sa2_areas", schemas.ZONE_LOOKUP)

    def council_codes(self) -> DataFrame:
        """Return the council code-to-name lookup from the inputs, defaulting to New Zealand's councils."""
        if any(
            (self.root / f"council_codes.{extension}").exists()
            for extension in ("parquet", "csv")
        ):
            return self._shared("council_codes", schemas.COUNCIL_CODES)
        return self.spark.createDataFrame(
            list(COUNCIL_NAMES.items()), schemas.COUNCIL_CODES.ddl
        )

    def scenario_names(self) -> DataFrame:
        """Return one row per ``scenario`` that has links, trips, persons or households."""
        if not self._has_table("link_table"):
            return self._folders.scenarios()
        dfs = (self.links(), self.trips(), self.persons(), self.households())
        return reduce(DataFrame.union, (df.select("scenario") for df in dfs)).distinct()

    def require_scenarios(self) -> Self:
        """Raise if a requested scenario is in none of the tables, since a typo would produce an empty report.

        Scenario folders do not need this check, because reading one fails on the first missing file.
        """
        paths = [
            f"{self.root}/{name}.parquet"
            for name in _SCENARIO_TABLES
            if self._has_table(name)
        ]
        if paths and self.scenarios:
            require_scenarios(
                self.scenarios,
                (self.spark.read.schema("scenario string").parquet(p) for p in paths),
            )
        return self

    def _per_scenario(self, file_name: str, layout: Layout) -> DataFrame:
        name = file_name.removesuffix(".csv")
        if self._has_table(name):
            return self._narrowed(self._table(name, layout.plus(scenario="string")))
        return self._folders.read(name, [file_name], layout, self.settings).drop(
            "file_name"
        )

    def _profiles(self, measure: str, modes: Sequence[str] | None) -> DataFrame:
        name = f"link_{measure}"
        if self._has_table(name):
            df = self._narrowed(self._table(name, schemas.PROFILE_TABLE))
            return df if modes is None else df.filter(is_in_sql("mode", modes))
        file_names = (
            f"{measure}_"
            if modes is None
            else [schemas.profile_file_name(measure, mode) for mode in modes]
        )
        return (
            self._folders.read(
                name, file_names, schemas.profile_layout(), self.settings
            )
            .withColumn(
                "mode", F.regexp_extract("file_name", schemas.PROFILE_FILE_PATTERN, 2)
            )
            .drop("file_name")
            .withColumnsRenamed({str(hour): f"h{hour}" for hour in HOURS})
        )

    def _shared(self, name: str, layout: Layout) -> DataFrame:
        """Read a shared table from Parquet or a GIS CSV export. For CSV, ``ord`` defaults to the record order."""
        if self._has_table(name):
            return self._table(name, layout)
        df = read_shared_csv(
            self.root,
            f"{name}.csv",
            Layout(layout.types, ["ord"]),
            self.settings,
            _MAP_HEADER_EXPR,
        )
        if "ord" in layout.types:
            numbered_df = df.orderBy("position").withColumn(
                "ord", F.coalesce("ord", F.monotonically_increasing_id())
            )
            df = materialize(numbered_df, name)
        return df.select(*layout.types)

    def _has_table(self, name: str) -> bool:
        return (self.root / f"{name}.parquet").exists()

    def _table(self, name: str, layout: Layout) -> DataFrame:
        """Read a Parquet table, validating and casting the layout's columns. Other columns pass through."""
        path = f"{self.root}/{name}.parquet"
        if not self._has_table(name):
            raise InputError(f"Missing table: {path}")
        df = self.spark.read.parquet(path)
        actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
        if missing_cols := [
            column for column in layout.required if column.lower() not in actual_types
        ]:
            raise InputError(
                f"{path} lacks the required columns {', '.join(missing_cols)}"
            )
        casts = {
            column: (
                F.col(column) if column.lower() in actual_types else F.lit(None)
            ).cast(dtype)
            for column, dtype in layout.types.items()
            if actual_types.get(column.lower()) != dtype
        }
        return df.withColumns(casts) if casts else df

    def _narrowed(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.scenarios is None
            else df.filter(F.col("scenario").isin(list(self.scenarios)))
        )

"""Read source tables by name."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from turnout.functions.expressions import parse_column_types
from turnout.operators.cleaning import (
    clean_by_appointment,
    clean_mutations,
    copies_are_ordinary,
    cast_mutation_types,
)
from turnout.operators.skew import LogProfile, estimate_sort_partitions
from turnout.runtime import (
    collect_small,
    run_concurrently,
    materialize,
    materialize_as_parquet,
)
from turnout.sources.schemas import (
    MUTATIONS,
    OPTIONAL_COLUMNS,
    SCHEMAS,
    SchemaError,
    conform_to_schema,
    validate_schema,
)
from turnout.sources.scopes import KeyFilter, dedupe_static_log

Reader = Callable[[], DataFrame]


def read_parquet(
    spark: SparkSession, path: str, table: str, verify: bool = False
) -> DataFrame:
    """Read a source table from Parquet with its declared schema.

    If ``verify`` is set, validate the file schema against the declared one instead and keep any extra columns.
    """
    if not verify:
        return spark.read.schema(SCHEMAS[table]).parquet(path)
    df = spark.read.parquet(path)
    validate_schema(df, table)
    return df


def create_file_stream_reader(
    spark: SparkSession, max_files_per_trigger: int = 1_000
) -> DataStreamReader:
    """Create a file stream reader with a high ``maxFileAge``, since Spark skips files over a week old by default."""
    return spark.readStream.options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge="36500d"
    )


def read_query(spark: SparkSession, table: str, sql: str, schema: str) -> DataFrame:
    """Read a source table using a stored SQL query, which can reference its database schema as ``:schema``."""
    return conform_to_schema(spark.sql(sql, args={"schema": schema}), table)


def read_inline_rows(
    spark: SparkSession, table: str, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small source table from rows defined in a settings file. Missing columns are null."""
    schema = ", ".join(filter(None, [SCHEMAS[table], OPTIONAL_COLUMNS.get(table)]))
    unknown_columns = sorted(
        {name for row in rows for name in row} - set(parse_column_types(schema))
    )
    if unknown_columns:
        raise SchemaError(f"{table} has no column {', '.join(unknown_columns)}")
    parse_expr = f"from_json(:rows, 'array<struct<{schema}>>', map('mode', 'FAILFAST'))"
    return spark.sql(f"SELECT inline({parse_expr})", args={"rows": json.dumps(rows)})


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each opt-out file as one row, using the file path as the document ID."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.selectExpr("_metadata.file_path AS document_id", "value AS body")


class Extract(NamedTuple):
    """A materialized subset of the cleaned change log and its key skew profile."""

    mutations: DataFrame
    profile: LogProfile


class Sources:
    """The source tables for one run. Each is loaded lazily on first access and then reused."""

    def __init__(
        self,
        spark: SparkSession,
        readers: Mapping[str, Reader],
        mutable_tables: Collection[str] = (),
    ) -> None:
        self.spark = spark
        self._readers = dict(readers)
        self._changing = set(mutable_tables)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, verify: bool = False
    ) -> Sources:
        """Create sources that read each table from ``<folder>/<table>.parquet``."""
        paths = {table: f"{folder}/{table}.parquet" for table in SCHEMAS}
        return cls(
            spark,
            {
                table: partial(read_parquet, spark, path, table, verify)
                for table, path in paths.items()
            },
        )

    def replacing(
        self, readers: Mapping[str, Reader], mutable_tables: Collection[str] = ()
    ) -> Sources:
        """Return a copy with some readers overridden. ``mutable_tables`` may receive external writes during a run."""
        unknown_tables = sorted(set(readers) - set(SCHEMAS))
        if unknown_tables:
            raise ValueError(f"unknown source tables: {', '.join(unknown_tables)}")
        return Sources(
            self.spark,
            {**self._readers, **readers},
            self._changing.union(mutable_tables),
        )

    def __getitem__(self, table: str) -> DataFrame:
        """Load a table. Mutable tables are snapshotted so that all steps of the run see the same rows."""
        if table not in self._opened:
            df = self._readers[table]()
            self._opened[table] = (
                materialize_as_parquet(df) if table in self._changing else df
            )
        return self._opened[table]

    def scan(self, table: str) -> DataFrame:
        """Load a table without creating a snapshot, so selective reads can push filters down to the source."""
        return (
            self._readers[table]()
            if table in self._changing.difference(self._opened)
            else self[table]
        )

    @cached_property
    def clinics(self) -> DataFrame:
        """The clinic settings, size-checked and marked for broadcast because their join keys have low cardinality."""
        collect_small(self["clinic_settings"].select("clinic"), "clinics")
        return F.broadcast(self["clinic_settings"])

    @property
    def log(self) -> DataFrame:
        """The raw change log."""
        return self[MUTATIONS]

    @cached_property
    def profile(self) -> LogProfile:
        """The key skew profile of the change log."""
        return LogProfile.of(self.log)

    @cached_property
    def mutations(self) -> DataFrame:
        """The cleaned change log, partitioned by appointment when the data allows that optimization."""
        return (
            clean_by_appointment(self.log)
            if self._cleans_by_appointment
            else clean_mutations(self.log)
        )

    def extract(self, appointments: DataFrame) -> Extract:
        """Read and clean the mutations for the given ``appointment_id`` values without cleaning the full log.

        Duplicates of a mutation may reference different appointments, so all are read before deduplication.
        The extract may therefore include mutations from other appointments.
        """
        mutations = materialize_as_parquet(
            clean_mutations(self._all_copies(appointments, KeyFilter.pick))
        )
        return Extract(mutations, LogProfile.of(mutations))

    def rough_extract(self, appointments: DataFrame) -> Extract:
        """Like :meth:`extract` but with more false positives, for callers that apply an exact filter downstream.

        In exchange, only duplicated mutations are shuffled.
        """
        candidates = materialize_as_parquet(
            self._all_copies(appointments, KeyFilter.pick_roughly)
        )
        profile = LogProfile.of(candidates).spread_over(
            estimate_sort_partitions(candidates)
        )
        return Extract(cast_mutation_types(dedupe_static_log(candidates)), profile)

    def _all_copies(
        self,
        appointments: DataFrame,
        filter_fn: Callable[[KeyFilter, DataFrame], DataFrame],
    ) -> DataFrame:
        log = self.scan(MUTATIONS)
        matching_seqs = materialize(
            filter_fn(KeyFilter.touched_by(appointments, "appointment_id"), log).select(
                "seq"
            )
        )
        return filter_fn(KeyFilter(matching_seqs), log)

    @cached_property
    def _cleans_by_appointment(self) -> bool:
        profile, can_dedupe_by_appointment = run_concurrently(
            self.spark, [lambda: self.profile, partial(copies_are_ordinary, self.log)]
        )
        return can_dedupe_by_appointment and not profile.appointments.heavy

"""Declared schemas and readers for the clinical tables.

Schemas are declared rather than inferred: a scan then needs no footer sampling, a stream can
be started on an empty folder, and a drifted file fails loudly instead of changing a type.
Readers only declare the scan; Catalyst prunes the columns a query does not use and pushes
its filters into the Parquet reader (``ReadSchema`` / ``PushedFilters`` in ``explain``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D, _B = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ENCOUNTERS = _schema(
    ("encounter_id", _L),
    ("patient_id", _L),
    ("encounter_type", _I),
    ("location_id", _I),
    ("encounter_datetime", _TS),
    ("visit_id", _L),
    ("date_created", _TS),
)

OBS = _schema(
    ("obs_id", _L),
    ("person_id", _L),
    ("encounter_id", _L),
    ("location_id", _I),
    ("concept_id", _I),
    ("obs_datetime", _TS),
    ("value_group_id", _L),
    ("value_coded", _I),
    ("value_coded_name_id", _I),
    ("value_drug", _I),
    ("value_datetime", _TS),
    ("value_numeric", _D),
    ("value_modifier", _S),
    ("value_text", _S),
    ("date_created", _TS),
)

FLAT_OBS = _schema(
    ("encounter_id", _L),
    ("person_id", _L),
    ("encounter_type", _I),
    ("location_id", _I),
    ("encounter_datetime", _TS),
    ("date_created", _TS),
    ("obs", _S),
)

LOADED_ENCOUNTERS = _schema(("encounter_id", _L), ("loaded_at", _TS))

CONCEPTS = _schema(
    ("concept_id", _I),
    ("datatype", _S),
    ("is_set", _B),
    ("retired", _B),
    ("units", _S),
)

CODEBOOK = _schema(
    ("column_pos", _I),
    ("report_column", _S),
    ("concept_id", _I),
    ("answer_id", _I),
    ("code", _I),
    ("value_kind", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "encounters": ENCOUNTERS,
    "obs": OBS,
    "flat_obs": FLAT_OBS,
    "loaded_encounters": LOADED_ENCOUNTERS,
    "concepts": CONCEPTS,
    "codebook": CODEBOOK,
}

# The enriched observation: an observation plus its encounter's patient, time and visit.
# encounter_id and location_id are the observation's own.
EXTRACT_COLUMNS = [
    "encounter_id",
    "location_id",
    "obs_id",
    "person_id",
    "patient_id",
    "concept_id",
    "obs_datetime",
    "value_group_id",
    "value_coded",
    "value_coded_name_id",
    "value_drug",
    "value_datetime",
    "value_numeric",
    "value_modifier",
    "value_text",
    "encounter_datetime",
    "visit_id",
]

OBS_COLUMNS = [f.name for f in OBS.fields]
FLAT_OBS_COLUMNS = [f.name for f in FLAT_OBS.fields]


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_glob(base_dir: str, name: str) -> str:
    """A glob matching exactly table ``name``'s path, whether it is one file or a folder.

    A file stream source needs a folder or a glob; a glob also lets a stream follow a table
    that is a single file.
    """
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder at ``path`` as table ``name``'s declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)

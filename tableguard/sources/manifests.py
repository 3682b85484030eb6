"""Read and parse manifests, the YAML files that declare which tables a schema should have.

Spark has no YAML reader, so this is the only source parsed in Python. Parsing runs in batches on the executors.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
import yaml
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, posexplode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tableguard import files
from tableguard.sources.literal import create_literal_df
from tableguard.sources.rejects import PROBLEM_COLUMN

# Pickle this module by value so that executors need PyYAML installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOADER = getattr(yaml, "CBaseLoader", yaml.BaseLoader)
# Tables and columns use far more memory as Python objects than as text, so results are yielded in chunks.
_ENTRIES_PER_CHUNK = 10_000

COLUMNS_TYPE = "ARRAY<STRUCT<name: STRING, type: STRING>>"
TABLES_TYPE = f"ARRAY<STRUCT<name: STRING, columns: {COLUMNS_TYPE}>>"


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Parse ``yaml_text`` into ``tables`` (``name``, ``columns``), setting ``problem`` for invalid manifests."""
    result_type = StructType.fromDDL(f"tables {TABLES_TYPE}, {PROBLEM_COLUMN} STRING")
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from _parse_in_chunks(texts, arrow_type)

    # Mark the UDF as nondeterministic so the optimizer does not duplicate it into every filter on its result.
    parsed_df = manifests.withColumn("parsed", parse.asNondeterministic()("yaml_text"))
    return parsed_df.select("*", "parsed.*").drop("parsed")


def read_manifest_file(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    """Read and parse a single manifest file for ``schema_name``. Raises if it is missing or invalid."""
    text = files.read_text(spark, path)
    if text is None:
        raise FileNotFoundError(f"There is no manifest at {path}")
    tables, error_message = _tables_or_problem(text)
    if error_message:
        raise ValueError(f"The manifest {path} is invalid: {error_message}")
    schema = f"manifest_id BIGINT, schema_name STRING, file_path STRING, tables {TABLES_TYPE}"
    return create_literal_df(
        spark,
        schema,
        [{"schema_name": schema_name, "file_path": path, "tables": tables}],
    )


def explode_manifests(manifests: DataFrame) -> DataFrame:
    """Return one row per parsed manifest entry, with zero-based ``pos``, ``table_name`` as written and ``columns``."""
    entries = manifests.select("*", posexplode("tables").alias("pos", "entry"))
    return entries.select(
        "*", col("entry.name").alias("table_name"), "entry.columns"
    ).drop("tables", "entry")


def _parse_in_chunks(texts: pa.Array, arrow_type: pa.DataType) -> Iterator[pa.Array]:
    """Parse ``texts`` in order, yielding chunks that exceed ``_ENTRIES_PER_CHUNK`` by at most one manifest."""
    chunk, n_entries = [], 0
    for text in texts:
        tables, error_message = _tables_or_problem(text.as_py())
        chunk.append((tables, error_message))
        n_entries += 1 + sum(1 + len(table["columns"]) for table in tables or [])
        if n_entries >= _ENTRIES_PER_CHUNK:
            yield pa.array(chunk, arrow_type)
            chunk, n_entries = [], 0
    if chunk:
        yield pa.array(chunk, arrow_type)


def _tables_or_problem(text: str | None) -> tuple[list[dict] | None, str | None]:
    try:
        documents = _load_yaml_as_strings(text or "")
        if len(documents) != 1 or not isinstance(documents[0], dict):
            raise ValueError("the file must hold exactly one mapping")
        return [
            _table(entry)
            for entry in _require_field({"tables": []} | documents[0], "tables", list)
        ], None
    except (yaml.YAMLError, ValueError) as error:
        return None, " ".join(str(error).split())


def _table(entry: object) -> dict:
    columns = _require_field(entry, "columns", list)
    return {
        "name": _require_field(entry, "name", str),
        "columns": [
            {
                "name": _require_field(column, "name", str),
                "type": _require_field(column, "type", str),
            }
            for column in columns
        ],
    }


def _require_field(mapping: object, key: str, kind: type) -> object:
    if not isinstance(mapping, dict) or not isinstance(mapping.get(key), kind):
        raise ValueError(
            f"expected a mapping with a {'list' if kind is list else 'scalar'} '{key}'"
        )
    return mapping[key]


def _load_yaml_as_strings(text: str) -> list:
    """Load all YAML documents, resolving aliases and keeping scalars as strings, so ``no`` is not a boolean.

    Documents are built directly from parser events. PyYAML's composer is twice as slow and recurses in C, where a
    single deeply nested file would crash the worker.
    """
    items, stack, anchors = [], [], {}
    for event in iter(_LOADER(text).get_event, None):
        if isinstance(event, yaml.ScalarEvent):
            anchors[event.anchor] = event.value
            items.append(event.value)
        elif isinstance(event, yaml.CollectionStartEvent):
            stack.append((items, event.anchor))
            items = []
        elif isinstance(event, yaml.CollectionEndEvent):
            value = items
            if isinstance(event, yaml.MappingEndEvent):
                value = {
                    key: item
                    for key, item in zip(items[::2], items[1::2])
                    if isinstance(key, str)
                }
            items, anchor = stack.pop()
            anchors[anchor] = value
            items.append(value)
        elif isinstance(event, yaml.AliasEvent):
            if event.anchor not in anchors:
                raise ValueError(
                    f"the alias '{event.anchor}' names nothing that comes before it"
                )
            items.append(anchors[event.anchor])
    return items

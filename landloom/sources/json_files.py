"""Parse JSON record files, isolating invalid fields and malformed files from the rest of the data."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landloom.functions.sqltext import with_computed_columns, let, quoted

BAD_FILE = "bad_file"


def parse_document(body: str, schema: str) -> str:
    """Return a SQL expression that parses ``body``; null unless it is exactly one JSON value matching ``schema``.

    ``from_json`` alone ignores trailing text and accepts a single object as an array, so the body
    is wrapped in an envelope whose last field verifies that the entire body was parsed.
    """
    envelope = (
        f"""concat('{{"values": [', {body}, '], "length": ', length({body}), '}}')"""
    )
    options = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"
    return let(
        f"""CASE WHEN _sealed.broken IS NULL AND _sealed.length = length({body}) AND size(_sealed.values) = 1
            THEN _sealed.values[0] END""",
        _sealed=f"from_json({envelope}, 'values array<{schema}>, length int, broken string', {options})",
    )


def as_integer(value: str) -> str:
    """Return a SQL expression that casts a variant to bigint; null unless it is a JSON integer within 64 bits."""
    return f"CASE WHEN schema_of_variant({value}) = 'BIGINT' THEN try_cast({value} AS bigint) END"


def as_number(value: str) -> str:
    """Return a SQL expression that casts a variant to double; null unless it is a JSON number."""
    return f"CASE WHEN schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)' THEN try_cast({value} AS double) END"


def as_text(value: str) -> str:
    """Return a SQL expression that casts a variant to string; null unless it is a JSON string."""
    return f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN try_cast({value} AS string) END"


def as_date(value: str) -> str:
    """Return a SQL expression that casts a variant to date; null unless it is a valid yyyy-mm-dd date string."""
    return rf"try_cast(regexp_extract({as_text(value)}, r'\A(?!0000)\d{{4}}-\d\d-\d\d\z', 0) AS date)"


# Maps each field of an exported authorization to its converter.
RECORD_FIELDS = {
    "AUTHORIZATION_ID": as_integer,
    "PROJECT_LOCATION": as_text,
    "RECEIVED_DATE": as_date,
}


def explode_with_position(files_df: DataFrame, array_expr: str) -> DataFrame:
    """Explode an array expression into one row per ``item``, with its 1-based ``position``.

    A file for which the expression is null produces one row at position 0, with its raw text in ``broken_text``.
    """
    return (
        with_computed_columns(files_df, _items=array_expr)
        .where("_items IS NULL OR size(_items) > 0")
        .selectExpr(
            "file_id",
            "IF(_items IS NULL, body, NULL) AS broken_text",
            "posexplode_outer(_items) AS (_at, item)",
        )
        .selectExpr(
            "file_id", "coalesce(_at + 1, 0) AS position", "item", "broken_text"
        )
    )


def _parse_object_array(field_names: list[str]) -> str:
    """Return a SQL expression that parses ``body`` as an array of objects with variant fields; null otherwise."""
    schema = f"array<struct<{', '.join(f'{quoted(name)}: variant' for name in field_names)}>>"
    return let(
        "IF(exists(_listed, _object -> _object IS NULL), NULL, _listed)",
        _listed=parse_document("body", schema),
    )


def parse_records(files_df: DataFrame) -> DataFrame:
    """Parse files (``file_id``, ``body``) that each contain an array of authorizations into typed rows.

    ``status`` is 'ok', 'bad_field' if a value of the wrong type was set to null, or 'bad_file' if the body
    isn't a complete array of objects. A bad file produces a single row with its raw text in ``broken_text``.
    """
    typed_df = explode_with_position(
        files_df, _parse_object_array(list(RECORD_FIELDS))
    ).selectExpr(
        "*",
        *[
            f"{convert(f'item.{name}')} AS {name.lower()}"
            for name, convert in RECORD_FIELDS.items()
        ],
    )
    has_invalid_field = " OR ".join(
        f"({name.lower()} IS NULL AND schema_of_variant(item.{name}) != 'VOID')"
        for name in RECORD_FIELDS
    )
    return typed_df.selectExpr(
        "file_id",
        "position",
        f"CASE WHEN position = 0 THEN '{BAD_FILE}' WHEN {has_invalid_field} THEN 'bad_field' ELSE 'ok' END AS status",
        *[name.lower() for name in RECORD_FIELDS],
        "broken_text",
    )


def split_broken_files(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed rows into records from valid files, and the ``file_id`` and ``body`` of malformed files."""
    return (
        parsed_df.where(f"status != '{BAD_FILE}'").drop("broken_text"),
        parsed_df.where(f"status = '{BAD_FILE}'").selectExpr(
            "file_id", "broken_text AS body"
        ),
    )


def with_broken_files(loaded_df: DataFrame, quarantined_df: DataFrame) -> DataFrame:
    """Union the loaded rows with one placeholder row at position 0 for each quarantined file."""
    placeholders_df = quarantined_df.selectExpr(
        "file_id", "0 AS position", f"'{BAD_FILE}' AS status"
    )
    return loaded_df.unionByName(placeholders_df, allowMissingColumns=True)


def _file_id(path: str) -> str:
    """Return a SQL expression for ``file_id``: the numeric file name, as in ``17.json``, or else a hash of the path."""
    numeric_id_expr = (
        rf"try_cast(regexp_extract({path}, r'/(-?\d+)\.\w+\z', 1) AS bigint)"
    )
    return rf"coalesce({numeric_id_expr}, xxhash64(regexp_replace({path}, r'\A\w+:/*', ''))) AS file_id"


def to_file_rows(text_df: DataFrame) -> DataFrame:
    """Select ``file_id`` and ``body`` from the result of a batch or streaming ``wholetext`` read."""
    return text_df.selectExpr(_file_id("_metadata.file_path"), "value AS body")


def with_empty_files(files_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Add a row with an empty body for each ``path`` missing from ``files_df``, as zero-byte files produce no rows."""
    missing_df = paths_df.selectExpr(_file_id("path")).join(
        files_df.select("file_id"), "file_id", "anti"
    )
    return files_df.unionByName(missing_df.selectExpr("file_id", "'' AS body"))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each text file under ``path``, including empty ones, as ``body`` with its numeric name as ``file_id``."""
    text_df = spark.read.text(path, wholetext=True)
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(text_df.inputFiles(), pa.string())})
    )
    return with_empty_files(to_file_rows(text_df), paths_df)


def read_records(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read files that each contain a JSON array of records, adding each record's ``file_id`` and ``position``.

    Field names in the schema must match the files exactly; output column names are lowercased. A value that
    can't be cast becomes null, and a malformed file raises an error.
    """
    schema = StructType.fromDDL(schema_ddl)
    records_expr = f"coalesce({_parse_object_array(schema.names)}, raise_error('Not an array of records: file ' || file_id))"
    cast_exprs = [
        f"try_cast(item.{quoted(field.name)} AS {field.dataType.simpleString()}) AS {quoted(field.name.lower())}"
        for field in schema
    ]
    return explode_with_position(read_files(spark, path), records_expr).selectExpr(
        "file_id", "position", *cast_exprs
    )

"""Read and write a data directory's Parquet tables as plain Python rows."""

from collections import namedtuple
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landloom.sources.datasets import SCHEMAS


class Tables:
    """Exposes each table in a data directory as an attribute, lazily loaded as a list of named tuples."""

    def __init__(self, data_dir):
        self.folder = str(data_dir)

    def __getattr__(self, name):
        if name not in SCHEMAS:
            raise AttributeError(name)
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        setattr(self, name, [row_type(**record) for record in table.to_pylist()])
        return getattr(self, name)


@cache
def _arrow_schema(name):
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))


def write_rows(path, name, rows):
    """Write dicts or tuples to Parquet using the named input table's schema. Missing fields are null."""
    schema = _arrow_schema(name)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def make_tables(data_dir, **rows_by_table):
    """Write the given rows to a data directory. Unspecified tables are created empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return Tables(data_dir)

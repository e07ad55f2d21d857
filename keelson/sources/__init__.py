"""Table readers, declared schemas, shared storage and writers."""

from keelson.sources.schemas import SCHEMAS
from keelson.sources.storage import checkpoint_root, job_folder, materialize
from keelson.sources.tables import read_table, read_tables, register_views, table_path

__all__ = [
    "SCHEMAS",
    "checkpoint_root",
    "job_folder",
    "materialize",
    "read_table",
    "read_tables",
    "register_views",
    "table_path",
]

"""Tables of made-up rows, of which a test names only the columns it needs."""

from loadclock import schemas
from loadclock.sources.tables import Tables

NAMES = ("tenants", "ola", "datasets", "dataset_details", "maps", "inventory", "step_log", "job_log", "load_log")


def tables(spark, **rows):
    """Tables with the given rows (dictionaries); columns left out are NULL."""
    frames = {}
    for name in {*NAMES, *rows}:
        schema = schemas.SOURCES[name]
        frames[name] = spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows.get(name, [])], schema)
    return Tables.from_frames(spark, **frames)

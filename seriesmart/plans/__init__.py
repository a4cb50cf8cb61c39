"""Jobs: each takes a SparkSession and the folder of landed tables and returns a DataFrame.

Some jobs have a `<job>.sql` file beside them: DuckDB SQL that states the job's
result over the same tables, used to check the Spark plan against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """DuckDB SQL per job name, from the `.sql` files of this package."""
    return {
        p.name[: -len(".sql")]: p.read_text()
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    }

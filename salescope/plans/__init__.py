"""Jobs over a dataset folder.

Each job is a function of ``(spark, data_dir)`` that opens the tables it
needs, runs operators and returns a DataFrame. Jobs that write take their
output location from the session (see :mod:`salescope.plans.workspace`).
Where a job's result can be stated in SQL, a ``<name>.sql`` file beside this
package computes it over the same tables for testing.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def result_sql(name: str) -> str:
    """The SQL text that states what job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    """Names of all jobs that have a SQL statement of their result."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))

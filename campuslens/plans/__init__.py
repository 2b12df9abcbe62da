"""Analytical queries over the warehouse tables.

Each query is a function ``(spark, data_dir, **parameters) -> DataFrame`` that
builds a lazy plan; the caller decides when to run it.  Where a query's result
can be stated in SQL, a ``.sql`` file of the same name beside the module says
what it computes, for DuckDB over the same tables; the tests compare the two.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stating what query ``name`` returns.

    A file may build on the result of another query by writing its name in braces.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z]\w*_\w+)\}", lambda m: f"(\n{reference_sql(m[1])}\n)", text)

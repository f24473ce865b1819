"""What the queries return, stated as plain DuckDB SQL with no regard for scale. The tests compare the two.

Each statement lies in a `sql` folder beside the code it describes, and `${name}` stands for the statement of that name.
Columns that hold the job's own run time are left out.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def render_sql(name: str) -> str:
    """The statement of this name, with all the statements that it uses filled in as subqueries."""
    paths = list(_PACKAGE.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"Expected one statement named {name}, found {len(paths)}")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda use: f"(\n{render_sql(use[1])})",
        paths[0].read_text(encoding="utf-8"),
    )

"""Reference SQL, stored next to the jobs, that defines their results independently of Spark."""

import re
from pathlib import Path

_PACKAGE_ROOT = Path(__file__).parents[1]


class SqlDefinitions:
    """Registry of the ``.sql`` files in the package and any additional folders, keyed by name.

    An ``{{other}}`` placeholder expands to the statement of that name as a subquery.
    """

    def __init__(self, *folders: Path):
        roots = (_PACKAGE_ROOT, *folders)
        self._files = {
            path.stem: path for root in roots for path in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def __getitem__(self, name: str) -> str:
        sql = self._files[name].read_text(encoding="utf-8")
        return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{self[match[1]]})", sql)

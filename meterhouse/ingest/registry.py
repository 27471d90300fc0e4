"""Registry of the landing paths ingested into a table, published for tools that do not read the table itself."""

import json
from collections.abc import Iterable

from meterhouse.sources.locations import Location


class PathRegistry:
    """A directory of immutable, versioned JSON files, each a sorted array of paths. The highest version is current."""

    def __init__(self, registry_dir: Location):
        self._folder = registry_dir

    def paths(self) -> set[str]:
        """Return the registered paths, or an empty set if nothing has been published."""
        version_files = self._folder.names()
        return (
            set(json.loads((self._folder / version_files[-1]).read_text()))
            if version_files
            else set()
        )

    def publish(self, paths: Iterable[str]) -> None:
        """Publish ``paths`` as a new version, unless they match the current one."""
        new_paths = set(paths)
        if new_paths != self.paths():
            self._folder.create_file(
                f"{len(self._folder.names()):06d}.json", json.dumps(sorted(new_paths))
            )

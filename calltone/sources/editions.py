"""Table version markers, used to distinguish appends from full rewrites.

Each time a job writes a table from scratch, it adds an empty, uniquely named marker file.
"""

import uuid

from calltone.sources.filesystem import Location

_VERSION_MARKER_PREFIX = "_edition-"


def list_versions(table: Location) -> list[str]:
    """List the versions started in the table directory, oldest first."""
    return [
        marker.removeprefix(_VERSION_MARKER_PREFIX)
        for marker in table.glob(f"{_VERSION_MARKER_PREFIX}*")
    ]


def get_current_version(table: Location) -> str:
    """Return the latest version name, or '' if no calltone job has written the table."""
    return max(list_versions(table), default="")


def begin_version(table: Location, suffix: str = "") -> str:
    """Create a marker for a new version and return the version name, which ends in ``suffix``."""
    version = f"{len(list_versions(table)):06d}-{uuid.uuid4().hex}{suffix}"
    (table / f"{_VERSION_MARKER_PREFIX}{version}").touch()
    return version

"""Configuration for document exports."""

from dataclasses import dataclass

from airledger.functions.zones import zone_names

# Default file names and live mode timing that downstream consumers expect.
DEFAULT_PREFIX = "aircraft"
DEFAULT_LATEST_NAME = "aircraft.json"
DEFAULT_MAX_AGE_SECONDS = 60
DEFAULT_REFRESH_SECONDS = 60.0


@dataclass(frozen=True)
class ExportSettings:
    """Output location and naming settings for exported documents.

    Attributes:
        folder: The output folder for documents and metadata tables; must be accessible to all executors.
        prefix: The file name prefix for session documents.
        zone: The IANA time zone used to interpret dates and format file name timestamps.
        max_age_seconds: How long an aircraft stays in a rolling document after it was last seen.
        latest_name: The fixed file name of the latest rolling document, or ``None`` to skip writing it.
    """

    folder: str
    prefix: str = DEFAULT_PREFIX
    zone: str = "UTC"
    max_age_seconds: int = DEFAULT_MAX_AGE_SECONDS
    latest_name: str | None = DEFAULT_LATEST_NAME

    def __post_init__(self) -> None:
        if self.zone not in zone_names():
            raise ValueError(f"{self.zone!r} is not an IANA time zone")

    def table_folder(self, name: str) -> str:
        """Return the path of the named export metadata table."""
        return f"{self.folder}/tables/{name}"

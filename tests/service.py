"""A small test catalog and a harness for submitting requests to it across multiple job runs."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import (
    utc_datetime,
    collect_column,
    append_input_file,
    make_request_rows,
    collect_sorted_rows,
    write_inputs,
)
from waymark.workspace import Workspace

# Names and password hashes are synthetic test data.
PASSWORD_HASH = "made-up"
EXPIRED = utc_datetime("2024-01-15T23:59:59")
JUST_KEPT = utc_datetime("2024-01-16")

INITIAL_TABLES = {
    "departments": [(1, "Finistère")],
    "communes": [
        (1, "Brest", None, "29019", False, 1),
        (2, "Empty", None, "29000", False, 1),
    ],
    "accounts": [
        {
            "user_id": 1,
            "username": "creator",
            "password_hash": PASSWORD_HASH,
            "role_id": 1,
            "deleted_at": EXPIRED,
        },
        {
            "user_id": 2,
            "username": "provider",
            "password_hash": PASSWORD_HASH,
            "role_id": 3,
            "deleted_at": EXPIRED,
        },
        {
            "user_id": 3,
            "username": "Anne Martin",
            "password_hash": PASSWORD_HASH,
            "role_id": 1,
        },
    ],
    "sites": [
        {
            "site_id": 1,
            "nom_site": "Phare",
            "commune_id": 1,
            "prestataire_id": 2,
            "latitude": 48.0,
        },
        {"site_id": 2, "nom_site": "Port", "commune_id": 1, "deleted_at": EXPIRED},
    ],
    "itineraries": [
        {
            "parcours_id": 1,
            "nom_parcours": "Tour",
            "createur_id": 1,
            "deleted_at": JUST_KEPT,
        },
        {
            "parcours_id": 2,
            "nom_parcours": "Old",
            "createur_id": 1,
            "deleted_at": EXPIRED,
        },
    ],
    "itinerary_stops": [(1, 1, 1, 5), (2, 1, 2, None), (3, 2, 1, 1)],
}


class ServiceHarness:
    """Test harness that seeds a catalog and submits requests to it across multiple job runs."""

    def __init__(self, spark, base_dir, **tables):
        self.spark = spark
        self.data = base_dir / "data"
        self.output = str(base_dir / "output")
        self.next_id = 1
        write_inputs(self.data, **INITIAL_TABLES | tables)

    def run(self, job, *requests, log="api_requests"):
        """Append the requests to the log, assigning sequential IDs to those without one, and run the job."""
        append_input_file(
            self.data, log, make_request_rows(*requests, first_id=self.next_id)
        )
        self.next_id += len(requests)
        return job(self.spark, str(self.data), self.output)

    @property
    def work(self):
        return Workspace(self.spark, str(self.data), self.output)

    def stored(self, table_name, *columns):
        return collect_sorted_rows(self.work.catalog[table_name], *columns)

    def reasons(self, job):
        return collect_column(
            self.work.rejects(job.__name__).read(), "reason", "request_id"
        )

    def folders_holding(self, *texts):
        """Return the output directories whose Parquet files contain any of the given strings."""
        files = Path(self.output).rglob("*.parquet")
        contents = (
            (file, str(pq.ParquetFile(file).read().to_pylist())) for file in files
        )
        return {
            str(file.parent)
            for file, content in contents
            if any(text in content for text in texts)
        }

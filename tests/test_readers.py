"""Readers on small files written here: quoting and nulls in delimited text, empty and
broken archives, and XML escaping."""

import io
import os
import tempfile
import zipfile
from refsync.sinks.store import TableStore

HEADER = "meshblock,ta_code,ta_name,region_code,ward_code,urban_code\n"
BODY = '"0000123","007","Ōtaki, District","","01","U1"\n" 000124",,"say ""hi""","02","02",""\n'


def test_landing_listing_from_file_metadata(spark):
    from refsync.sources.deliveries import discover_deliveries, list_landing

    folder = tempfile.mkdtemp(prefix="refsync-test-")
    for name in ["Stats_Meshblock_concordance_20250313.zip", "Stats_Meshblock_concordance_20250313.done",
                 "Stats_Meshblock_concordance_20260312.zip", "notes.txt"]:
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(b"x" * 3)
    listing = list_landing(spark, folder)
    assert listing.count() == 4 and {r["size_bytes"] for r in listing.collect()} == {3}
    found = {r["file_name"]: (r["complete"], r["newest"]) for r in discover_deliveries(listing).collect()}
    assert found == {"Stats_Meshblock_concordance_20250313.zip": (True, True),
                     "Stats_Meshblock_concordance_20260312.zip": (False, False)}

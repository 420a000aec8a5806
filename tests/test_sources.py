"""Landed JSON snapshot documents unnest to entries; bad lines are kept apart."""

import json
import os
import tempfile
from hammerprice.sources.jdbc import DATABASE_COLUMNS, TARGET_SCHEMAS


def test_database_columns_cover_the_store_schemas():
    for table, (_, columns, _) in DATABASE_COLUMNS.items():
        extra = 1 if table == "auctions" else 0  # the house id is supplied by the caller
        assert len(columns) + extra == len(TARGET_SCHEMAS[table].fields)

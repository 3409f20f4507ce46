"""Reading per-index CSV history files into the index table and the long series."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from volpanel.sources.indices import index_series_long, read_index_history_files


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_read_index_history_files(spark, scratch_dir):
    # Made-up index values for the test.
    _write(scratch_dir, "VIX_History.csv",
           "DATE,OPEN,HIGH,LOW,CLOSE\n01/02/2020,13.5,14.0,13.0,13.8\n01/03/2020,14.0,15.5,13.9,\n")
    _write(scratch_dir, "GVZ_History.csv", "DATE,GVZ\n1/2/2020,12.25\n1/3/2020,12.75\n")
    _write(scratch_dir, "notes.txt", "not an index file\n")
    table = read_index_history_files(spark, scratch_dir)
    assert table.columns == ["index_name", "date_text", "open", "high", "low", "close"]
    rows = sorted(tuple(r) for r in table.collect())
    assert rows == [("GVZ", "1/2/2020", None, None, None, 12.25),
                    ("GVZ", "1/3/2020", None, None, None, 12.75),
                    ("VIX", "01/02/2020", 13.5, 14.0, 13.0, 13.8),
                    ("VIX", "01/03/2020", 14.0, 15.5, 13.9, None)]
    long = sorted(tuple(r) for r in index_series_long(table).collect())
    assert long == [(dt.date(2020, 1, 2), "gvz", 12.25), (dt.date(2020, 1, 2), "vix", 13.8),
                    (dt.date(2020, 1, 3), "gvz", 12.75), (dt.date(2020, 1, 3), "vix", None)]


def test_index_file_with_one_column_is_an_error(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "one-column")
    os.makedirs(folder)
    _write(folder, "OVX_History.csv", "DATE\n01/02/2020\n01/03/2020\n")
    with pytest.raises(ValueError, match="OVX"):
        read_index_history_files(spark, folder)

"""Folders of series files, read in parts of any size."""

import os

import pytest
from pyspark.errors import AnalysisException

from plume.plans.jobs import load_csv_folder
from plume.sources.csv_folder import read_lines

HEADERS = ["timestamp,ton,thrust,mfr,vl,anomaly_code", "thrust,mfr,time,vl,ton,anomaly_code", "ton,thrust"]


@pytest.fixture(scope="module")
def files():
    """Made-up files: mixed headers, blank and bad lines, no line feed at the end, odd names."""
    files = {}
    for n, name in enumerate(["train/1_a b.csv", "train/2_100%25+x.csv", "test/3_c.csv", "test/é_4.csv", "test/5_empty.csv", "test/note.txt"]):
        lines = [HEADERS[n % 3] + "\r" * (n % 2)] + [f"{i},{i % 2},{i + n},4,1,x" if i % 7 else ["", "bad", "é" * 30][i % 3] for i in range(50 * n)]
        files[name] = "" if "empty" in name else "\n".join(lines) + "\n" * (n % 2)
    files["train/blank.csv"] = HEADERS[0] + "\n" * 300 + "1,1,1,1,1,1"
    return files


def write(folder, files, metadata):
    for name, text in {**files, **metadata}.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)


def test_metadata_is_needed_and_series_files_are_not(spark, scratch):
    write(scratch, {"train/1_a.csv": HEADERS[0]}, {})
    with pytest.raises(AnalysisException):
        load_csv_folder(spark, scratch)
    write(f"{scratch}/bare", {}, {"metadata.csv": "uid,filename,sn,test_pressure,test_mode\n"})
    assert load_csv_folder(spark, f"{scratch}/bare").count() == 0

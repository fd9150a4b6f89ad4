import glob
import os

import pytest

from payrank.operators import files

# A ranking with a URL that needs CSV quoting and HTML escaping, made up for the test.
ROWS = [("s1", 1, 'https://a.example/?q=a,"b"&x<y>', 8.397659323308437), ("s1", 2, "https://a.example", 1.5),
        ("s2", 1, "https://b.example/" + "x" * 80, 1.0)]


@pytest.fixture
def rankings(spark):
    return spark.createDataFrame(ROWS, "seed_set string, position int, url string, rank double")


def test_failed_swap_restores_every_folder(spark, tmp_path, monkeypatch):
    csv, html = f"{tmp_path}/csv", f"{tmp_path}/html"
    writes = lambda value: {p: spark.range(value, value + 1).write.parquet for p in (csv, html)}
    files.publish_together(spark, writes(1))
    move = files.rename_into

    def failing(spark, source, dest):
        if dest == html and "staging" in source:
            raise IOError("no more renames")
        move(spark, source, dest)

    monkeypatch.setattr(files, "rename_into", failing)
    with pytest.raises(IOError):
        files.publish_together(spark, writes(2))
    assert [spark.read.parquet(p).first()[0] for p in (csv, html)] == [1, 1]

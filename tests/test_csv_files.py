"""The strict CSV readers, on files that the tests write."""

from __future__ import annotations

import pytest

from cinemetrics.sources.csv_files import read_movies_csv, read_ratings_csv


def write(folder, *texts):
    for i, text in enumerate(texts):
        (folder / f"part-{i}.csv").write_text(text, encoding="utf-8")
    return str(folder)


def test_files_with_the_same_header(spark, tmp_path):
    path = write(tmp_path, "movieId,userId,rating,timestamp\n1,2,3.5,4\n", "movieId,userId,rating,timestamp\n5,6,,8\n")
    assert sorted(map(tuple, read_ratings_csv(spark, path).collect())) == [(2, 1, 3.5, 4), (6, 5, None, 8)]


@pytest.mark.parametrize("header", ["USERID,movieid,Rating,timestamp", "userId,movieId,rating", "1,2,3.0,4",
                                    "movieId,userId,rating,timestamp", "userId,movieId,rating,time", ""])
def test_a_different_header_in_any_file_fails(spark, tmp_path, header):
    path = write(tmp_path, "userId,movieId,rating,timestamp\n1,2,3.0,4\n", f"{header}\n1,2,3.0,4\n")
    with pytest.raises(Exception, match="header"):
        read_ratings_csv(spark, path).collect()


def test_case_of_the_catalogue_header(spark, tmp_path):
    with pytest.raises(ValueError, match="MovieID"):
        read_movies_csv(spark, write(tmp_path, "movieId,title,genres\n1,a,b\n", "MovieID,title,genres\n2,a,b\n"))

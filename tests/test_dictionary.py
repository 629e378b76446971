"""Reading variable description files and cleaning the dictionary."""

from __future__ import annotations

import pytest

from areastats.operators.catalog import DictionaryWidthError, clean_dictionary, read_dictionary_files

BOM = "﻿"


def write(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_files_are_read_with_line_numbers_bom_and_blank_lines(spark, tmp_path):
    # Made-up description files for the test.
    a = write(tmp_path / "a.txt", f"{BOM}PAD_V1,Población total,0\nPAD_V2,Hombres,1\n\nPAD_V3,\"Mujeres, total\",1\n")
    b = write(tmp_path / "b.txt", f"{BOM}PAD_V2,Varones,1\nPAD_V9,Otra,2\n")
    rows = read_dictionary_files(spark, [a, b]).orderBy("file_name", "line").collect()
    got = [(r["file_name"], r["line"], r["id"], r["label"], r["indent"]) for r in rows]
    assert got == [
        ("a.txt", 1, f"{BOM}PAD_V1", "Población total", 0),
        ("a.txt", 2, "PAD_V2", "Hombres", 1),
        ("a.txt", 3, None, None, None),
        ("a.txt", 4, "PAD_V3", "Mujeres, total", 1),
        ("b.txt", 1, f"{BOM}PAD_V2", "Varones", 1),
        ("b.txt", 2, "PAD_V9", "Otra", 2),
    ]
    clean = {r["id"]: (r["label"], r["file_name"]) for r in clean_dictionary(read_dictionary_files(spark, [a, b])).collect()}
    # The later file wins for an id listed twice; the BOM is gone.
    assert clean == {
        "PAD_V1": ("Población total", "a.txt"),
        "PAD_V2": ("Varones", "b.txt"),
        "PAD_V3": ("Mujeres, total", "a.txt"),
        "PAD_V9": ("Otra", "b.txt"),
    }


def test_mixed_widths_fail(spark, tmp_path):
    a = write(tmp_path / "a.txt", "PAD_V1,Población total,0\nPAD_V2,Hombres\n")
    with pytest.raises(DictionaryWidthError):
        read_dictionary_files(spark, [a])


def test_clean_dictionary_of_the_tables(spark, data_root):
    d = spark.read.parquet(f"{data_root}/odd/var_dictionary.parquet")
    clean = clean_dictionary(d)
    assert clean.count() == clean.select("id").distinct().count()
    assert clean.filter(clean["id"].startswith(BOM)).count() == 0
    assert clean.filter(clean["indent"].isNull()).count() == 0

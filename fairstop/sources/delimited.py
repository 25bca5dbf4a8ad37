"""Reader for downloaded CSV files that resolves columns from each file's own header."""

from __future__ import annotations

import csv
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstop.sources.files import escape_glob
from fairstop.sources.records import ParsedRecords


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    quoted_newlines: bool = True,
) -> ParsedRecords:
    """Read `columns`, a mapping of name to type, from a CSV file or directory. The first column is the key.

    Files may differ in column order and contain extra columns. Empty fields and values that fail to cast become
    null. A record is malformed if its key is null or its field count differs from the header's. When
    `quoted_newlines` is enabled, files are not splittable, so each is read by a single task.
    """
    lines = spark.read.text(path).filter(
        "_metadata.file_block_start = 0 AND trim(value) != ''"
    )
    indexed_lines = lines.selectExpr(
        "_metadata.file_path AS file", "value", "monotonically_increasing_id() AS place"
    )
    headers = indexed_lines.groupBy("file").agg(
        F.min_by("value", "place").alias("header")
    )
    files_by_header = headers.groupBy("header").agg(F.collect_list("file")).collect()

    def read_files(header: str, paths: list[str]) -> DataFrame:
        field_names = next(csv.reader([header.lstrip("\ufeff")]))
        if missing := [name for name in columns if name not in field_names]:
            raise ValueError(f"{paths[0]} lacks the columns {missing}")
        schema = ", ".join(
            [*(f"field{i} string" for i in range(len(field_names))), "broken string"]
        )
        options = {
            "header": True,
            "escape": '"',
            "multiLine": quoted_newlines,
            "columnNameOfCorruptRecord": "broken",
        }
        casts = [
            f"try_cast(field{field_names.index(name)} AS {dtype})"
            for name, dtype in columns.items()
        ]
        error_expr = f"""CASE WHEN broken IS NOT NULL OR {casts[0]} IS NULL THEN named_struct(
            'file', _metadata.file_path,
            'reason', if(broken IS NULL, 'no_key', 'wrong_field_count'),
            'record', coalesce(broken, to_csv(struct(* EXCEPT (broken))))) END AS _problem"""
        records = spark.read.csv(paths, schema, **options)
        return records.selectExpr(
            *(f"{expr} AS `{name}`" for expr, name in zip(casts, columns)), error_expr
        )

    dfs = [
        read_files(header, [escape_glob(unquote(file)) for file in files])
        for header, files in files_by_header
    ]
    return ParsedRecords.split(
        reduce(DataFrame.union, dfs or [read_files(",".join(columns), [path])]), path
    )

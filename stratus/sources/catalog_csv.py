"""Read app-catalog CSV files into catalog lines.

The result has the shape the catalog jobs read (``row_seq``,
``source_file``, ``line_no`` and the text fields), so a folder of CSV
exports and an already split line table feed the same jobs.  Every
field stays text; short rows get nulls for their absent fields, which
the jobs treat as empty text.  A missing path gives no rows.

``multiLine`` parsing keeps quoted line breaks inside a field, which
also means a file is read by one task: scale comes from many files.
``row_seq`` orders lines by file name, then position in the file;
``line_no`` counts records, so a quoted line break does not shift it.
The file-name order is broadcast as one offset row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.errors import AnalysisException

# Catalog CSV header names and the line-table column each one becomes.
CSV_COLUMNS = (
    ("App", "app"),
    ("Category", "category"),
    ("Rating", "rating"),
    ("Reviews", "reviews"),
    ("Size", "size"),
    ("Installs", "installs"),
    ("Type", "app_type"),
    ("Price", "price"),
    ("Content Rating", "content_rating"),
    ("Genres", "genres"),
    ("Last Updated", "last_updated"),
    ("Current Ver", "current_ver"),
    ("Android Ver", "android_ver"),
)

LINE_SCHEMA = ("row_seq bigint, source_file string, line_no bigint, "
               + ", ".join(f"{name} string" for _, name in CSV_COLUMNS))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    try:
        raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
               .option("encoding", "UTF-8").option("mode", "PERMISSIVE").option("inferSchema", False)
               .csv(path))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], LINE_SCHEMA)
        raise
    present = set(raw.columns)
    fields = [(F.col(f"`{header}`") if header in present else F.lit(None).cast("string")).alias(name)
              for header, name in CSV_COLUMNS]
    lines = raw.select(F.input_file_name().alias("source_file"),
                       F.monotonically_increasing_id().alias("_pos"), *fields)
    # A multiLine file is one split, so the ids of its lines are consecutive and
    # the first one tells every line's position: nothing is sorted or shuffled.
    sizes = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("_lines"), F.min("_pos").alias("_first"))
    before = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("source_file", "_first", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_offset"))
    # The offset table has one row per input file; the file listing bounds it.
    small = len(raw.inputFiles()) <= 100_000
    return (lines.join(F.broadcast(offsets) if small else offsets, "source_file")
            .withColumn("_n", F.col("_pos") - F.col("_first") + 1)
            .select((F.col("_offset") + F.col("_n")).cast("bigint").alias("row_seq"), "source_file",
                    # Record number in the file; the header is record 1.
                    (F.col("_n") + 1).cast("bigint").alias("line_no"), *[name for _, name in CSV_COLUMNS]))

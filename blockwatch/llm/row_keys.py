"""A key for every row of a table, also where rows share an id, have none or are equal."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockwatch.session import written


def keyed_rows(docs: DataFrame) -> DataFrame:
    """(document, row): each row as a struct, with a whole number that no other row has.

    The number is the row's file and its place in that file, so it stays the same however often and in
    whatever parts the table is read. A table that does not come straight from Parquet files is written first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = written(docs, "rows")
    files = docs.select(F.col("_metadata.file_path").alias("path")).distinct()
    files = written(files.withColumn("file", F.row_number().over(Window.orderBy("path")).cast("long")), "row_files")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                       F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("place"))
    return rows.join(files, "path").select("document", (F.shiftleft("file", 40) + F.col("place")).alias("row"))

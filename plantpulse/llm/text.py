"""Text expressions and small table helpers the corpus operators share.

White space means the six ASCII characters space, tab, line feed, vertical
tab, form feed and carriage return; a word is a run of anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.session import work_dir

SPACE_RUN = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def whole_text(column: str | Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def collapsed(column: str | Column) -> Column:
    """The text with every run of white space replaced by one space."""
    return F.regexp_replace(whole_text(column), SPACE_RUN, " ")


def count_words(column: str | Column) -> Column:
    """Number of words, from the spaces left between them (long)."""
    inner = F.trim(collapsed(column))
    spaces = F.length(inner) - F.length(F.replace(inner, F.lit(" "), F.lit("")))
    return F.when(inner == "", 0).otherwise(spaces + 1).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts the lineage, so a lost executor costs no recomputation, and tells
    Spark the table's real size when it picks a join.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

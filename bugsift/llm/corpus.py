"""Shared column expressions and table access for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.session import fresh_folder

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one corpus table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Later steps then read files instead of repeating the work, also after an
    executor is lost. The shuffle files behind ``df`` are not needed any more
    and are removed at once.
    """
    return _written_to(df, fresh_folder(df.sparkSession, name))


def _written_to(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """The intermediate tables of one job, each removed as soon as no later step reads it.

    Only folders that this object wrote itself are ever removed.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: dict[int, tuple[DataFrame, str]] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``written``, remembering the folder."""
        path = fresh_folder(self.spark, name)
        table = _written_to(df, path)
        self._folders[id(table)] = (table, path)
        return table

    def remove(self, *tables: DataFrame) -> None:
        """Delete the files behind ``tables``; other results derived from them must be written before."""
        jvm, conf = self.spark._jvm, self.spark._jsparkSession.sessionState().newHadoopConf()
        for table in tables:
            _, folder = self._folders.pop(id(table))
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)

    def finish(self, df: DataFrame, name: str) -> DataFrame:
        """Write the job's result and remove all intermediate tables."""
        result = written(df, name)
        self.remove(*[table for table, _ in self._folders.values()])
        return result


def without_spaces(text: Column) -> Column:
    """``text`` (null: empty) without its ASCII white space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def words_of(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")

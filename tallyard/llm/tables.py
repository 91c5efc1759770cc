"""Schemas and reader for the corpus tables, stored as Parquet in one directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and conform it to its declared schema.

    Extra columns are dropped and missing ones are null. Double vectors keep their precision.
    """
    raw_df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    dtypes = dict(raw_df.dtypes)

    def conform_column(field: StructField) -> Column:
        column = F.col(field.name) if field.name in dtypes else F.lit(None)
        is_double_array = dtypes.get(field.name) == "array<double>"
        return (
            column if is_double_array else column.cast(field.dataType).alias(field.name)
        )

    return raw_df.select(*map(conform_column, StructType.fromDDL(SCHEMAS[name])))

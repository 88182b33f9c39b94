"""Read the tables in a data directory the same way the jobs do."""

import math

from sheetmill.sources.tables import DOUBLE_COLUMNS, SCHEMAS, STREAM_OPTIONS


def read_table(spark, data_dir, name):
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return (
        df.replace(math.nan, None, DOUBLE_COLUMNS[name])
        if name in DOUBLE_COLUMNS
        else df
    )


def stream_table(spark, data_dir, name, files_per_batch):
    options = STREAM_OPTIONS | {"maxFilesPerTrigger": files_per_batch}
    df = (
        spark.readStream.schema(SCHEMAS[name])
        .options(**options)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
    return (
        df.replace(math.nan, None, DOUBLE_COLUMNS[name])
        if name in DOUBLE_COLUMNS
        else df
    )

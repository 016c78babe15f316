"""File skipping for narrow time-range scans over many Parquet files."""

from pyspark.sql import Column, DataFrame

from tonearm.session import fits_size_limit
from tonearm.settings import SCAN_WHOLE_BYTES

_FILE_GROUPS = 1 << 16


def filter_with_file_skipping(scan_df: DataFrame, condition: Column) -> DataFrame:
    """Filter ``scan_df`` by ``condition``, skipping other columns in most files with no match.

    Spark doesn't use Parquet statistics for TIMESTAMP_NTZ columns, so it would decode every column
    of every file to find one nightly increment. Files are hashed into a fixed number of buckets and
    only matching bucket IDs are collected, which bounds the collect regardless of the file count.
    """
    filtered_df = scan_df.filter(condition)
    bucket_expr = f"pmod(hash(_metadata.file_path), {_FILE_GROUPS})"
    if fits_size_limit(scan_df, SCAN_WHOLE_BYTES):
        return filtered_df
    bucket_ids = [
        str(bucket_id)
        for (bucket_id,) in filtered_df.selectExpr(bucket_expr).distinct().collect()
    ]
    return filtered_df.filter(
        f"{bucket_expr} IN ({', '.join(bucket_ids)})" if bucket_ids else "false"
    )

"""Load a folder of files into a binary column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, md5, substring_index

from ferrylane.operators.checks import expect_empty, gate
from ferrylane.operators.comparison import multiset_difference
from ferrylane.sources.binary_files import read_binary_files
from ferrylane.sources.warehouse import Warehouse

SUFFIX = ".bin"


def load_attachments(
    warehouse: Warehouse, folder: str, originals: DataFrame
) -> DataFrame:
    """Load a folder's ``ACCOUNT_ID.bin`` files into ``attachment`` if sizes and checksums match.

    ``originals`` holds the ``account_id`` and ``content`` that the files were created from. Returns
    each stored file's name, size and MD5.
    """
    files = read_binary_files(warehouse.spark, folder, SUFFIX)
    account_id = (
        substring_index("file_name", ".", 1).try_cast("bigint").alias("account_id")
    )
    with warehouse.transaction() as draft:
        file_metadata = _with_file_metadata(
            draft.replace("attachment", files.select(account_id, "*")).frame
        )
        mismatches = multiset_difference(
            _with_file_metadata(originals), file_metadata.drop("file_name")
        )
        gate(warehouse, "load_attachments", expect_empty(differing_files=mismatches))
    return file_metadata


def _with_file_metadata(files: DataFrame) -> DataFrame:
    metadata_columns = {
        "byte_count": length("content").cast("bigint"),
        "content_md5": md5("content"),
    }
    return files.withColumns(metadata_columns).drop("content")

"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewise.functions.arrays import slices_by_size
from axlewise.operators.sampling import hash_sample
from axlewise.session import using_settings
from axlewise.sources.files import (
    register_temporary_folder,
    materialize,
    temporary_results,
)

# Per-row overhead, which caps the number of rows in a block even if they are empty.
_ROW_BYTES = 256
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers hold several copies of a batch outside the JVM heap and retain that memory for later tasks.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class BroadcastFunction:
    """A function broadcast together with the model it is bound to. Each task deserializes its own copy."""

    def __init__(self, spark: SparkSession, func: Callable):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(func))

    @cached_property
    def _function(self) -> Callable:
        return cloudpickle.loads(self._pickled.value)

    def __call__(self, *arguments: pa.Array) -> pa.Array:
        return self._function(*arguments)


def utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the shared folder and let Spark clean up the upstream shuffle files."""
    with using_settings(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize(rows)


def materialize_with_cleanup(
    build: Callable[..., DataFrame], *arguments: object
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate results. Calls may be nested."""
    with temporary_results() as temp_folders:
        result = store(build(*arguments))
        result_folder = temp_folders.pop()
    register_temporary_folder(result_folder)
    return result


def repartition_if_small(documents: DataFrame) -> DataFrame:
    """Repartition materialized documents by ``doc_id`` if their partitions would occupy at most half of the cores.

    Rows are sorted within the new partitions so that a retried task produces the same batches.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    if 2 * documents.rdd.getNumPartitions() > parallelism:
        return documents
    return documents.repartition(parallelism, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )


def nest_input_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add an operator's ``temp_columns``."""
    return rows.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in temp_columns.items()]
    )


def restore_input_columns(
    nested_df: DataFrame, *names: str, **results: Column
) -> DataFrame:
    """Undo `nest_input_columns` and append ``names`` and ``results``, replacing input columns of the same name."""
    results = {name: F.col(name) for name in names} | results
    passthrough = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in results
    ]
    columns = {name: F.col("row")[name] for name in passthrough} | results
    return nested_df.select(*[column.alias(name) for name, column in columns.items()])


def apply_in_blocks(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *other_columns: Column,
    block_bytes: int = 1 << 20
) -> Column:
    """Apply ``func`` to the columns as Arrow arrays, in blocks of about ``block_bytes`` of ``text``.

    ``text`` must not be null. Each task gets its own copy of ``func``, so it can safely keep a cache.
    """

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.binary_length(batch.field(0)).to_numpy() + _ROW_BYTES
            for block in slices_by_size(sizes, block_bytes):
                yield func(*batch[block].flatten())
            pa.default_memory_pool().release_unused()

    return process_batches(F.struct(text, *other_columns))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of at most ``max_rows`` documents, sampled by a hash of their id.

    ``labels`` must have ``doc_id`` and ``label`` columns. Null ids and labels other than 0 or 1 are dropped. If an id
    has multiple labels or texts, the maximum is used.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").try_cast("double").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    sampled_labels = hash_sample(valid_labels, "doc_id", max_rows)
    joined = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    return (
        joined.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .repartition(parallelism)
        .drop("doc_id")
    )
